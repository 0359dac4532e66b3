"""Plain DuckDB SQL for the corpus queries whose result SQL can state. Tests compare the two."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

DOCUMENT_DUPLICATES = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i:i + 2], ' '))) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

DOCUMENT_RULE_VERDICTS = f"""
WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first_word,
        unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS three
    FROM worded
), repeated AS (
    SELECT doc_id, first_word FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, first_word + unnest([0, 1, 2]) AS word FROM repeated)
    GROUP BY doc_id
), lined AS (
    SELECT doc_id, source, host_docs,
        regexp_extract_all(regexp_replace(lower(unnest(lines)), '[0-9]', '0', 'g'), {_WORD_PATTERN}) AS line
    FROM (SELECT *, count(*) FILTER (len(words) > 0) OVER (PARTITION BY source) AS host_docs FROM worded)
), removed AS (
    SELECT doc_id, count(*) AS removed_lines, sum(len(line))::BIGINT AS removed_words
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line) AS holders FROM lined)
    WHERE holders > 20 OR holders >= 5 AND 100 * holders > 5 * host_docs
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(removed_lines, 0) AS n_removed_lines,
        coalesce(removed_words, 0) AS n_removed_words, n_words = 0 OR 2 * n_removed_words > n_words AS depleted
    FROM worded LEFT JOIN covered USING (doc_id) LEFT JOIN removed USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, NOT (base_failed OR depleted) AS kept,
    n_removed_lines, n_removed_words, depleted
FROM counted
"""

ARCHIVED_PAGES = """
WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32),
        lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[5 * i + 1:5 * i + 5])::INT]
    ), '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to,
    NULL::VARCHAR AS problem
FROM digested
"""
