import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lotgauge.llm.quality_rules import (
    STATISTICS,
    remove_frequent_lines,
    with_text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    words_of,
)


def expected_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(words) < 50 or 2 * len(repeated_positions) > len(words))


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aAé#|  \n\r", k=rng.randrange(300))) for _ in range(200)
    ]
    half_repeated = [f"w{i}" for i in range(30)] + ["r"] * 30
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c",
        "a b c",
        "a a a a",
        generate_text(1, 200_000),
    ]
    texts += [" ".join(half_repeated), " ".join(half_repeated[1:])]
    docs = (
        documents(spark, enumerate(texts))
        .coalesce(2)
        .withColumn("n_words", F.lit("clash"))
    )
    actual = (
        with_text_statistics(docs)
        .orderBy("doc_id")
        .select(*STATISTICS, "base_failed")
        .collect()
    )
    assert actual == [expected_statistics(text) for text in texts]
    assert [row.base_failed for row in actual[-2:]] == [False, True]


def test_removes_frequent_lines_per_host_and_flags_depleted_documents(spark):
    rows = [
        (1, "Page 1 of  9\nalpha beta gamma delta\n\nend", None, "a"),
        (2, "one two three\n page 2 OF 7\r", None, "a"),
        (3, "page 3 of 3\npage 4 of 4", None, "a"),
        (4, "page 1 of 9", None, "b"),
        (4, "page 1 of 9", None, "b"),
        (5, "page 1 of 9\npage 1 of 9\npage 1 of 9", None, "b"),
        (6, "menu\nown", None, None),
        (7, "menu", None, None),
        (None, "mine\nMENU", None, None),
        (8, None, None, "a"),
        (9, " \n", None, "a"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("depleted", "words", "document")}
    )
    actual = remove_frequent_lines(docs, max_docs=2)
    assert set(actual.select("words", "document").collect()) == {("clash", "clash")}
    cleaned_df = actual.select(
        "doc_id", "clean_text", "n_removed_lines", "n_removed_words", "depleted"
    )
    assert Counter(cleaned_df.collect()) == {
        (1, "alpha beta gamma delta\n\nend", 1, 4, False): 1,
        (2, "one two three", 1, 4, True): 1,
        (3, "", 2, 8, True): 1,
        (4, "page 1 of 9", 0, 0, False): 2,
        (5, rows[5][1], 0, 0, False): 1,
        (6, "own", 1, 1, False): 1,
        (7, "", 1, 1, True): 1,
        (None, "mine", 1, 1, False): 1,
        (8, None, 0, 0, True): 1,
        (9, " \n", 0, 0, True): 1,
    }


def test_small_hosts_use_relative_frequency_threshold(spark):
    def make_pages(host, start_id, count):
        return [
            (
                start_id + n,
                generate_text(start_id + n, 9) + "\nfooter" * (n < 5),
                None,
                host,
            )
            for n in range(count)
        ]

    actual = collect_by_doc_id(
        remove_frequent_lines(
            documents(
                spark, make_pages("small", 0, 99) + make_pages("large", 1000, 100)
            )
        )
    )
    assert sorted(doc_id for doc_id, row in actual.items() if row.n_removed_lines) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_frequent_lines(with_text_statistics(documents(spark, []))).collect()
        == []
    )


def test_line_removal_matches_brute_force(spark):
    rng = random.Random(2)
    shared_lines = [
        "Home | About",
        "home  |  ABOUT\r",
        "page 7",
        "PAGE 3",
        " ",
        "",
        *(generate_text(seed, 4) for seed in range(40)),
    ]
    weights = [1 / (rank + 3) for rank in range(len(shared_lines))]
    rows = []
    for doc_id in range(300):
        lines = [
            *rng.choices(shared_lines, weights, k=rng.randrange(5)),
            generate_text(1000 + doc_id, rng.randrange(9)),
        ]
        rows.append(
            (
                doc_id,
                "\n".join(lines),
                None,
                rng.choice(["large"] * 6 + ["small", None]),
            )
        )

    def normalize(line):
        return tuple(words_of(re.sub("[0-9]", "0", line.lower())))

    doc_freqs = Counter(
        (host, line)
        for _, text, _, host in rows
        for line in set(map(normalize, text.split("\n")))
        if line
    )
    docs_per_host = Counter(host for _, text, _, host in rows if words_of(text))
    frequent_lines = {
        key
        for key, count in doc_freqs.items()
        if count > 20 or count >= 5 and 20 * count > docs_per_host[key[0]]
    }
    assert 5 < len(frequent_lines) < sum(count >= 5 for count in doc_freqs.values())
    actual = collect_by_doc_id(remove_frequent_lines(documents(spark, rows)))
    for doc_id, text, _, host in rows:
        clean_lines = [
            line
            for line in text.split("\n")
            if (host, normalize(line)) not in frequent_lines
        ]
        words_before = len(words_of(text))
        words_after = len(words_of(" ".join(clean_lines)))
        row = actual[doc_id]
        assert (row.clean_text, row.n_removed_lines) == (
            "\n".join(clean_lines),
            text.count("\n") + 1 - len(clean_lines),
        )
        assert (row.n_removed_words, row.depleted) == (
            words_before - words_after,
            not words_after or 2 * words_after < words_before,
        )
