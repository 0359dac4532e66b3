"""Rule-based quality filtering: per-document text statistics and per-host boilerplate removal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotgauge.llm.text import (
    Shingles,
    Words,
    count_flags_per_run,
    is_space,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
    make_text_udf,
    utf8_bytes,
)
from lotgauge.operators.joins import skew_aware_join
from lotgauge.sources.scratch import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters counted as symbols, and the word n-gram size used to detect repetition.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add five counts computed from ``text`` (all 0 for null text) and the ``base_failed`` flag.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts ``SYMBOLS``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a trigram that occurs more than once. A text fails if it has too few words or too many repeated words. Existing
    columns with these names are overwritten. Texts are never truncated, and empty input returns no rows.
    """
    counts = make_text_udf(
        _compute_text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )("text")
    failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    return docs.withColumns({name: counts[name] for name in STATISTICS}).withColumn(
        "base_failed", failed
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_docs: int = 20,
    max_host_percent: int = 5,
    min_docs: int = 5,
    min_remaining_percent: int = 50,
) -> DataFrame:
    """Remove boilerplate lines, such as menus, banners and footers, that repeat across a host's pages.

    Lines are normalised by lowercasing, mapping digits to zero and collapsing whitespace. A line is removed if it
    appears in more than ``max_docs`` distinct documents of its host. To handle small hosts, it is also removed if it
    appears in at least ``min_docs`` documents and in more than ``max_host_percent`` of the host's non-blank documents.

    Returns every row with ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and ``depleted``, which is true if
    no words, or less than ``min_remaining_percent`` of them, remain. Existing columns with these names are overwritten.
    Null text stays null. Null hosts and ids are treated as regular values. Rows with the same ``doc_id``, host and text
    count as one document. Empty input returns no rows. To handle skew from lines that appear on every page, counts are
    aggregated map-side and the join is split across tasks.
    """
    input_df = docs.drop("clean_text", "n_removed_lines", "n_removed_words", "depleted")
    doc_key = F.struct(
        "doc_id",
        F.xxhash64(host_col, F.isnull(host_col)).alias("host"),
        F.xxhash64("text").alias("digest"),
    )
    profile_udf = make_text_udf(
        _line_profiles,
        "words long, lines array<struct<number: int, line: long, words: long>>",
    )
    profiles = materialize(
        input_df.select(doc_key.alias("document"), profile_udf("text").alias("profile"))
    )

    non_blank = profiles.filter("profile.words > 0")
    lines = non_blank.selectExpr(
        "document",
        "document.host",
        "profile.words AS all_words",
        "inline(profile.lines)",
    )
    line_doc_counts = lines.groupBy("line", "host").agg(
        F.count_distinct("document").alias("holders")
    )
    host_doc_counts = non_blank.groupBy("document.host").agg(
        F.count_distinct("document").alias("docs")
    )
    frequent_lines = skew_aware_join(
        line_doc_counts.filter(F.col("holders") >= min(min_docs, max_docs)),
        host_doc_counts,
        "host",
    ).filter(
        f"holders > {max_docs} OR holders >= {min_docs} AND 100 * holders > {max_host_percent} * docs"
    )
    removals = (
        skew_aware_join(lines, frequent_lines, "line", "host", how="left_semi")
        .select("document", "all_words", "number", "words")
        .distinct()
        .groupBy("document", "all_words")
        .agg(F.collect_list("number").alias("numbers"), F.sum("words").alias("words"))
    )

    has_word = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = input_df.select(
        F.struct("*").alias("given"),
        doc_key.alias("document"),
        has_word.alias("has_word"),
    )
    is_depleted = f"words = all_words OR 100 * (all_words - words) < {min_remaining_percent} * all_words"
    return keyed.join(removals, "document", "left").select(
        "given.*",
        _remove_lines(F.col("given.text"), F.col("numbers")).alias("clean_text"),
        F.expr("bigint(coalesce(array_size(numbers), 0)) AS n_removed_lines"),
        F.expr("coalesce(words, 0) AS n_removed_words"),
        F.expr(f"coalesce({is_depleted}, NOT has_word) AS depleted"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Passing the lines through a lambda splits the text once rather than once per line.
    return F.when(line_numbers.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining)[0]
    )


def _line_profiles(texts: pa.Array) -> pa.Array:
    """Return each text's word count and, per non-blank line, its line number, normalised hash and word count."""
    line_numbers = []
    hashes = []
    line_word_counts = []
    line_counts = []
    word_counts = []
    for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist():
        start = len(line_numbers)
        for line_number, line in enumerate(
            text.translate(_DIGITS_TO_ZERO).split(b"\n")
        ):
            if words := line.split():
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
                line_word_counts.append(len(words))
        line_counts.append(len(line_numbers) - start)
        word_counts.append(sum(line_word_counts[start:]))
    lines = to_struct_array(
        number=np.array(line_numbers, np.int32),
        line=np.array(hashes, np.uint64).view(np.int64),
        words=np.array(line_word_counts, np.int64),
    )
    return to_struct_array(
        words=np.array(word_counts), lines=to_list_array(lines, np.array(line_counts))
    )


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    words = Words.of(texts)
    is_space_or_continuation = is_space(data) | (data & 0xC0 == 0x80)
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(offsets)
        - count_flags_per_run(is_space_or_continuation, offsets),
        n_symbols=count_flags_per_run(
            np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool), offsets
        ),
        n_dup_lines=np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            np.int64,
        ),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles = Shingles(words, REPEAT_WINDOW)
    shingle_ids = pc.dictionary_encode(
        shingles.keys() * len(words.counts) + shingles.owners
    ).indices.to_numpy()
    offsets = counts_to_offsets(words.counts)
    starts = concat_ranges(offsets[:-1], shingles.counts)[
        np.bincount(shingle_ids)[shingle_ids] > 1
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for position in range(REPEAT_WINDOW):
        is_repeated[starts + position] = True
    return count_flags_per_run(is_repeated, offsets)
