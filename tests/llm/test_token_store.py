import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotgauge.llm.token_store import (
    read_token_store,
    build_token_index,
    write_token_store,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def vocabulary(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_stored_ids_match_full_text_tokenization(spark, output_dir, name, by_word):
    rng = random.Random(0)
    fragments = [
        *"aAΣİ1.' \n\t\x0b\xa0́ 😀\x00",
        "'s",
        "'LL",
        "<|endoftext|>",
        "word",
        " Größe",
        "ÿµª!? ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000, "zu"),
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    rows = list(enumerate(texts, -4))
    docs = documents(spark, rng.sample(rows, len(rows))).withColumn(
        "ids", F.lit("clash")
    )
    write_token_store(docs, output_dir, vocabulary(name), end_id=2, by_word=by_word)

    tokenizer = Tokenizer.from_file(vocabulary(name))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    stored_rows = [
        row
        for file in sorted(Path(output_dir).glob("*.orc"))
        for row in orc.read_table(file).to_pylist()
    ]
    assert [(row["doc_id"], row["ids"]) for row in stored_rows] == list(
        expected.items()
    )
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert sorted(build_token_index(read_token_store(spark, output_dir)).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(expected.items(), offsets)
    ]


def test_stripes_are_read_in_parallel_and_indexes_prune_rows(
    spark, output_dir, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": "1"})
    docs = documents(
        spark, [(2 * seed, generate_text(seed, 40)) for seed in range(6000)]
    )
    write_token_store(
        docs, output_dir, vocabulary(), end_id=2, by_word=True, stripe_bytes=2**16
    )
    (file,) = Path(output_dir).glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2 and orc.ORCFile(file).row_index_stride == 1000

    def count_scanned_rows(doc_id):
        filtered_df = read_token_store(spark, output_dir).filter(
            F.col("doc_id") == doc_id
        )
        assert len(filtered_df.collect()) == 1 - doc_id % 2
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    assert count_scanned_rows(5001) == 0
    set_conf({"spark.sql.files.maxPartitionBytes": str(file.stat().st_size // 4)})
    assert (
        read_token_store(spark, output_dir)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "a"), (1, "a"), (None, None)], [(None, 0, 1), (1, 1, 2), (1, 3, 2)]),
    ],
)
def test_handles_empty_input_null_ids_and_duplicate_rows(
    spark, output_dir, rows, expected
):
    write_token_store(
        documents(spark, rows), output_dir, vocabulary(), end_id=2, by_word=True
    )
    assert (
        build_token_index(read_token_store(spark, output_dir))
        .orderBy("start")
        .drop("ids_crc32")
        .collect()
        == expected
    )
