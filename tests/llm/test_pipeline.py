from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from lotgauge.llm.queries import production_mix
from lotgauge.operators.reshape import create_local_df
from lotgauge.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text, token_ids, words_of


def write_labels(spark, data_dir, rows):
    create_local_df(spark, rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_removes_only_expected_rows(spark, output_dir):
    languages = {doc_id: ["ka", "zu"][doc_id % 2] for doc_id in range(60)}
    clean = {
        doc_id: generate_text(doc_id, 200 if doc_id else 50_000, lang)
        for doc_id, lang in languages.items()
    }
    low_quality = {
        doc_id: generate_text(doc_id, 200).replace(" ", "### ")
        for doc_id in range(100, 120)
    }
    duplicates = {200: clean[2], 201: clean[4].upper() + " tail"}
    unknown_language = {
        300: None,
        301: "",
        302: "123 456",
        303: generate_text(1, 200, "el"),
    }
    texts = clean | low_quality | duplicates | unknown_language
    rows = [
        (doc_id, text, languages.get(doc_id), ["a", "b", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    write_labels(
        spark,
        output_dir,
        [(doc_id, int(doc_id < 100)) for doc_id in [*range(30), *range(100, 110)]]
        + [(201, 1)],
    )
    docs = documents(spark, rows + rows[5:6]).withColumns(
        {name: F.lit("clash") for name in ("score", "kept", "size")}
    )

    stage_counts, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, output_dir))
        assert docs.columns == columns
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert [set(ids) for ids in stage_counts[:3]] == [
        {*clean, *low_quality, *duplicates},
        {*clean, *duplicates},
        set(clean),
    ]
    assert stage_counts[1][5] == 2 and stage_counts[2] == Counter(clean.keys())
    assert set(stage_counts[3]) <= set(clean) and max(stage_counts[3].values()) == 2
    packed = (
        corpus_pipeline.packed_batches(spark, docs, output_dir)
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert dict(packed) == {
        doc_id: count * len(token_ids(texts[doc_id]))
        for doc_id, count in stage_counts[3].items()
    }


def test_pipeline_handles_empty_corpus(spark, output_dir):
    write_labels(spark, output_dir, [])
    documents(spark, []).write.parquet(f"{output_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, output_dir).collect() == []


def test_language_filter_does_not_drop_unlabeled_corpus(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 20)),
            (2, generate_text(2, 20, "el")),
            (3, "123"),
            (4, None),
        ],
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.known_languages(spark, docs, "").collect()
    ) == [1, 2]


def test_quality_filter_applies_per_row_with_duplicate_or_null_ids(spark, output_dir):
    def make_noisy_text(seed):
        return generate_text(seed, 100).replace(" ", "### ")

    clean = [
        *((doc_id, generate_text(doc_id, 100)) for doc_id in range(31)),
        (None, generate_text(31, 100)),
    ]
    rows = [
        *clean,
        *((doc_id, make_noisy_text(doc_id)) for doc_id in range(100, 112)),
        (30, make_noisy_text(30)),
        (None, make_noisy_text(31)),
    ]
    write_labels(
        spark,
        output_dir,
        [(doc_id, int(doc_id < 100)) for doc_id in [*range(30), *range(100, 112)]],
    )
    filtered_df = corpus_pipeline.good_quality(
        spark, documents(spark, rows), output_dir
    )
    assert Counter(filtered_df.select("doc_id", "text").collect()) == Counter(clean)


def test_deduplication_keeps_one_copy_of_identical_rows(spark):
    distinct_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(2, 30)),
        (2, generate_text(3, 30)),
        (4, None),
        (None, generate_text(4, 30)),
    ]
    docs = documents(
        spark, distinct_rows * 3 + [(3, generate_text(3, 30))] * 2 + [(5, "alone")]
    )
    deduplicated_df = corpus_pipeline.distinct_documents(
        spark, docs.withColumn("row", F.lit("clash")), ""
    )
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        [*distinct_rows, (5, "alone")]
    )


def test_duplicate_ids_do_not_fan_out_in_mix(spark):
    sizes = [
        (1, 10),
        (1, 10),
        (1, 10),
        (2, 20),
        (2, 30),
        (None, 40),
        (None, 50),
        (3, 60),
        (4, 0),
    ]
    docs = documents(
        spark, [(doc_id, generate_text(size, size)) for doc_id, size in sizes]
    ).withColumn("size", F.lit("clash"))
    allocation = production_mix(docs).allocation().filter("copies > 0").collect()
    mixed_rows = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    actual = Counter((row.doc_id, len(words_of(row.text))) for row in mixed_rows)
    assert actual == {(row.doc_id, row.size): row.copies for row in allocation}
