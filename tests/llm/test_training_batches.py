from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lotgauge.llm.queries import EOS_TOKEN_ID, document_batches, production_batches
from lotgauge.llm.training_batches import group_into_batches
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, token_ids


def test_sample_documents_can_be_reconstructed_from_batches(spark, sample_dir):
    chunks_by_doc, total_tokens = defaultdict(list), 0
    for batch in group_into_batches(document_batches(spark, sample_dir)).collect():
        (seq_len,) = {len(ids) for ids in batch.input_ids}
        assert seq_len <= 2048 and seq_len * len(batch.input_ids) <= 32_768
        total_tokens += seq_len * len(batch.input_ids)
        for doc_id, start, length, ids in zip(
            batch.doc_ids, batch.starts, batch.lengths, batch.input_ids
        ):
            assert set(ids[length:]) <= {EOS_TOKEN_ID}
            chunks_by_doc[doc_id].append((start, ids[:length]))
    rebuilt = {
        doc_id: [token for _, ids in sorted(chunks) for token in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert rebuilt == {doc["doc_id"]: token_ids(doc["text"]) for doc in docs}
    assert total_tokens < 1.15 * sum(map(len, rebuilt.values()))


def test_batches_include_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text(1, 9000))] * 2,
        (21, "ka"),
        (21, "to"),
        (None, "ka"),
        (None, "ra mo"),
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["ids", "start", "sequence"], F.lit("clash"))
    )
    actual = production_batches(docs_df).collect()
    encoded = [(doc_id, token_ids(text)) for doc_id, text in rows]
    expected = [
        (doc_id, start, *ids[start : start + 2048])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    assert Counter(
        (row.doc_id, row.start, *row.input_ids[: row.length]) for row in actual
    ) == Counter(expected)
    assert len({(row.batch_id, row.slot) for row in actual}) == len(actual)
