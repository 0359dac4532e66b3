import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotgauge.llm.queries import archived_pages
from lotgauge.llm.warc import build_capture_index, read_warc, write_warc
from lotgauge.llm.warc_files import write_partition
from lotgauge.llm.warc_records import (
    WarcFormatError,
    build_chunked_response,
    format_record,
    extract_response_payload,
)
from lotgauge.operators.reshape import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, write_data_dir, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\n\r\n"


def test_payloads_round_trip_across_segments_and_files(spark, output_dir):
    # Synthetic pages whose content mimics WARC and HTTP framing.
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\x00é😀"
    htmls = {
        -1: framing * 9,
        2: "",
        3: generate_text(1, 20_000, "el"),
        6: "same",
        None: "same",
    }
    rows = [
        (page_id, "http://x.example/a b\r\nWARC-Type: é", html)
        for page_id, html in htmls.items()
    ]
    rows += [
        (1, None, None),
        (4, "u", "same"),
        (5, "u", "same"),
        (5, "u", "same"),
        rows[0],
    ]
    pages_df = create_local_df(spark, rows, PAGES_SCHEMA).withColumn(
        "refers_to", F.lit("clash")
    )
    write_warc(
        pages_df, output_dir, segment_bytes=301, chunk_bytes=77, file_records=100
    )

    records_df = read_warc(spark, output_dir)
    responses = records_df.filter("record_type = 'response'").collect()
    assert {row.page_id: row.payload.decode() for row in responses} == htmls
    assert max(row.n_segments for row in responses) > 500
    assert {row.url for row in responses} == {
        "http://x.example/a%20b%0D%0AWARC-Type:%20%C3%A9"
    }
    index = build_capture_index(records_df).collect()
    assert len(index) == 8 and not any(row.problem for row in index)
    revisits = {
        row.page_id: (row.refers_to, row.payload_bytes)
        for row in index
        if row.record_type == "revisit"
    }
    assert revisits == {1: (2, 0), 4: (6, 4), 5: (6, 4)}
    assert {row.payload_digest for row in index if row.page_id in (1, 2)} == {
        "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, output_dir):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(
        create_local_df(spark, rows, PAGES_SCHEMA), output_dir, min_revisit_bytes=3
    )
    assert read_warc(spark, output_dir).filter("record_type = 'revisit'").select(
        "page_id"
    ).collect() == [(3,)]


@pytest.mark.parametrize(
    "whole_file_bytes", [2**24, 0], ids=["handed_over", "streamed"]
)
def test_corrupt_records_are_flagged_without_affecting_valid_records(
    spark, tmp_path, whole_file_bytes
):
    # Archives that are deliberately corrupted for this test.
    block = build_chunked_response(b"payload", 3)

    def make_record(record_id, content, **headers):
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "Content-Type": "application/http",
        }
        return format_record(
            fields | {key.replace("_", "-"): value for key, value in headers.items()},
            content,
        )

    def make_continuation(origin_id, number, content, total_length=None):
        fields = {
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total_length,
        }
        return format_record({"WARC-Type": "continuation", **fields}, content)

    record_ids = ["sound", "gap", "unfinished", "short", "conflict"]
    initial_records = [
        make_record(record_id, block[:10], WARC_Segment_Number=1)
        for record_id in record_ids
    ]
    initial_records += [
        make_record("digest", block, WARC_Payload_Digest="sha1:" + "A" * 32),
        make_record("chunks", block[:-5]),
    ]
    initial_records += [
        make_record("lonely", b"", WARC_Type="revisit", WARC_Refers_To="gone")
    ]
    continuations = [
        make_continuation("sound", 3, block[20:], len(block)),
        *[make_continuation("sound", 2, block[10:20])] * 2,
    ]
    continuations += [
        make_continuation("gap", 3, block[20:], len(block)),
        make_continuation("unfinished", 2, block[10:20]),
    ]
    continuations += [
        make_continuation("short", 2, block[11:], len(block)),
        make_continuation("conflict", 2, b"a"),
        make_continuation("conflict", 2, b"b"),
    ]
    (tmp_path / "starts.warc").write_bytes(
        b"".join(initial_records) + make_record("cut", block)[:-9]
    )
    (tmp_path / "rests.warc.gz").write_bytes(
        b"".join(map(gzip.compress, continuations))
        + gzip.compress(initial_records[0])[:12]
    )
    (tmp_path / "other.warc").write_bytes(b"not an archive")

    records_df = read_warc(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert set(
        records_df.select(
            "record_id", "problem", F.col("payload").cast("string")
        ).collect()
    ) == {
        ("sound", None, "payload"),
        ("lonely", None, None),
        ("gap", "missing_segment", None),
        ("unfinished", "missing_segment", None),
        ("short", "wrong_length", None),
        ("conflict", "conflicting_segments", None),
        ("digest", "wrong_digest", None),
        ("chunks", "bad_chunks", None),
        (None, "cut_short", None),
        (None, "bad_compression", None),
        (None, "bad_header", None),
    }
    assert (
        build_capture_index(records_df).filter("record_id = 'lonely'").first().problem
        == "missing_response"
    )


def test_extract_payload_strips_chunk_extensions_and_trailers_and_preserves_plain_bodies():
    assert (
        extract_response_payload(
            CHUNKED_RESPONSE_HEADER
            + b"A;name=x\r\n0123456789\r\n1\r\n!\r\n0\r\nEnd: y\r\n\r\n"
        )
        == b"0123456789!"
    )
    assert extract_response_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\n!") == b"1\r\n!"
    with pytest.raises(WarcFormatError, match="bad_chunks"):
        extract_response_payload(CHUNKED_RESPONSE_HEADER + b"2\r\nabc\r\n0\r\n\r\n")


def test_empty_input_writes_empty_archive(spark, output_dir):
    write_warc(create_local_df(spark, [], PAGES_SCHEMA), output_dir)
    assert build_capture_index(read_warc(spark, output_dir)).collect() == []


def test_revisit_preserves_other_payloads_with_same_page_id(spark, output_dir):
    rows = [(1, "u", "old"), (2, "u", "old"), (2, "u", "new"), (3, "u", "new")]
    write_warc(create_local_df(spark, rows, PAGES_SCHEMA), output_dir)
    index_df = build_capture_index(read_warc(spark, output_dir))
    assert set(
        index_df.select("page_id", "record_type", "refers_to", "problem").collect()
    ) == {
        (1, "revisit", 2, None),
        (2, "response", None, None),
        (2, "revisit", 3, None),
        (3, "response", None, None),
    }


def test_writes_standard_warc_gz_files(spark, output_dir):
    write_warc(
        create_local_df(
            spark, [(i, "u", generate_text(i, 9)) for i in range(5)], PAGES_SCHEMA
        ),
        output_dir,
        file_records=2,
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(output_dir).glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 5


def test_capture_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(4)
    htmls = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, rng.choice([3, 900, 6000]), "zu") for seed in range(25)),
    ]
    rows = [(page_id, "u", rng.choice(htmls)) for page_id in range(-5, 90)]
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    expected = []
    for page_id, payload in payloads.items():
        response_id = max(
            other_id
            for other_id, other_payload in payloads.items()
            if other_payload == payload
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
                None,
            )
        )
    result_df = archived_pages(
        spark,
        write_data_dir(tmp_path, pages=create_local_df(spark, rows, PAGES_SCHEMA)),
    )
    assert sorted(result_df.collect()) == expected


def test_failed_and_retried_tasks_write_records_exactly_once(spark, tmp_path):
    records = [
        format_record({"WARC-Type": "resource", "WARC-Record-ID": record_id}, b"x")
        for record_id in "abcde"
    ]
    archive_dir = f"{tmp_path}/a folder"

    def yield_then_fail():
        yield from records[:3]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        write_partition(f"file:{archive_dir}", 7, yield_then_fail(), file_records=2)
    assert not list(Path(archive_dir).glob("*.warc.gz"))
    for attempt in (records, records[::-1]):
        assert (
            write_partition(f"file:{archive_dir}", 7, attempt, file_records=2)[-1]
            == "part-00007-002.warc.gz"
        )
    assert sorted(
        row.record_id
        for row in read_warc(spark, archive_dir, whole_file_bytes=0).collect()
    ) == list("abcde")


def test_archive_is_not_rescanned_or_overwritten(spark, output_dir):
    pages_df = create_local_df(
        spark, [(1, "u", "short"), (2, "u", "long" * 5000)], PAGES_SCHEMA
    )
    write_warc(pages_df, output_dir)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)
    records_df = read_warc(spark, output_dir, payloads=False)
    assert not any(output_dir in path for path in records_df.inputFiles())
    actual = records_df.select(
        "page_id", "n_segments", "payload_bytes", "payload"
    ).collect()
    assert sorted(actual) == [(1, 1, 5, None), (2, 3, 20_000, None)]
