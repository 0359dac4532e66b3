"""WARC reader and writer with support for revisit records, segmented records and chunked HTTP responses."""

from __future__ import annotations

import base64
import gzip
import itertools
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotgauge.llm.warc_files import open_archive, write_partition
from lotgauge.llm.warc_records import (
    WarcFormatError,
    build_chunked_response,
    format_record,
    parse_records,
    payload_digest,
    extract_response_payload,
    parse_int64,
)
from lotgauge.operators.joins import skew_aware_join, bloom_prefilter
from lotgauge.sources.files import Folder
from lotgauge.sources.scratch import materialize

# The WARC 1.1 profile URI for a revisit record whose payload is identical to the original's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_METADATA_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, payload_digest string, "
    "path string, problem string, n_segments long, payload_bytes long"
)
_RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"
# Either a raw segment or an assembled record. The latter has a null segment number and its payload in the block column.
_PART_SCHEMA = f"{_METADATA_SCHEMA}, is_http boolean, segment long, total_length long, block binary"

_BATCH_BYTES = 2**22


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 0,
    segment_bytes: int = 8192,
    chunk_bytes: int = 4096,
    file_records: int = 2**17,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as a WARC archive in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits of it. Only digests are shuffled to find duplicates. Responses use chunked encoding and
    are segmented if their block exceeds ``segment_bytes``. Each file holds up to ``file_records`` records, which bounds
    file size regardless of page size, so a page's segments may span files.

    Each task writes and names its own ``.warc.gz`` files, with one gzip member per record, and overwrites them on
    retry. A ``_SUCCESS`` file marks the archive as complete.

    Null html is written as an empty payload and a null url as 'about:blank'. A page with a null id is always a
    response. Duplicate rows are all written, with the same record id. Rows of one page with different payloads are
    separate captures. Empty input produces an archive with no records. Other columns are ignored.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists(""):
        raise FileExistsError(
            f"{path} exists already. An archive is written to a new folder."
        )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # The second hash guards against crafted SHA-1 collisions.
    hash_columns = {
        "second_hash": F.xxhash64("payload"),
        "sha1": F.unhex(F.sha1("payload")),
    }
    eligible = pages.filter(
        F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
    )
    digests = materialize(eligible.withColumns(hash_columns).drop("payload"))
    canonical = digests.groupBy(*hash_columns).agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    revisits = materialize(
        skew_aware_join(digests, canonical.filter("copies > 1"), *hash_columns)
        .filter("page_id < refers_to")
        .select("page_id", "url", *hash_columns, "refers_to")
    )
    candidates, unmatched = (
        bloom_prefilter(pages, "page_id", revisits.select("page_id"), how)
        for how in ("semi", "anti")
    )
    false_positives = candidates.withColumns(hash_columns).join(
        revisits, ["page_id", *hash_columns], "left_anti"
    )
    captures = unmatched.unionByName(false_positives.drop(*hash_columns)).unionByName(
        revisits, allowMissingColumns=True
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    uri = folder.full_uri()

    def write_files(rows: Iterator[dict]) -> Iterator[dict]:
        records = (
            record
            for page in rows
            for record in _serialize_page(page, date, segment_bytes, chunk_bytes)
        )
        return (
            {"name": name}
            for name in write_partition(
                uri, TaskContext.get().partitionId(), records, file_records
            )
        )

    _map_rows(captures, write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    folder.create_text("_SUCCESS", "")


def read_warc(
    spark: SparkSession, path: str, payloads: bool = True, whole_file_bytes: int = 2**24
) -> DataFrame:
    """Read the gzipped or uncompressed archives under ``path`` into one row per logical record.

    Each file is parsed once, eagerly. Unsegmented records are never shuffled. Segments are repartitioned by record id,
    sorted, deduplicated, validated against the total length and concatenated. ``payload`` is the dechunked body for an
    HTTP response, null for a revisit, and the raw block otherwise. If ``payloads`` is false, each payload is still
    verified and measured before it is dropped.

    Spark loads files of up to ``whole_file_bytes`` in full. Larger files are streamed by the task itself and must be
    on a file system that Arrow supports.

    Corrupt data does not fail the job. The payload is null and ``problem`` is one of 'missing_segment',
    'conflicting_segments', 'wrong_length', 'bad_http', 'bad_chunks' or 'wrong_digest'. A partially readable file yields
    its valid records plus one row with 'bad_header', 'cut_short' or 'bad_compression'.
    """
    all_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    small_files = all_files.filter(F.col("length") <= whole_file_bytes).select(
        "path", "content"
    )
    large_files = all_files.filter(F.col("length") > whole_file_bytes).select("path")

    def finalize_record(parts: Iterable[dict]) -> dict:
        record = _assemble_record(parts)
        return record | dict.fromkeys(
            ["payload", "block"], record.get("payload") if payloads else None
        )

    def parse_files(files: Iterator[dict]) -> Iterator[dict]:
        return (
            finalize_record([part]) if part["segment"] is None else part
            for part in _read_raw_records(files)
        )

    def reassemble(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            finalize_record(parts)
            for _, parts in itertools.groupby(rows, itemgetter("record_id"))
        )

    parts = materialize(
        _map_rows(
            small_files.unionByName(large_files, allowMissingColumns=True),
            parse_files,
            _PART_SCHEMA,
        ),
        large_rows=True,
    )
    segments = parts.filter("segment IS NOT NULL").repartition("record_id")
    assembled = _map_rows(
        segments.sortWithinPartitions("record_id", "segment", "path"),
        reassemble,
        _RECORD_SCHEMA,
    )
    return (
        parts.filter("segment IS NULL")
        .withColumnRenamed("block", "payload")
        .select(assembled.columns)
        .union(assembled)
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return one row per distinct response or revisit in the output of ``read_warc``, without payloads.

    A revisit inherits ``payload_bytes`` from the response it references, and ``refers_to`` is that response's page id.
    If the response is missing, the revisit's ``problem`` is 'missing_response'.
    """
    captures = materialize(
        records.filter("record_type IN ('response', 'revisit')")
        .drop("payload", "path")
        .distinct()
    )
    responses = captures.filter("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = captures.filter("record_type = 'revisit'").drop("payload_bytes")
    resolved = skew_aware_join(
        revisits, originals, "refers_to_record", how="left"
    ).withColumn(
        "problem",
        F.expr(
            "coalesce(problem, if(payload_bytes IS NULL, 'missing_response', NULL))"
        ),
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, limiting output batches by the byte size of the last column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    largest_column = arrow_schema.names[-1]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        buffer, buffer_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_bytes += 512 + len(row.get(largest_column) or b"")
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _record_id(page_id: int | None, digest: str, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{segment}').urn}>"


def _serialize_page(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    is_revisit = page["refers_to"] is not None
    digest = (
        base64.b32encode(page["sha1"]).decode()
        if is_revisit
        else payload_digest(page["payload"])
    )
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
    }
    origin_id = _record_id(page["page_id"], digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        revisit_fields = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], digest),
        }
        yield format_record(fields | revisit_fields, b"")
        return
    fields["Content-Type"] = "application/http;msgtype=response"
    block = build_chunked_response(page["payload"], chunk_bytes)
    offsets = range(0, len(block), segment_bytes)
    yield format_record(
        fields | {"WARC-Segment-Number": 1 if len(offsets) > 1 else None},
        block[:segment_bytes],
    )
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page["page_id"], digest, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield format_record(continuation_fields, block[offset : offset + segment_bytes])


def _read_raw_records(files: Iterator[dict]) -> Iterator[dict]:
    """Yield the raw records of each file, plus an error record for any file that cannot be read to the end."""
    for file in files:
        try:
            with open_archive(file["path"], file["content"]) as stream:
                for fields, block in parse_records(stream):
                    yield _parse_header_metadata(fields) | {
                        "path": file["path"],
                        "block": block,
                    }
        except WarcFormatError as error:
            yield {"path": file["path"], "problem": str(error), "segment": None}
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"path": file["path"], "problem": "bad_compression", "segment": None}


def _parse_header_metadata(fields: dict[str, str]) -> dict:
    """Extract metadata from a record's header. Continuation records use the id of their origin record."""
    return {
        "record_id": fields.get("warc-segment-origin-id")
        or fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": _extract_sha1_digest(fields.get("warc-payload-digest", "")),
        "is_http": fields.get("content-type", "").startswith("application/http"),
        "segment": parse_int64(fields.get("warc-segment-number")),
        "total_length": parse_int64(fields.get("warc-segment-total-length")),
    }


def _extract_sha1_digest(labelled_digest: str) -> str | None:
    algorithm, _, digest = labelled_digest.upper().partition(":")
    return digest if algorithm == "SHA1" and len(digest) == 32 else None


def _assemble_record(parts: Iterable[dict]) -> dict:
    """Assemble and validate a logical record from its raw parts, which must be sorted by segment number."""
    segments, problem = [], None
    for part in parts:
        if not segments or part["segment"] != segments[-1]["segment"]:
            segments.append(part)
        elif part["block"] != segments[-1]["block"]:
            problem = "conflicting_segments"
    record = segments[0] | {
        "n_segments": len(segments),
        "problem": problem or segments[0].get("problem"),
    }
    if record["problem"] or record["record_type"] == "revisit":
        return record
    try:
        block = _concat_segments(segments)
        payload = extract_response_payload(block) if record["is_http"] else block
    except WarcFormatError as error:
        return record | {"problem": str(error)}
    digest = payload_digest(payload)
    if record["payload_digest"] not in (None, digest):
        return record | {"problem": "wrong_digest"}
    return record | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _concat_segments(segments: list[dict]) -> bytes:
    block = b"".join(part["block"] for part in segments)
    segment_numbers = [part["segment"] for part in segments]
    total_length = segments[-1]["total_length"]
    if segment_numbers != [None] and (
        segment_numbers != list(range(1, len(segment_numbers) + 1))
        or total_length is None
    ):
        raise WarcFormatError("missing_segment")
    if total_length not in (None, len(block)):
        raise WarcFormatError("wrong_length")
    return block
