"""Executor-side WARC file I/O on file systems that Arrow supports, such as HDFS and S3."""

from __future__ import annotations

import gzip
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

_BUFFER_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"


def write_partition(
    folder_uri: str, partition_id: int, records: Iterable[bytes], file_records: int
) -> list[str]:
    """Write a partition's records, one gzip member per record, and return the file names.

    Records go to hidden temporary files, which are renamed once all are complete. The final names are derived from
    ``partition_id``, so a retried task overwrites its own files instead of creating duplicates.
    """
    filesystem, folder = _resolve_filesystem(folder_uri)
    records, temp_paths = iter(records), {}
    for first_record in records:
        temp_path = temp_paths[
            f"part-{partition_id:05d}-{len(temp_paths):03d}.warc.gz"
        ] = f"{folder}/_draft-{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for record in itertools.chain(
                [first_record], itertools.islice(records, file_records - 1)
            ):
                stream.write(zlib.compress(record, 1, wbits=31))
    for name, temp_path in temp_paths.items():
        filesystem.move(temp_path, f"{folder}/{name}")
    return list(temp_paths)


@contextmanager
def open_archive(uri: str, content: bytes | None = None) -> Iterator[BinaryIO]:
    """Open an archive as a byte stream, decompressing it if gzipped. If ``content`` is None, stream from ``uri``."""
    if content is None:
        filesystem, path = _resolve_filesystem(uri)
        source = filesystem.open_input_stream(path, compression=None)
    else:
        source = io.BytesIO(content)
    with io.BufferedReader(source, _BUFFER_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark URI, which is not percent-encoded and uses ``s3a:`` for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
