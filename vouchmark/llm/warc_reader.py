"""A splittable reader for WARC archives that have one gzip member per record.

Files are split into byte ranges without an index. Each task scans its split for the gzip magic number, validates the
candidate by decoding WARC headers, and reads every record that starts inside the split, even if it ends beyond it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from vouchmark.llm.corpus import (
    CHUNK_BYTES,
    ddl_to_arrow_schema,
    get_shuffle_partitions,
)
from vouchmark.llm.task_files import open_file
from vouchmark.operators.reshape import create_literal_df
from vouchmark.sources.files import Location
from vouchmark.sources.listing import HiddenFiles

_WARC_SCHEMA = "file string, offset long, headers map<string,string>, http_head binary, payload binary"
_WARC_SUFFIX = ".warc.gz"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_HEADER_PATTERN = re.compile(r"([^\s:]+):[ \t]*([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)")
# Maximum size of a stored (uncompressed) deflate block. An archive nested in a payload can look like a valid
# sequence of records for at most this many bytes.
_MAX_STORED_BYTES = 65_535
_BUFFER_BYTES, _STEP_BYTES = 2**20, 2**13


class WarcError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing exactly one WARC record."""


class _WarcRecord(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


def read_warc(spark: SparkSession, folder: str, split_bytes: int = 2**22) -> DataFrame:
    """Read every record of the ``*.warc.gz`` files under a folder exactly once, regardless of ``split_bytes``.

    Each row has the ``file`` and ``offset`` of its gzip member, its ``headers`` keyed by lowercase name, and its block
    split into ``http_head`` (empty unless the block is an HTTP message) and ``payload``. A folder with no archives
    yields no rows. Listing is recursive and includes names starting with _ or a dot, except Hadoop's ``_temporary``
    folders of uncommitted output. Records are never truncated. A corrupt archive fails the job.
    """
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = (
        _list_warc_files(spark, folder)
        .where(col("length") > 0)
        .select("path", split_starts.alias("start"))
    )
    schema = ddl_to_arrow_schema(_WARC_SCHEMA)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_split(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + 64 * len(row["headers"])
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_splits, _WARC_SCHEMA
    )


def _list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, length`` for each archive, including hidden files that Spark's listing skips."""
    visible_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"*{_WARC_SUFFIX}", recursiveFileLookup=True
    )
    hidden_files = (
        Location(spark, f"{folder}/{name}")
        for name in HiddenFiles(spark, folder, _WARC_SUFFIX).find()
    )
    hidden_rows = [
        dict(path=file.qualified(), length=file.size()) for file in hidden_files
    ]
    return visible_df.select("path", "length").union(
        create_literal_df(spark, hidden_rows, "path string, length long")
    )


def _read_split(path: str, start: int, stop: int) -> Iterator[dict]:
    with open_file(path) as file:
        reader = _WarcFileReader(file, path)
        stop = min(stop, reader.size)
        offset = (
            0
            if start == 0
            else next(
                filter(reader.starts_records, reader.candidates(start, stop)), None
            )
        )
        if offset is None:
            return
        while offset < stop:
            headers, block, end = reader.record_at(offset)
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, _, payload = (
                block.partition(_HEADER_TERMINATOR) if is_http else (b"", b"", block)
            )
            yield {
                "file": path,
                "offset": offset,
                "headers": headers,
                "http_head": http_head,
                "payload": payload,
            }
            offset = end
        # Validate past the split boundary, since the next split would skip corrupt data there as a false positive.
        reader.check_run(offset)


class _WarcFileReader:
    def __init__(self, file: pa.NativeFile, path: str) -> None:
        self.size = file.size()
        self._file, self._path = file, path
        self._buffer, self._buffered_from = b"", 0

    def candidates(self, start: int, stop: int) -> Iterator[int]:
        """Yield each offset in the byte range at which the gzip magic number starts."""
        for offset in range(start, stop, _STEP_BYTES):
            window = self._read(
                offset, min(_STEP_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, window)
            )

    def starts_records(self, offset: int) -> bool:
        try:
            self.check_run(offset)
        except WarcError:
            return False
        return True

    def check_run(self, start: int) -> None:
        """Validate records from ``start`` until EOF, or until they span too many bytes to be nested in a payload."""
        offset = start
        while offset < self.size and offset - start <= _MAX_STORED_BYTES:
            offset = self.record_at(offset).end

    def record_at(self, offset: int) -> _WarcRecord:
        data, end = self._inflate(offset)
        header_bytes, _, body = data.partition(_HEADER_TERMINATOR)
        header_fields = _HEADER_PATTERN.findall(header_bytes.decode(errors="replace"))
        headers = {
            name.lower(): " ".join(value.split()) for name, value in header_fields
        }
        content_length = headers.get("content-length", "")
        if not (
            content_length.isdecimal()
            and "warc-type" in headers
            and body[int(content_length) :] == _HEADER_TERMINATOR
        ):
            raise WarcError(
                f"{self._path} has no single whole WARC record at byte {offset}."
            )
        return _WarcRecord(headers, body[: int(content_length)], end)

    def _inflate(self, start: int) -> tuple[bytes, int]:
        """Return a gzip member's decompressed content and end offset. Fail fast if it has no WARC version line."""
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        offset = start
        try:
            while (
                not decompressor.eof
                and offset < self.size
                and (len(data) < 16 or _VERSION_PATTERN.match(data))
            ):
                chunk = self._read(offset, _STEP_BYTES)
                data += decompressor.decompress(chunk)
                offset += len(chunk)
        except zlib.error as error:
            raise WarcError(
                f"{self._path} has a damaged gzip member at byte {start}."
            ) from error
        if not decompressor.eof or not _VERSION_PATTERN.match(data):
            raise WarcError(
                f"{self._path} has no complete gzipped WARC record at byte {start}."
            )
        return bytes(data), offset - len(decompressor.unused_data)

    def _read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self.size)
        if offset < self._buffered_from or stop > self._buffered_from + len(
            self._buffer
        ):
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self.size - offset), offset
            )
            self._buffered_from = offset
        return self._buffer[offset - self._buffered_from : stop - self._buffered_from]
