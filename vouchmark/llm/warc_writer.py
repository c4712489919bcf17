"""Write web pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads."""

from __future__ import annotations

import base64
import gzip
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    sha1,
    struct,
    unhex,
)

from vouchmark.functions.numbers import is_true
from vouchmark.llm.arrays import iter_chunk_slices
from vouchmark.llm.corpus import (
    CHUNK_BYTES,
    join_lookup,
    join_materialized_lookup,
    clean_text,
)
from vouchmark.llm.task_files import create, part_file_name, create_output_folder
from vouchmark.sources.files import Location
from vouchmark.workspace import materialize, materialize_with_count

PAGE_ID_HEADER = "Page-Id"

# The WARC profile URI for a revisit record whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder and return ``file, records, bytes``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as a
    response record and the rest as revisit records. Rows tied for the largest id are all responses, and null ids sort
    lowest. A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Pages are never split
    across records, and duplicate rows get distinct record ids. Other columns are ignored; empty input writes no files.
    """
    folder, payload = Location(pages.sparkSession, folder).qualified(), clean_text(
        "html"
    ).cast("binary")
    payload_df = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payload_df = payload_df.withColumns(
        {"size": length("payload"), "digest": unhex(sha1("payload"))}
    )
    records_df = _add_original_ids(payload_df, min_revisit_bytes)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = part_file_name(".warc.gz")
        record_count = 0
        bytes_written = 0
        with create(folder, file_name) as archive:
            for batch in chain([first_batch], batches):
                for chunk in iter_chunk_slices(
                    pc.binary_length(batch["payload"]), CHUNK_BYTES
                ):
                    for page in batch[chunk].to_pylist():
                        bytes_written += archive.write(
                            _build_gzip_member(
                                date, f"{file_name}:{record_count}", **page
                            )
                        )
                        record_count += 1
        yield pa.record_batch(
            {"file": [file_name], "records": [record_count], "bytes": [bytes_written]}
        )

    create_output_folder(folder)
    return materialize(
        records_df.mapInArrow(write_partition, "file string, records long, bytes long")
    )


def _add_original_ids(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each duplicate payload's ``original`` page id, and flag the single row revisits refer to as ``led_to``."""
    page_counts = (
        df.where(col("size") >= min_revisit_bytes).groupBy("digest", "page_id").count()
    )
    max_page = F.max(struct("page_id", "count"))
    digest_stats = page_counts.groupBy("digest").agg(
        F.sum("count"), max_page["page_id"], max_page["count"] > 1
    )
    duplicates = digest_stats.toDF("digest", "copies", "original", "tied").where(
        col("copies") > 1
    )
    originals, original_count = materialize_with_count(duplicates.drop("copies"))
    joined_df = join_materialized_lookup(
        df, originals, original_count, "digest", "left", "page_id"
    )
    flagged_df = joined_df.withColumn(
        "led_to", is_true(col("page_id") == col("original"))
    )
    if originals.where("tied").isEmpty():
        return flagged_df.drop("tied")
    is_tied = col("led_to") & col("tied")
    tied_df = materialize(
        flagged_df.where(is_tied).withColumn("turn", monotonically_increasing_id())
    )
    resolved_df = join_lookup(
        tied_df,
        tied_df.groupBy("digest").agg(F.min("turn").alias("first")),
        "digest",
        "inner",
        "turn",
    )
    resolved_df = resolved_df.withColumn("led_to", col("turn") == col("first")).drop(
        "turn", "first"
    )
    return flagged_df.where(~is_tied).unionByName(resolved_df).drop("tied")


def _build_gzip_member(
    date: str,
    place: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    size: int,
    digest: bytes,
    original: int | None,
    led_to: bool,
) -> bytes:
    is_revisit = original not in (None, page_id)
    block = _HTTP_HEADER_TEMPLATE % size + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _build_record_id(page_id if led_to else place, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _build_record_id(original, digest) if is_revisit else None,
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=6,
        mtime=0,
    )


def _build_record_id(record_key: int | str, digest: bytes) -> str:
    """Build a deterministic record id.

    Revisit targets are keyed by page id so that any task can derive their id. Other records are keyed by file name
    and record index.
    """
    return (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_key}:{digest.hex()}')}>"
    )
