"""Read and write token ids as compressed binary files, ordered by ``doc_id``.

A folder contains ``part-<n>.tok`` files and a Parquet ``index`` with one row per block. The compression model is reset
for each block, so blocks can be decoded independently. Block layout (all numbers are little-endian):

* the magic bytes ``TOK1``, then the CRC-32 of the rest of the block;
* the document count, the vocabulary size, the CRC-32 of the token ids, and the sizes of the next two sections;
* the document ids, their null flags, and the document lengths, zlib-compressed;
* the token ids, range-coded.
"""

from __future__ import annotations

import json
import math
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from vouchmark.llm.arrays import (
    iter_chunk_slices,
    to_list_array,
    lengths_to_offsets,
    from_utf8_buffers,
)
from vouchmark.llm.corpus import (
    ddl_to_arrow_schema,
    row_key,
    get_shuffle_partitions,
    clean_text,
)
from vouchmark.llm.range_coder import MAX_VOCAB_SIZE, decode_ids, encode_ids
from vouchmark.llm.task_files import (
    create,
    open_file,
    part_file_name,
    create_output_folder,
)
from vouchmark.llm.tokenizing import WordTokenizer
from vouchmark.operators.ordered import add_running_measures, sum_before
from vouchmark.sources.files import Location
from vouchmark.workspace import materialize

_MAGIC = b"TOK1"
_SEAL, _HEADER = "<4sI", "<IIIQQ"
_BLOCK_INDEX_SCHEMA = "file string, offset long, length long, n_ids long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    file_bytes: int = 2**28,
    block_bytes: int = 2**23,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the token ids to a new folder.

    Each file covers up to about ``file_bytes`` of text and each block about ``block_bytes``; a longer text gets its own
    block. Null or empty text produces only the end id. Null document ids sort first, ties on id are broken by a hash of
    the text, and duplicate rows are preserved. Other columns are ignored, and empty input produces an empty index.
    Raises ``ValueError`` if the tokenizer's tokens cross word boundaries.
    """
    folder = Location(docs.sparkSession, folder).qualified()
    vocab_size = max(WordTokenizer(tokenizer_json).vocabulary, end_id + 1)
    if vocab_size > MAX_VOCAB_SIZE:
        raise ValueError(f"The ids must be below {MAX_VOCAB_SIZE}.")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        tokenizer = WordTokenizer(tokenizer_json)
        file_name = part_file_name(".tok")
        index_rows = []
        with create(folder, file_name) as file:
            for batch in chain([first_batch], batches):
                for row_slice in iter_chunk_slices(
                    pc.binary_length(batch["text"]), block_bytes
                ):
                    ids, offsets = tokenizer.encode(batch["text"][row_slice])
                    ids, block_offset = np.insert(ids, offsets[1:], end_id), file.tell()
                    length = file.write(
                        _serialize_block(
                            batch["doc_id"][row_slice],
                            np.diff(offsets) + 1,
                            ids,
                            vocab_size,
                        )
                    )
                    index_rows.append(
                        {
                            "file": file_name,
                            "offset": block_offset,
                            "length": length,
                            "n_ids": len(ids),
                        }
                    )
        yield pa.RecordBatch.from_pylist(index_rows)

    texts = docs.select(
        col("doc_id").cast("long"), clean_text().alias("text"), row_key()
    )
    create_output_folder(folder)
    n_files, file_id = _assign_output_files(texts, file_bytes)
    blocks_df = (
        texts.repartitionById(n_files, file_id)
        .sortWithinPartitions("row")
        .drop("row")
        .mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA)
    )
    index_df = add_running_measures(
        materialize(blocks_df), [], ["file", "offset"], start=sum_before(col("n_ids"))
    )
    index_df.write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document, where ``start`` is its global token offset.

    ``ids`` is an array or, if ``packed``, a binary of little-endian 32-bit integers. A corrupt block fails the job.
    """
    ddl_schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    folder, arrow_schema = Location(spark, folder).qualified(), ddl_to_arrow_schema(
        ddl_schema
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            with open_file(f"{folder}/{block['file']}") as file:
                data = file.read_at(block["length"], block["offset"])
            doc_ids, lengths, ids = _deserialize_block(
                data, f"{block['file']} at byte {block['offset']}"
            )
            offsets = lengths_to_offsets(lengths)
            ids_column = (
                from_utf8_buffers(ids.astype("<u4").view(np.uint8), 4 * offsets)
                if packed
                else to_list_array(ids, offsets)
            )
            yield pa.record_batch(
                [doc_ids, block["start"] + offsets[:-1], lengths, ids_column],
                schema=arrow_schema,
            )

    return (
        spark.read.parquet(f"{folder}/index")
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_blocks, ddl_schema)
    )


def _assign_output_files(texts: DataFrame, file_bytes: int) -> tuple[int, Column]:
    """Return the file count and each row's file id. Range boundaries come from a running sum of the text sizes."""
    sizes = materialize(
        texts.select("row", (octet_length("text").cast("long") + 1).alias("size"))
    )
    total_bytes = sizes.agg(zeroifnull(F.sum("size"))).first()[0]
    target_files = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / file_bytes),
    )
    cumulative_df = add_running_measures(
        sizes, [], ["row"], before=sum_before(col("size"))
    )
    boundaries_df = cumulative_df.groupBy(
        floor(col("before") / total_bytes * target_files)
    ).agg(F.min("row").alias("row"))
    boundary_keys = (
        boundaries_df.select("row")
        .distinct()
        .orderBy("row")
        .toArrow()["row"]
        .to_pylist()
    )
    boundaries = from_json(
        lit(json.dumps(boundary_keys)), ArrayType(sizes.schema["row"].dataType)
    )

    def binary_search_step(file_id: Column, step: Column) -> Column:
        return when(
            get(boundaries, file_id + step) <= col("row"), file_id + step
        ).otherwise(file_id)

    steps = array(
        *(lit(2**power) for power in range(len(boundary_keys).bit_length(), -1, -1))
    )
    return max(1, len(boundary_keys)), aggregate(steps, lit(0), binary_search_step)


def _serialize_block(
    doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray, vocab_size: int
) -> bytes:
    doc_id_deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
    doc_table = zlib.compress(
        np.stack([doc_id_deltas, doc_ids.is_null().to_numpy(False), lengths]).astype(
            "<i8"
        )
    )
    payload = encode_ids(ids, vocab_size)
    header = struct.pack(
        _HEADER,
        len(lengths),
        vocab_size,
        zlib.crc32(ids.astype("<u4")),
        len(doc_table),
        len(payload),
    )
    body = header + doc_table + payload
    return struct.pack(_SEAL, _MAGIC, zlib.crc32(body)) + body


def _deserialize_block(
    block: bytes, location: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    body = block[struct.calcsize(_SEAL) :]
    if not block.startswith(struct.pack(_SEAL, _MAGIC, zlib.crc32(body))):
        raise ValueError(f"The block in {location} fails its checksum.")
    n_docs, vocab_size, ids_checksum, doc_table_bytes, payload_bytes = (
        struct.unpack_from(_HEADER, body)
    )
    doc_table = zlib.decompress(body[struct.calcsize(_HEADER) :][:doc_table_bytes])
    doc_id_deltas, is_null, lengths = np.frombuffer(doc_table, "<i8").reshape(3, n_docs)
    ids = decode_ids(body[-payload_bytes:], int(lengths.sum()), vocab_size)
    if zlib.crc32(ids.astype("<u4")) != ids_checksum:
        raise ValueError(f"The ids decoded from {location} fail their checksum.")
    return pa.array(np.cumsum(doc_id_deltas), mask=is_null > 0), lengths, ids
