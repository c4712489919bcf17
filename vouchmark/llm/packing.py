"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Pieces are ranked by length and distributed round-robin into *pools* of bounded size. Every pool therefore has the same
length distribution as the corpus, and packing the pools independently costs at most about one extra sequence each. A
task packs one pool using bin completion. Even a length shared by a third of the pieces is spread evenly, without skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)

from vouchmark.llm.arrays import (
    iter_chunk_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    from_utf8_buffers,
)
from vouchmark.llm.bin_completion import pack_sizes
from vouchmark.llm.corpus import ddl_to_arrow_schema, clean_text
from vouchmark.llm.tokenizing import WordTokenizer
from vouchmark.operators.ordered import add_sequential_id
from vouchmark.workspace import LoopState, materialize

_TOKENIZE_CHUNK_BYTES = 2**23
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Each output row has ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``, and
    its token ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing only
    ``end_id``. Null ids and duplicate rows are processed normally, other columns are ignored, and empty input returns
    no rows.
    """
    # Workers reuse broadcast values across tasks, which preserves the tokenizer's word cache.
    tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer_json))
    schema = ddl_to_arrow_schema(_PIECE_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunk_slices(
                pc.binary_length(batch["text"]), _TOKENIZE_CHUNK_BYTES
            ):
                ids, offsets = tokenizer.value.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                n_ids = np.diff(offsets) + 1
                n_pieces = -(-n_ids // capacity)
                doc_index = parent_indices(lengths_to_offsets(n_pieces))
                piece_index = concat_ranges(0, n_pieces)
                lengths = np.minimum(
                    n_ids[doc_index] - piece_index * capacity, capacity
                )
                packed_ids = from_utf8_buffers(
                    ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
                )
                doc_ids = batch["doc_id"][row_slice].take(doc_index)
                yield pa.record_batch(
                    [doc_ids, piece_index, piece_index * capacity, lengths, packed_ids],
                    schema=schema,
                )
            pa.default_memory_pool().release_unused()

    return docs.select(
        col("doc_id").cast("long"), clean_text().alias("text")
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def assign_to_sequences(
    pieces: DataFrame,
    capacity: int,
    pool_pieces: int = 50_000,
    steps_per_piece: float = 40,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, replacing existing columns of those names.

    Every ``length`` must be between 1 and ``capacity``. Keep the other columns narrow, since they are shuffled twice.
    Every piece is assigned, and no pool uses more sequences than best-fit packing would. ``steps_per_piece`` limits the
    search for a better packing; with ``math.inf`` each pool is packed optimally. Ties on length are broken by the other
    columns, so the result does not depend on row order or partitioning. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = col("length").cast("long")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error(f"Lengths must be 1 to {capacity}.")
    )
    df = pieces.select(struct("*").alias("piece"), validated_length.alias("length"))
    df, num_short_pieces = LoopState().save(df, count_where=length < capacity)
    num_pools = max(1, math.ceil(num_short_pieces / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        """Bin-pack one pool, using the rank of each sequence's first piece as its ``sequence_id``."""
        pool = pool.sort_by("rank")
        bins = pack_sizes(
            pool["length"].to_pylist(),
            capacity,
            steps_per_piece * max(len(pool), 2_500),
        )
        sizes = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_offsets = lengths_to_offsets(list(map(len, bins)))
        rank_order = np.argsort(sizes, kind="stable")
        first_in_bin = bin_offsets[parent_indices(bin_offsets)]
        token_offsets = lengths_to_offsets(sizes)
        ranks = pool["rank"].to_numpy()[np.argsort(rank_order)]
        assignments = {
            "sequence_id": ranks[first_in_bin][rank_order],
            "offset": (token_offsets[:-1] - token_offsets[first_in_bin])[rank_order],
        }
        return pa.table({"piece": pool["piece"], **assignments})

    ranked = add_sequential_id(df, "rank", ["length", "piece"], start=0)
    full_pieces = ranked.where(length == capacity).selectExpr(
        "piece", "rank AS sequence_id", "0L AS offset"
    )
    short_pieces = ranked.where(length < capacity).withColumn(
        "pool", (col("rank") % num_pools).cast("int")
    )
    packed_pieces = (
        short_pieces.repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, full_pieces.schema.toNullable())
    )
    return full_pieces.unionByName(packed_pieces).select(
        "piece.*", "sequence_id", "offset"
    )


def pack_sequences(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids`` encoded as in ``tokenize_and_split``, and ``pieces``.

    ``pieces`` lists ``doc_id, piece, offset, length`` for each piece in order, as needed to build an attention mask.
    """
    pieces = tokenize_and_split(docs, tokenizer_json, end_id, capacity)
    pieces = materialize(pieces.withColumn("key", monotonically_increasing_id()))
    assigned = assign_to_sequences(pieces.drop("ids"), capacity).join(
        pieces.select("key", "ids"), "key"
    )
    part = struct(
        "offset", "ids", struct("doc_id", "piece", "offset", "length").alias("place")
    )
    sequences = assigned.groupBy("sequence_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.place").alias("pieces")
    )
