"""Find strings at edit distance 1 without pairwise comparison.

Two strings differ by one substitution exactly when deleting the same position from both gives the same *deletion
variant* (the ``stem`` column), and by one insertion exactly when the shorter is a deletion variant of the longer.
Each string is exploded into its variants, and only strings that share one are joined. Variants are shuffled as
128-bit hashes, which keeps the shuffle size linear rather than quadratic in string length.

Strings are deduplicated first. Skewed keys (halves or variants shared by many distinct strings, such as numbered
placeholder names) are salted in every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    first,
    floor,
    left,
    lit,
    nth_value,
    overlay,
    right,
    sequence,
    struct,
    when,
    xxhash64,
)

from vouchmark.operators.joins import (
    find_skewed_keys,
    materialize_skewed_keys,
    lookup_join,
)
from vouchmark.operators.reduce import find_shared_keys
from vouchmark.operators.reshape import explode_records
from vouchmark.workspace import materialize, materialize_with_count

_NO_DELETION = 0


def count_one_edit_neighbours(
    df: DataFrame, scope_column: str, text_column: str
) -> DataFrame:
    """Return the count (``neighbours``) and minimum (``first_neighbour``) of neighbours per scope and string with any."""
    variants_df, skewed_keys_df = _find_shared_deletion_variants(
        df, scope_column, text_column
    )
    # Strings in a window partition differ in a single character, so its size is bounded by the alphabet.
    window = (
        _substitution_window()
        .orderBy(text_column)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lowest = first(text_column).over(window)
    second_lowest = nth_value(text_column, 2).over(window)
    substitutions_df = variants_df.where(col("position") != _NO_DELETION).select(
        scope_column,
        text_column,
        (count("*").over(window) - 1).alias("neighbours"),
        when(col(text_column) == lowest, second_lowest)
        .otherwise(lowest)
        .alias("neighbour"),
    )
    insertions_deletions_df = _find_deletion_neighbours(
        variants_df, scope_column, text_column, skewed_keys_df
    ).select(
        scope_column,
        explode_records(
            {text_column: col(src), "neighbours": 1, "neighbour": col(dst)}
            for src, dst in ((text_column, "neighbour"), ("neighbour", text_column))
        ),
    )
    return (
        substitutions_df.where(col("neighbours") > 0)
        .unionByName(insertions_deletions_df)
        .groupBy(scope_column, text_column)
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.min("neighbour").alias("first_neighbour"),
        )
    )


def build_one_edit_edges(
    df: DataFrame, scope_column: str, text_column: str
) -> DataFrame:
    """Build a sparse set of string-to-``neighbour`` edges in which any two strings at edit distance 1 are connected."""
    variants_df, skewed_keys_df = _find_shared_deletion_variants(
        df, scope_column, text_column
    )
    substitutions_df = variants_df.where(col("position") != _NO_DELETION).select(
        scope_column,
        text_column,
        F.min(text_column).over(_substitution_window()).alias("neighbour"),
    )
    return substitutions_df.where(col(text_column) != col("neighbour")).unionByName(
        _find_deletion_neighbours(
            variants_df, scope_column, text_column, skewed_keys_df
        )
    )


def _find_shared_deletion_variants(
    df: DataFrame, scope_column: str, text_column: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the variants shared by multiple strings in a scope, with those strings and the deleted ``position``.

    The second result contains the skewed variants, or is None if there are none.
    """
    full_text = col(text_column)
    position = col("position")
    texts_df, text_count = materialize_with_count(
        _filter_candidates_by_half(df, scope_column, text_column).withColumn(
            "text_id", _hash_scoped_text(scope_column, full_text)
        )
    )
    variant = when(position == _NO_DELETION, full_text).otherwise(
        overlay(full_text, lit(""), position, 1)
    )
    variants_df = texts_df.withColumn(
        "position", explode(sequence(lit(_NO_DELETION), F.length(text_column)))
    ).select(
        "text_id", "position", _hash_scoped_text(scope_column, variant).alias("stem")
    )
    shared_df, skewed_keys_df = _filter_shared_keys(
        variants_df, "stem", "text_id", text_count
    )
    return (
        materialize(shared_df.join(texts_df, "text_id").drop("text_id")),
        skewed_keys_df,
    )


def _filter_candidates_by_half(
    df: DataFrame, scope_column: str, text_column: str
) -> DataFrame:
    """Return the distinct strings that may have a neighbour, using four blocking keys each, not one per character.

    A single edit leaves either the first or the last half of the shorter string unchanged. Each string emits its two
    halves both as the shorter and as the longer of a pair, so no pair is missed.
    """
    length = F.length(text_column)
    half_hashes = [
        xxhash64(
            scope_column,
            shorter_length,
            lit(side),
            substring_fn(text_column, floor(shorter_length / 2).cast("int")),
        )
        for shorter_length in (length, length - 1)
        for side, substring_fn in enumerate((left, right))
    ]
    texts_df, text_count = materialize_with_count(
        df.select(scope_column, text_column).dropna().distinct()
    )
    candidates_df, _ = _filter_shared_keys(
        texts_df.withColumn("half", explode(array(*half_hashes))),
        "half",
        text_column,
        text_count,
    )
    return candidates_df.select(scope_column, text_column).distinct()


def _filter_shared_keys(
    df: DataFrame, key: str, id_column: str, id_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows whose key is shared by multiple IDs, and the skewed keys that were salted in the join."""
    skewed_keys_df = find_skewed_keys(df, key, id_column, id_count)
    if skewed_keys_df is not None:
        skewed_keys_df = materialize_skewed_keys(skewed_keys_df)
    return (
        lookup_join(
            df,
            find_shared_keys(df, key, id_column),
            key,
            "left_semi",
            id_column,
            skewed_keys_df,
        ),
        skewed_keys_df,
    )


def _find_deletion_neighbours(
    variants_df: DataFrame,
    scope_column: str,
    text_column: str,
    skewed_keys_df: DataFrame | None,
) -> DataFrame:
    """Pair each string with every ``neighbour`` one character shorter. A variant equals at most one full string."""
    shorter_df = variants_df.where(col("position") == _NO_DELETION).select(
        "stem", col(text_column).alias("neighbour")
    )
    longer_df = (
        variants_df.where(col("position") != _NO_DELETION)
        .select("stem", scope_column, text_column)
        .distinct()
    )
    return lookup_join(
        longer_df, shorter_df, "stem", "inner", text_column, skewed_keys_df
    ).drop("stem")


def _substitution_window() -> WindowSpec:
    return Window.partitionBy("stem", "position")


def _hash_scoped_text(scope_column: str, text: Column) -> Column:
    return struct(
        xxhash64(scope_column, text).alias("high"),
        xxhash64(lit(1), text, scope_column).alias("low"),
    )
