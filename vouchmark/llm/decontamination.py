"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Token windows of the document templates are hash-joined with those of the item templates. Plain-word windows are joined
too, so that copies are found regardless of case. The windows that align an item with one offset in a document must
then fill their slots consistently: values that were equal in the item stay equal, and distinct names stay distinct.

Benchmarks repeat instructions and whole templates across many items. To limit join fan-out, documents are joined to
*classes* of identical windows rather than to every item in a class. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    arrays_overlap,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from vouchmark.llm.corpus import (
    join_lookup,
    join_materialized_lookup,
    filter_by_row_key,
    row_key,
)
from vouchmark.llm.templates import (
    COMMON_SENTENCE_STARTERS,
    NAME,
    PLAIN,
    UNITS,
    is_slot,
    find_common_sentence_starters,
    tokenize_template_and_plain,
    split_slot_value,
)
from vouchmark.operators.joins import salted_join
from vouchmark.operators.reshape import explode_records
from vouchmark.workspace import materialize, materialize_with_count

# Window rows include their tokens, so the broadcast threshold is lower than for other lookup tables.
MAX_BROADCAST_WINDOWS = 200_000


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds. An item has leaked if consistent windows cover ``min_words`` or ``min_share`` of its words.

    The match must cover at least ``window`` words, or all of a shorter item. A common word that is capitalised only
    because it starts a sentence doesn't count as matched when another word replaces it. Items of any length are
    searched, but a run of slots or a word such as "yes" can occur anywhere. To avoid such false positives, at least one
    window must contain a non-slot word, and the unchanged words must either total ``min_unchanged_bytes`` (counting one
    space each) or make up half of the document.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.5
    min_unchanged_bytes: int = 12
    units: Sequence[str] = UNITS

    @property
    def needed_words(self) -> Column:
        item_words = col("item.item_words")
        threshold = least(lit(self.min_words), ceil(self.min_share * item_words))
        return greatest(threshold, least(lit(self.window), item_words))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, matched_words, item_words, reparameterised`` for each item found in each document."""
    search = _LeakSearch(docs, benchmark, config)
    leaks = search.verified(search.all_candidates(search.matches))
    return leaks.select(
        "row.doc_id",
        "item.item_id",
        "matched_words",
        "item.item_words",
        "reparameterised",
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated`` per row, plus ``item_id, matched_words, reparameterised`` of an example leak.

    A row is contaminated if and only if ``find_leaks`` lists it. The reported leak is the longest of those evaluated,
    with ties broken by the smallest ``item_id``. Texts are searched in full regardless of length; null and empty texts
    on either side match nothing. Duplicate documents each get a row, duplicate items count once, and null is a valid
    id. Other columns are ignored. With an empty benchmark every document is clean, and empty ``docs`` gives an empty
    result.
    """
    longest_leak = F.min(
        struct(
            -col("matched_words"), "item.item_id", "matched_words", "reparameterised"
        )
    )
    leak_per_row = (
        _LeakSearch(docs, benchmark, config)
        .some_leaks()
        .groupBy("row")
        .agg(longest_leak.alias("longest"))
    )
    return join_lookup(docs.select("doc_id", row_key()), leak_per_row, "row").select(
        "doc_id",
        isnotnull("longest").alias("contaminated"),
        "longest.item_id",
        zeroifnull("longest.matched_words").alias("matched_words"),
        col("longest.reparameterised").eqNullSafe(True).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` considers clean, keeping all columns."""
    return filter_by_row_key(
        docs, _LeakSearch(docs, benchmark, config).some_leaks(), "left_anti"
    )


class _LeakSearch:
    """Holds the item windows, their classes, and ``matches``: the document windows that belong to any class."""

    def __init__(
        self, docs: DataFrame, benchmark: DataFrame, config: MatchConfig
    ) -> None:
        self._matching = config
        self._windows, self._count = materialize_with_count(
            _item_windows(benchmark, docs, config)
        )
        informative_windows = self._windows.where(~forall("template", is_slot))
        is_shared = (F.min("item") != F.max("item")).alias("shared")
        classes = informative_windows.groupBy("key").agg(
            F.min("item").alias("item"), count("*").alias("members"), is_shared
        )
        self._classes = materialize(classes)
        widths = sorted(
            self._windows.agg(collect_set(size("template"))).first()[0]
        ) or [config.window]
        matched_windows = self._by_key(
            _document_windows(docs, widths, config),
            self._windows.select("key"),
            "left_semi",
            "row",
        )
        self.matches = materialize(matched_windows.distinct())

    def some_leaks(self) -> DataFrame:
        """Return at least one leak per contaminated document. Checking each class's first item resolves nearly all."""
        first_items = self._by_key(
            self.matches, self._classes.select("key", "item"), "inner", "row"
        )
        leaks = self.verified(first_items.select("row", "item").distinct())
        if self._classes.where("shared").isEmpty():
            return leaks
        leaks = materialize(leaks)
        unresolved = join_lookup(
            self.matches, leaks.select("row"), "row", "left_anti", "key"
        )
        return leaks.unionByName(self.verified(self.all_candidates(unresolved)))

    def all_candidates(self, matches: DataFrame) -> DataFrame:
        """Return the ``row, item`` pairs whose matched windows would cover enough words if all were consistent.

        Documents that match the same classes share a ``profile``, and each profile is expanded to items only once.
        """
        row_keys = matches.select("row", "key").distinct()
        profiles = materialize(
            row_keys.groupBy("row").agg(bit_xor("key").alias("profile"))
        )
        representatives = profiles.groupBy("profile").agg(F.min("row").alias("row"))
        profile_keys = materialize(row_keys.join(representatives, "row").drop("row"))
        profile_items = (
            self._by_key(profile_keys, materialize(self._anchors()), "inner", "profile")
            .drop("key")
            .distinct()
        )
        covered = (
            self._with_windows(profile_items)
            .join(profile_keys, ["profile", "key"])
            .select("profile", "item", _explode_word_positions())
        )
        counts = covered.distinct().groupBy("profile", "item").count()
        candidates = counts.where(col("count") >= self._matching.needed_words).drop(
            "count"
        )
        return join_lookup(profiles, candidates, "profile", "inner", "row").select(
            "row", "item"
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``row, item, matched_words, reparameterised`` for the candidates that are confirmed leaks."""
        words = _covered_words(
            self._with_windows(candidates).join(self.matches, ["row", "key"])
        )
        doc_words = F.max("doc_words").alias("doc_words")
        is_unchanged = ~col("changed")
        positions = words.groupBy("row", "item", "place", "bytes").agg(
            F.min("changed").alias("changed"), doc_words
        )
        unchanged_bytes = F.sum(col("bytes") * is_unchanged.cast("int"))
        has_enough_unchanged = (
            unchanged_bytes >= self._matching.min_unchanged_bytes
        ) | (2 * count_if(is_unchanged) >= doc_words)
        leaks = positions.groupBy("row", "item").agg(
            when(has_enough_unchanged, count("*")).alias("matched_words"),
            F.max("changed").alias("reparameterised"),
        )
        return leaks.where(col("matched_words") >= self._matching.needed_words)

    def _anchors(self) -> DataFrame:
        """Return ``key, item``, pruning each item's most frequent windows as long as they alone can't form a leak."""
        sized_windows = self._by_key(
            self._windows, self._classes.select("key", "members"), "left", "item"
        )
        max_class_size = F.max(coalesce("members", lit(self._count + 1))).alias("most")
        positions = (
            sized_windows.select("item", "members", _explode_word_positions())
            .groupBy("item", "place")
            .agg(max_class_size)
        )
        rank = row_number().over(Window.partitionBy("item").orderBy(desc("most")))
        cutoffs = positions.withColumn("turn", rank).where(
            col("turn") == self._matching.needed_words
        )
        return (
            sized_windows.join(cutoffs, "item")
            .where(col("members") <= col("most"))
            .select("key", "item")
            .distinct()
        )

    def _by_key(
        self, df: DataFrame, lookup: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        return join_materialized_lookup(df, lookup, self._count, "key", how, spread_by)

    def _with_windows(self, candidates: DataFrame) -> DataFrame:
        if self._count <= MAX_BROADCAST_WINDOWS:
            return candidates.join(broadcast(self._windows), "item")
        return salted_join(
            materialize(candidates),
            self._windows,
            "item",
            "inner",
            candidates.columns[0],
        )


def _document_windows(
    docs: DataFrame, widths: Sequence[int], config: MatchConfig
) -> DataFrame:
    tokenized = tokenize_template_and_plain(
        docs.select(row_key(), "text"), config.units
    )
    keys = [_window_key(width) for width in widths]
    return tokenized.withColumn(
        "at", _explode_range(size("tokens") - widths[0])
    ).select(
        "row",
        "at",
        F.slice("fillings", col("at") + 1, config.window).alias("now"),
        when(col("reading") == PLAIN, size("tokens")).alias("doc_words"),
        (explode(array(*keys)) if len(keys) > 1 else keys[0]).alias("key"),
    )


def _item_windows(
    benchmark: DataFrame, docs: DataFrame, config: MatchConfig
) -> DataFrame:
    """Build the item windows. Each covers ``n_words`` words from ``first_word``; a multi-word name is one token."""
    items = materialize(
        benchmark.select(
            struct("item_id", xxhash64("text")).alias("item"), "text"
        ).distinct()
    )
    tokenized = tokenize_template_and_plain(items, config.units)
    tokenized = tokenized.select(
        "*",
        explode_records(
            [dict(item_words=size(split_slot_value(array_join("fillings", " "))))]
        ),
    )
    windows = tokenized.withColumn(
        "at", _explode_range(greatest(size("tokens") - config.window, lit(0)))
    ).select(
        *(
            "item",
            "item_words",
            "reading",
            col("at").alias("item_at"),
            _window_key(config.window).alias("key"),
        ),
        F.slice("tokens", col("at") + 1, config.window).alias("template"),
        F.slice("fillings", col("at") + 1, config.window).alias("was"),
    )
    preceding_rows = (
        Window.partitionBy("item", "reading")
        .orderBy("item_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return windows.join(
        find_common_sentence_starters(items, docs), "item", "left"
    ).select(
        *(
            "key",
            struct("item.*", "item_words").alias("item"),
            "reading",
            "item_at",
            "template",
            "was",
        ),
        zeroifnull(
            F.sum(size(split_slot_value(col("was")[0]))).over(preceding_rows)
        ).alias("first_word"),
        size(split_slot_value(array_join("was", " "))).alias("n_words"),
        array_intersect("was", coalesce("openers", array())).alias("openers"),
    )


def _explode_range(last: Column) -> Column:
    return explode(when(last >= 0, sequence(lit(0), last)))


def _explode_word_positions() -> Column:
    return explode(
        sequence("first_word", col("first_word") + col("n_words") - 1)
    ).alias("place")


def _window_key(width: int) -> Column:
    """Hash ``width`` tokens starting at ``at`` into a join key. Positions past the end don't affect the hash."""
    return xxhash64(
        "reading", *(get("tokens", col("at") + offset) for offset in range(width))
    )


def _covered_words(matches: DataFrame) -> DataFrame:
    """Return ``place``, ``bytes`` and ``changed`` for each item word in a window with no conflicting slots."""

    def build_token(kind: Column, index: Column) -> Column:
        item_value = get("was", index)
        doc_value = get("now", index)
        is_sentence_starter = (
            array_contains("openers", item_value)
            | item_value.isin(*COMMON_SENTENCE_STARTERS)
            | doc_value.isin(*COMMON_SENTENCE_STARTERS)
        )
        is_match = (item_value == doc_value) | (kind != NAME) | ~is_sentence_starter
        return struct(
            kind.alias("kind"),
            item_value.alias("was"),
            doc_value.alias("now"),
            is_match.alias("counts"),
        )

    def has_conflict(token: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            # Names are often shortened on later mentions, so slot values differ only if they share no word.
            differs_in_item, differs_in_doc = (
                ~arrays_overlap(
                    split_slot_value(token[field]), split_slot_value(other[field])
                )
                for field in ("was", "now")
            )
            merged_names = (
                (token["kind"] == NAME)
                & (token["now"] == other["now"])
                & differs_in_item
            )
            return (token["kind"] == other["kind"]) & (
                (token["was"] == other["was"]) & differs_in_doc | merged_names
            )

        return is_slot(token["kind"]) & exists("slots", conflicts_with)

    def split_token(token: Column) -> Column:
        flags = (token["was"] != token["now"]).alias("changed"), token["counts"].alias(
            "counts"
        )
        return transform(
            split_slot_value(token["was"]),
            lambda word: struct(octet_length(word).alias("bytes"), *flags),
        )

    # The collected list is bounded: an alignment has at most one window per item word.
    alignments = matches.groupBy(
        "row", "item", "reading", "doc_words", col("at") - col("item_at")
    ).agg(
        collect_list(
            struct("first_word", transform("template", build_token).alias("tokens"))
        ).alias("windows")
    )
    slots = array_distinct(
        F.filter(flatten("windows.tokens"), lambda token: is_slot(token["kind"]))
    )
    consistent_windows = inline(
        F.filter("windows", lambda window: ~exists(window["tokens"], has_conflict))
    )
    windows = alignments.select("*", explode_records([dict(slots=slots)])).select(
        "row", "item", "doc_words", consistent_windows
    )
    covered = windows.select(
        "*", posexplode(flatten(transform("tokens", split_token))).alias("step", "word")
    )
    position = (col("first_word") + col("step")).alias("place")
    num_bytes = (col("word.bytes") + 1).alias("bytes")
    return covered.where("word.counts").select(
        "row", "item", "doc_words", position, num_bytes, "word.changed"
    )
