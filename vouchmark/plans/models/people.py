"""Entity resolution across member accounts and referees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    when,
)

from vouchmark.functions.text import comparable_name
from vouchmark.operators.graph.components import connected_components
from vouchmark.operators.joins import find_skewed_keys, lookup_join, salted_join
from vouchmark.operators.reduce import find_shared_keys
from vouchmark.operators.similarity import build_one_edit_edges
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import materialize, materialize_with_count

# Minimum match weight, in bits, required to link two identities.
MATCH_THRESHOLD_BITS = 14.0
# Weight of a context (a phone or referrer-day) with one distinct name. Each doubling of its names subtracts two bits.
_PRIVATE_CONTEXT_BITS = 12.0
# A name's weight grows with its rarity but is capped by its length. A one-character edit incurs a penalty.
_BITS_PER_CHARACTER = 1.5
_TYPO_PENALTY_BITS = 4.0
# Smoothing prior added to the population size, so that names in a small table don't all look common.
_POPULATION_PRIOR = 10_000


def person_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve ids that belong to the same person, tolerating changed or shared phones and misspelled names.

    An *identity* is a member or referee id with all its historical names and phones; a referee without an id is keyed
    as ``referral:<referral_id>``. Two identities are match candidates if their names are within one edit and they
    share a context: the same phone, or the same referrer on the same day. The match weight is higher for rarer names
    and for contexts with fewer distinct names. A private phone therefore links even a common or misspelled name, while
    a placeholder phone or a high-volume referrer does not link people who just share a name. Matches are transitive.

    Returns one row per identity. ``person_id`` is the person's minimum identity id and ``identities`` is their count.
    """
    observations, observation_count = materialize_with_count(
        _build_name_observations(Tables(spark, source))
    )
    shared_contexts = find_shared_keys(observations, "context", "identity_id")
    candidates = materialize(
        salted_join(
            observations, shared_contexts, "context", "left_semi", "identity_id"
        )
    )
    components = connected_components(
        _build_match_edges(
            candidates,
            materialize(
                _compute_match_weights(candidates, observations, observation_count)
            ),
        )
    )
    people = components.groupBy("component").agg(
        F.min("node").alias("person_id"), count("*").alias("identities")
    )
    linked = salted_join(
        components, people, "component", "inner", "node"
    ).withColumnRenamed("node", "identity_id")
    return (
        observations.groupBy("identity_id")
        .agg(
            bool_or("is_member").alias("is_member"),
            bool_or(~col("is_member")).alias("is_referee"),
        )
        .join(linked, "identity_id", "left")
        .select(
            "identity_id",
            "is_member",
            "is_referee",
            coalesce("person_id", "identity_id").alias("person_id"),
            coalesce("identities", lit(1)).alias("identities"),
        )
    )


def _build_name_observations(tables: Tables) -> DataFrame:
    """Return each identity's distinct names with every ``context`` (a phone or referrer-day) they appear in."""
    members = tables.raw("user_logs").select(
        col("user_id").alias("identity_id"),
        lit(True).alias("is_member"),
        comparable_name("name").alias("name"),
        concat(lit("phone:"), "phone_number").alias("context"),
    )
    referees = tables.parsed("user_referrals").select(
        coalesce("referee_id", concat(lit("referral:"), "referral_id")),
        lit(False),
        comparable_name("referee_name"),
        explode(
            array(
                concat(lit("phone:"), "referee_phone"),
                concat(
                    col("referral_at").cast("date").cast("string"),
                    lit(":"),
                    "referrer_id",
                ),
            )
        ),
    )
    return members.where(isnotnull("identity_id")).union(referees).distinct()


def _compute_match_weights(
    candidates: DataFrame, observations: DataFrame, observation_count: int
) -> DataFrame:
    """Return the minimum identity id (``bearer``) and the context and name weights, in bits, per ``context, name``."""
    representatives = materialize(
        candidates.dropna()
        .groupBy("context", "name")
        .agg(F.min("identity_id").alias("bearer"))
    )
    context_weights = representatives.groupBy("context").agg(
        (_PRIVATE_CONTEXT_BITS - 2 * log2(count("*"))).alias("context_bits")
    )
    rarity = log2((observation_count + _POPULATION_PRIOR) / count("*"))
    name_weights = observations.groupBy("name").agg(
        least(rarity, _BITS_PER_CHARACTER * length("name")).alias("name_bits")
    )
    with_context_weights = salted_join(
        representatives, context_weights, "context", "inner", "name"
    )
    return lookup_join(
        with_context_weights,
        name_weights,
        "name",
        "inner",
        "context",
        find_skewed_keys(representatives, "name", "context"),
    )


def _build_match_edges(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    join_keys = ["context", "name"]
    above_threshold = weights.where(
        col("context_bits") + col("name_bits") >= MATCH_THRESHOLD_BITS
    ).select(*join_keys, "bearer")
    exact_matches = salted_join(
        candidates, above_threshold, join_keys, "inner", "identity_id"
    ).select("identity_id", "bearer")

    neighbour_weights = weights.selectExpr(
        "context", "name AS neighbour", "bearer AS other", "name_bits AS other_bits"
    )
    fuzzy_matches = lookup_join(
        build_one_edit_edges(weights, *join_keys), weights, join_keys, "inner"
    )
    fuzzy_matches = lookup_join(
        fuzzy_matches, neighbour_weights, ["context", "neighbour"], "inner"
    )
    # Positive weights are summed across shared contexts, so even a misspelled short name can reach the threshold.
    context_bits = greatest(
        F.max("context_bits"), F.sum(when(col("context_bits") > 0, col("context_bits")))
    )
    match_bits = (
        context_bits + F.max(least("name_bits", "other_bits")) - _TYPO_PENALTY_BITS
    )
    pairs = fuzzy_matches.groupBy(
        least("bearer", "other").alias("src"), greatest("bearer", "other").alias("dst")
    )
    return (
        pairs.agg(match_bits.alias("bits"))
        .where(col("bits") >= MATCH_THRESHOLD_BITS)
        .drop("bits")
        .union(exact_matches)
    )
