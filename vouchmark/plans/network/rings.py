"""Detection of fraud rings, referral cycles and people close to confirmed fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from vouchmark.operators.graph.components import (
    add_reverse_edges,
    connected_components,
    build_star_edges,
    strongly_connected_components,
)
from vouchmark.operators.graph.spread import find_nearest_seeds
from vouchmark.operators.joins import (
    find_skewed_keys,
    materialize_skewed_keys,
    lookup_join,
    salted_join,
)
from vouchmark.plans.audit.snapshots import get_review_labels
from vouchmark.plans.network.links import get_referral_edges
from vouchmark.sources.tables import Source, Tables
from vouchmark.workspace import materialize


def fraud_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Group referrers into connected components linked by shared payments or referee phones."""
    referrals = (
        Tables(spark, source).raw("user_referrals").where(isnotnull("referrer_id"))
    )
    link_attributes = referrals.unpivot(
        "referrer_id", ["transaction_id", "referee_phone"], "kind", "value"
    )
    components = connected_components(
        build_star_edges(link_attributes, "referrer_id", ["value", "kind"])
    )
    referral_counts = referrals.groupBy(col("referrer_id").alias("node")).agg(
        count_distinct("referral_id").alias("referrals")
    )
    rings = _add_component_totals(components.join(referral_counts, "node"))
    return rings.toDF("referrer_id", "ring_id", "ring_size", "ring_referrals")


def referral_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find people in referral cycles of any length, which cannot occur among genuinely new members."""
    edges = (
        get_referral_edges(Tables(spark, source))
        .select("referrer_id", "referee_id", "referral_id")
        .toDF("src", "dst", "id")
    )
    components = materialize(strongly_connected_components(edges))
    outgoing_edges = salted_join(
        edges, components.toDF("src", "component"), "src", "inner", "id"
    )
    skewed_keys = materialize_skewed_keys(find_skewed_keys(edges, "dst", "id"))
    internal_edges = lookup_join(
        outgoing_edges,
        components.toDF("dst", "component"),
        ["dst", "component"],
        "left_semi",
        "id",
        skewed_keys,
    )
    # Every node in a cycle has an outgoing edge within its component, so grouping by src covers all members.
    referral_counts = internal_edges.groupBy("component", col("src").alias("node")).agg(
        count_distinct("id").alias("referrals")
    )
    return _add_component_totals(referral_counts).toDF(
        "person_id", "circle_id", "circle_size", "inner_referrals"
    )


def fraud_proximity(
    spark: SparkSession, source: Source, max_hops: int = 3
) -> DataFrame:
    """Build a watch list of the people within ``max_hops`` hops of a referrer with confirmed fraud."""
    tables = Tables(spark, source)
    confirmed_fraud = get_review_labels(tables).where("label").select("referral_id")
    seeds = lookup_join(
        tables.raw("user_referrals"), confirmed_fraud, "referral_id", "left_semi"
    )
    edges = add_reverse_edges(
        get_referral_edges(tables)
        .select("referrer_id", "referee_id")
        .toDF("src", "dst")
    )
    watch_list = find_nearest_seeds(
        edges, seeds.select(col("referrer_id").alias("node")).dropna(), max_hops
    )
    return watch_list.toDF("person_id", "hops", "nearest_seed_id")


def _add_component_totals(nodes: DataFrame) -> DataFrame:
    """Return each node with its component's minimum node id, node count and sum of ``referrals``."""
    nodes = materialize(nodes)
    totals = nodes.groupBy("component").agg(
        F.min("node").alias("lowest"),
        count("*").alias("size"),
        F.sum("referrals").alias("total"),
    )
    return salted_join(nodes, totals, "component", "inner", "node").select(
        "node", "lowest", "size", "total"
    )
