"""Multi-generation referral lineage, downlines and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchmark.operators.graph.forest import compute_subtree_stats, find_roots
from vouchmark.operators.graph.spread import page_rank
from vouchmark.plans.network.links import get_referral_edges, get_sponsors
from vouchmark.sources.tables import Source, Tables


def referral_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Trace every referred person to the root of their referral chain, unless the chain leads into a cycle."""
    return find_roots(get_sponsors(Tables(spark, source))).toDF(
        "person_id", "sponsor_id", "root_id", "generation"
    )


def referral_downline(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sponsor's direct referee count and the size and depth of their downline."""
    subtrees = compute_subtree_stats(get_sponsors(Tables(spark, source)))
    return subtrees.toDF("person_id", "direct_referees", "downline", "depth")


def referrer_influence(
    spark: SparkSession, source: Source, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank people by PageRank, with edges directed from referee to referrer."""
    edges = (
        get_referral_edges(Tables(spark, source))
        .select("referee_id", "referrer_id")
        .distinct()
        .toDF("src", "dst")
    )
    return page_rank(edges, steps, damping).toDF("person_id", "referees", "influence")
