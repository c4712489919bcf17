import random
from collections import defaultdict

import pytest

from tests.brute_force import transitive_closure
from tests.compare import assert_same_rows
from tests.rows import create_df, referral, write_tables
from vouchmark.operators.graph.components import (
    connected_components,
    strongly_connected_components,
)
from vouchmark.operators.graph.forest import compute_subtree_stats, find_roots
from vouchmark.plans.network.lineage import referrer_influence
from vouchmark.workspace import LoopState

EDGES_SCHEMA = "src bigint, dst bigint"


def path(first, last):
    return [(node, node + 1) for node in range(first, last)]


def get_component_groups(components_df):
    members = defaultdict(list)
    for node, component in components_df.collect():
        members[component].append(node)
    return sorted(sorted(nodes) for nodes in members.values() if len(nodes) > 1)


@pytest.fixture
def saves(monkeypatch):
    """Return a list that gets one entry per ``LoopState.save`` call."""
    calls, original_save = [], LoopState.save
    monkeypatch.setattr(
        LoopState, "save", lambda *args: calls.append(1) or original_save(*args)
    )
    return calls


@pytest.fixture
def forest():
    """Return parents and root paths (None if cyclic) for a long chain, a random tree and a cycle with a tail."""
    rng = random.Random(6)
    parents = dict(
        path(0, 256)
        + [(node, rng.randrange(1000, node)) for node in range(1001, 1100)]
        + path(2000, 2020)
    )
    parents[2020] = 2013
    root_paths = {}
    for node in {*parents, *parents.values()}:
        chain = [node]
        while chain[-1] in parents and len(chain) < 1000:
            chain.append(parents[chain[-1]])
        root_paths[node] = chain if len(chain) < 1000 else None
    return parents, root_paths


def test_find_roots_converges_in_few_iterations(spark, forest, saves):
    parents, root_paths = forest
    expected = [
        (node, parents.get(node), chain and chain[-1], chain and len(chain) - 1)
        for node, chain in root_paths.items()
    ]
    assert_same_rows(
        find_roots(
            create_df(spark, list(parents.items()), "node bigint, parent bigint")
        ).collect(),
        expected,
    )
    assert len(saves) < 15


def test_subtree_stats_converge_in_few_iterations(spark, forest, saves):
    parents, root_paths = forest
    expected = []
    for node in filter(root_paths.get, set(parents.values())):
        depths = [
            chain.index(node)
            for chain in root_paths.values()
            if chain and node in chain
        ]
        expected.append((node, depths.count(1), len(depths) - 1, max(depths)))
    assert_same_rows(
        compute_subtree_stats(
            create_df(spark, list(parents.items()), "node bigint, parent bigint")
        ).collect(),
        expected,
    )
    assert len(saves) < 15


def test_connected_components_span_long_paths_and_hubs(spark, saves):
    rng = random.Random(7)
    edges = (
        path(1000, 1400) + [(2000, leaf) for leaf in range(2000, 2200)] + [(3000, 3000)]
    )
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    expected = {
        nodes
        for nodes in transitive_closure(edges + [edge[::-1] for edge in edges]).values()
        if len(nodes) > 1
    }
    assert get_component_groups(
        connected_components(create_df(spark, edges, EDGES_SCHEMA))
    ) == sorted(map(sorted, expected))
    assert len(saves) < 15


def test_strongly_connected_components_exclude_nodes_outside_cycles(spark, saves):
    rng = random.Random(8)
    long_cycle = path(1000, 1300) + [(1300, 1000)]
    bridge_to_pair = [(1100, 2000)] + path(2000, 2040) + [(2040, 2039)]
    edges = (
        long_cycle
        + bridge_to_pair
        + [(rng.randrange(60), rng.randrange(60)) for _ in range(85)]
    )
    reachable = transitive_closure(edges)
    sccs = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    assert get_component_groups(
        strongly_connected_components(create_df(spark, edges, EDGES_SCHEMA))
    ) == sorted(sorted(c) for c in sccs if len(c) > 1)
    assert len(saves) < 60


def test_strongly_connected_components_prune_long_chain_between_cycles(spark, saves):
    edges = path(0, 200) + [(1, 0), (200, 198)]
    assert get_component_groups(
        strongly_connected_components(create_df(spark, edges, EDGES_SCHEMA))
    ) == [[0, 1], [198, 199, 200]]
    assert len(saves) < 45


def test_influence_matches_twenty_pagerank_iterations(spark, tmp_path):
    rng = random.Random(9)
    pairs = [(f"p{rng.randrange(40)}", f"p{rng.randrange(40)}") for _ in range(60)] + [
        ("p1", None),
        (None, "p2"),
    ]
    rows = [
        referral(f"r{i}", referee_id=src, referrer_id=dst)
        for i, (src, dst) in enumerate(pairs * 2)
    ]
    edges = {(src, dst) for src, dst in pairs if src and dst and src != dst}
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        next_scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for node, score in scores.items():
            targets = [dst for src, dst in edges if src == node] or nodes
            for target in targets:
                next_scores[target] += 0.85 * score / len(targets)
        scores = next_scores
    expected = [
        (node, sum(dst == node for _, dst in edges), score)
        for node, score in scores.items()
    ]
    assert_same_rows(
        referrer_influence(
            spark, write_tables(tmp_path, user_referrals=rows)
        ).collect(),
        expected,
    )
