"""Brute-force reference implementations for checking results on small inputs."""

from collections import defaultdict


def transitive_closure(edges):
    """Map each node to the set of nodes reachable from it, including itself."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        visited, frontier = {start}, {start}
        while frontier := {dst for src in frontier for dst in adjacency[src]} - visited:
            visited |= frontier
        reachable[start] = frozenset(visited)
    return reachable


def is_edit_distance_one(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
