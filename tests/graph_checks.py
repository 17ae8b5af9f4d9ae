"""Brute-force reference implementations for verifying the distributed graph algorithms."""

from collections import defaultdict
from itertools import combinations

import numpy as np

Edges = list[tuple]


def find_connected_components(nodes, edges: Edges) -> dict:
    """Map each node to the smallest node in its component, propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst, *_ in edges):
        for src, dst, *_ in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def compute_exact_page_rank(edges: Edges, damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the dense linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(dst), nodes.index(src)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(coefficients, teleport)))


def compute_modularity(edges: Edges, communities: dict) -> float:
    """Compute weighted modularity at resolution 1."""
    total_weight = sum(weight for *_, weight in edges)
    volumes = defaultdict(float)
    for src, dst, weight in edges:
        volumes[communities[src]] += weight
        volumes[communities[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if communities[src] == communities[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def assert_locally_optimal(
    edges: Edges, communities: dict, initial_communities: dict
) -> None:
    """Assert that communities are connected, labeled by their smallest node and locally optimal.

    Modularity must be non-negative and no worse than that of ``initial_communities``. Moving one
    node or merging two communities must not improve it by more than 0.001.
    """
    internal_edges = [
        edge for edge in edges if communities[edge[0]] == communities[edge[1]]
    ]
    assert find_connected_components(communities, internal_edges) == communities
    modularity = compute_modularity(edges, communities)
    assert modularity >= max(0, compute_modularity(edges, initial_communities)) - 1e-12
    labels = sorted(set(communities.values()))
    moves = [communities | {node: label} for node in communities for label in labels]
    merges = [
        {node: a if label == b else label for node, label in communities.items()}
        for a, b in combinations(labels, 2)
    ]
    assert (
        max(compute_modularity(edges, candidate) for candidate in moves + merges)
        <= modularity + 0.001
    )
