"""Test graph operators and shelter network plans against brute-force reference results."""

import random
from itertools import combinations, pairwise

import pytest

from fareflow.operators.communities import refine_communities
from fareflow.operators.fitting import fit_margins
from fareflow.operators.graphs import connected_components, page_rank, shortest_paths
from fareflow.plans.network import shelter_rank, travel_zones
from fareflow.schemas import CORRIDORS
from fareflow.sources.tables import read_table
from tests.builders import frame
from tests.compare import rows, get_sql_rows
from tests.graph_checks import (
    assert_locally_optimal,
    find_connected_components,
    compute_exact_page_rank,
)


def get_od_edges(data_dir: str) -> list[tuple]:
    return get_sql_rows("od_matrix", data_dir, "origin", "destination", "trips")


def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, many_partitions
):
    chain = random.Random(3).sample(range(150), 150)
    star = [(230, n) for n in range(200, 230)]
    edges = [*pairwise(chain), *star, (300, 300), (301, 302), (302, 301)]
    nodes = sorted({node for edge in edges for node in edge} | {400})
    components_df = connected_components(
        frame(spark, "node int", [(node,) for node in nodes]),
        frame(spark, "src int, dst int", edges),
    )
    assert dict(rows(components_df)) == find_connected_components(nodes, edges)


def test_page_rank_with_dangling_node_source_and_disconnected_cycle(spark):
    edges = [("a", "b", 3), ("a", "end", 1), ("b", "a", 1), ("in", "a", 9)]
    edges += [("x", "y", 1), ("y", "x", 1)]
    ranks_df = page_rank(frame(spark, "src string, dst string, weight long", edges))
    assert dict(rows(ranks_df)) == pytest.approx(
        compute_exact_page_rank(edges), abs=1e-8
    )


def test_shortest_paths_prefer_fewer_hops_and_handle_zero_weight_cycles(spark):
    edges = [("a", "b", 0), ("b", "a", 0), ("b", "c", 5), ("a", "c", 5)]
    edges += [("c", "d", 1), ("a", "d", 9)]
    assert rows(
        shortest_paths(frame(spark, "src string, dst string, length long", edges))
    ) == [
        ("a", "b", 0, 1),
        ("a", "c", 5, 1),
        ("a", "d", 6, 2),
        ("b", "a", 0, 1),
        ("b", "c", 5, 1),
        ("b", "d", 6, 2),
        ("c", "d", 1, 1),
    ]


def test_fitting_uniform_matrix_gives_normalized_product_of_margins(spark):
    cells = [(r, c, 1.0, [10, 30][r], [8, 32][c]) for r in (0, 1) for c in (0, 1)]
    matrix_df = frame(
        spark, "r int, c int, value double, r_total int, c_total int", cells
    )
    fitted_df = fit_margins(
        matrix_df, "value", {"c": "c_total", "r": "r_total"}, sweeps=1
    )
    assert [value for *_, value in rows(fitted_df, "r", "c", "value")] == pytest.approx(
        [2, 8, 6, 24]
    )


@pytest.mark.parametrize("groups", [2, 15], ids=["mixed up", "singletons"])
def test_communities_recover_planted_cliques(spark, groups):
    clique_edges = [
        (a, b, 5) for a, b in combinations(range(15), 2) if a // 5 == b // 5
    ]
    edges = [*clique_edges, (4, 5, 1), (9, 10, 1), (14, 0, 1)]
    initial_labels = {node: node % groups for node in range(15)}
    labels_df = refine_communities(
        frame(spark, "src int, dst int, weight long", edges),
        frame(spark, "node int, community int", list(initial_labels.items())),
    )
    assert_locally_optimal(edges, dict(rows(labels_df)), initial_labels)
    assert all(
        len({label for node, label in rows(labels_df) if node // 5 == n}) == 1
        for n in range(3)
    )


def test_shelter_rank_matches_exact_page_rank(spark, awkward_dir):
    edges = get_od_edges(awkward_dir)
    ranks = shelter_rank(spark, awkward_dir).toArrow()
    scores = dict(rows(ranks, "shelter_name", "score"))
    assert scores == pytest.approx(compute_exact_page_rank(edges), abs=1e-8)
    arrivals = {
        name: sum(trips for _, dst, trips in edges if dst == name) for name in scores
    }
    assert dict(rows(ranks, "shelter_name", "arrivals")) == arrivals


def test_travel_zones_beat_corridor_baseline_and_are_locally_optimal(spark, small_dir):
    edges = get_od_edges(small_dir)
    zones = travel_zones(spark, small_dir).toArrow()
    grouped_corridors = read_table(spark, small_dir, CORRIDORS).groupBy(
        "shelter_name_var"
    )
    labels = dict(rows(zones, "shelter_name", "zone"))
    assert_locally_optimal(
        edges, labels, dict(rows(grouped_corridors.min("corridor_code")))
    )
    trip_ends = {
        name: sum(trips for *pair, trips in edges if name in pair) for name in labels
    }
    assert dict(rows(zones, "shelter_name", "trip_ends")) == trip_ends
