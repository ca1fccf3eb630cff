"""Test centrality and community detection against dense matrix references and across partition counts."""

import numpy as np
import pytest

from embergrid.operators import flows, graphs
from embergrid.plans import movement
from embergrid.runtime import create_small_df
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows


def make_links_df(spark, matrix):
    links = [(*edge, int(matrix[edge])) for edge in brute_force.cells_where(matrix)]
    return create_small_df(spark, links, "src BIGINT, dst BIGINT, cnt BIGINT")


def test_centrality_matches_stationary_distribution(spark, data_dir):
    expected = [
        (*divmod(node, 55), score)
        for node, score in brute_force.stationary_distribution(
            brute_force.build_flow_matrix(data_dir)
        )
    ]
    assert_same_rows(
        movement.flow_centrality(spark, data_dir), expected, tolerance=1e-12
    )


def test_centrality_with_dangling_nodes_and_self_loops(spark):
    matrix = np.random.default_rng(7).poisson(0.3, (20, 20))
    matrix[3], matrix[:, 4], matrix[5] = 0, 0, np.eye(20)[5]
    assert_same_rows(
        flows.centrality(make_links_df(spark, matrix)),
        brute_force.stationary_distribution(matrix),
        tolerance=1e-12,
    )


def test_communities_are_connected_and_beat_tile_baseline_modularity(spark, data_dir):
    matrix = brute_force.build_flow_matrix(data_dir)
    adjacency = (matrix + matrix.T) * (1 - np.eye(2200, dtype=int))
    rows = sorted(collect_rows(movement.flow_communities(spark, data_dir)))
    nodes = [55 * row[0] + row[1] for row in rows]
    labels = np.arange(2200)
    assert nodes == np.flatnonzero(adjacency.any(axis=1)).tolist()
    assert [row[2] for row in rows] == adjacency.sum(axis=1)[nodes].tolist()
    labels[nodes] = [row[3] for row in rows]
    for component in brute_force.find_connected_components(
        nodes,
        lambda node: np.flatnonzero(
            adjacency[node] * (labels == labels[node])
        ).tolist(),
    ):
        assert labels[component[0]] == component[0]
    tile_labels = np.arange(2200) // 550 * 5 + np.arange(2200) % 55 // 11
    for reported_modularity in {row[4] for row in rows}:
        assert reported_modularity == pytest.approx(
            brute_force.modularity(matrix, labels)
        )
        assert reported_modularity >= brute_force.modularity(matrix, tile_labels) + 0.02


@pytest.mark.parametrize("analysis", [flows.centrality, flows.communities])
def test_results_are_identical_across_partition_counts(spark, monkeypatch, analysis):
    links_df = make_links_df(spark, np.random.default_rng(8).poisson(0.2, (24, 24)))
    results = []
    for n_tasks in (1, 3):
        monkeypatch.setattr(graphs, "task_count", lambda _, n_tasks=n_tasks: n_tasks)
        results.append(collect_rows(analysis(links_df)))
    assert_same_rows(*results, tolerance=0)


def test_recovers_planted_communities(spark):
    matrix = np.kron(np.eye(4, dtype=int), np.full((7, 7), 5))
    matrix[[0, 7, 14, 21], [8, 15, 22, 1]] = 1
    communities_df = flows.communities(make_links_df(spark, matrix)).select(
        "node", "community"
    )
    assert_same_rows(communities_df, [(node, node // 7 * 7) for node in range(28)])
