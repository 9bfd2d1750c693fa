"""Check the iterative graph algorithms against breadth-first search on random graphs, long paths and cycles."""

import random
from collections import defaultdict
from functools import cache

import pytest

from kitstock.operators import graphs
from kitstock.operators.graphs import (
    connected_components,
    nearest_goals,
    reachable_pairs,
)
from kitstock.operators.lineage import LoopState
from tests.support import assert_rows_equal, make_dataframe, collect_rows

EDGES_SCHEMA = "source string, target string"


def make_random_graph(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return sorted(
        {
            (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
            for _ in range(num_edges)
        }
    )


def make_path_graph(prefix, length):
    """Return the edges of a path graph, with node names shuffled so algorithms cannot exploit their order."""
    names = [
        f"{prefix}{i}"
        for i in random.Random(length).sample(range(length + 1), length + 1)
    ]
    return list(zip(names, names[1:]))


def compute_shortest_distances(edges):
    """Return the shortest path length (at least one hop) from each source to each reachable node."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances = {}
    for source in list(adjacency):
        distances[source], frontier, hops = {}, {source}, 0
        while frontier:
            hops += 1
            frontier = {
                target for node in frontier for target in adjacency[node]
            } - distances[source].keys()
            distances[source].update(dict.fromkeys(frontier, hops))
    return distances


@pytest.fixture
def passes(monkeypatch):
    calls, advance = [], LoopState.advance
    monkeypatch.setattr(
        LoopState, "advance", lambda state, df: calls.append(advance(state, df))
    )
    return calls


def test_connected_components(spark, passes):
    edges = (
        make_random_graph(1, 120, 90)
        + make_path_graph("c", 300)
        + [("hub", f"spoke{i}") for i in range(50)]
    )
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    expected = [
        (node, min(reachable))
        for node, reachable in compute_shortest_distances(
            non_loop_edges + [edge[::-1] for edge in non_loop_edges]
        ).items()
    ]
    assert_rows_equal(
        connected_components(make_dataframe(spark, edges, EDGES_SCHEMA)), expected
    )
    assert len(passes) < 15


def test_nearest_goals(spark, passes):
    long_path = make_path_graph("c", 300)
    cycle = make_path_graph("r", 6)
    goals = {long_path[-1][1]: 0, **{f"n{i}": -i for i in range(0, 80, 16)}}
    cycle.append((cycle[-1][1], cycle[0][0]))
    edges = [
        edge
        for edge in make_random_graph(2, 80, 140) + long_path + cycle
        if edge[0] not in goals
    ]
    reachable_goals = {
        source: [
            (hops, goals[node]) for node, hops in distances.items() if node in goals
        ]
        for source, distances in compute_shortest_distances(edges).items()
    }
    nearest_df = nearest_goals(
        make_dataframe(spark, edges, EDGES_SCHEMA),
        make_dataframe(spark, list(goals.items()), "key string, goal int"),
    )
    assert_rows_equal(
        nearest_df,
        [
            (source, *min(candidates))
            for source, candidates in reachable_goals.items()
            if candidates
        ],
    )
    assert len(passes) < 15


def test_reachable_pairs(spark, passes):
    # Each node has an edge to every lower node, so all pairs are found long before all paths are explored.
    complete_dag = [
        (f"rung{high}", f"rung{low}") for high in range(12) for low in range(high)
    ]
    for edges in (
        complete_dag,
        make_random_graph(3, 60, 75) + make_path_graph("c", 70),
    ):
        weights = {edge: [1.0, 2.0, 0.5][i % 3] for i, edge in enumerate(edges)}
        edges_df = make_dataframe(
            spark,
            [(*edge, weight) for edge, weight in weights.items()],
            f"{EDGES_SCHEMA}, weight double",
        )
        assert_rows_equal(reachable_pairs(edges_df), compute_expected_routes(weights))
    assert len(passes) < 20


def test_join_output_is_proportional_to_pair_count_on_cyclic_graph(spark, monkeypatch):
    rng, num_nodes = random.Random(4), 500
    adjacency = {
        i: {(i + 1) % num_nodes, rng.randrange(num_nodes), rng.randrange(num_nodes)}
        for i in range(num_nodes)
    }
    edges = [
        (f"n{source}", f"n{target}")
        for source, targets in adjacency.items()
        for target in targets
    ]
    join_counts, extend = [], graphs._extend
    monkeypatch.setattr(
        graphs,
        "_extend",
        lambda *args: join_counts.append(extend(*args).count()) or extend(*args),
    )
    pairs_df = reachable_pairs(
        make_dataframe(
            spark, [(*edge, 2.0) for edge in edges], f"{EDGES_SCHEMA}, weight double"
        )
    )
    assert set(collect_rows(pairs_df)) == set(
        compute_expected_routes(dict.fromkeys(edges, 2.0))
    )
    assert sum(join_counts) < 8 * num_nodes**2


def compute_expected_routes(weights):
    distances = compute_shortest_distances(weights)

    @cache
    def sum_path_weights(source, target):
        out_edges = [
            (node, weight)
            for (start, node), weight in weights.items()
            if start == source
        ]
        return sum(
            weight * (1 if node == target else sum_path_weights(node, target))
            for node, weight in out_edges
        )

    reaches_cycle = {
        source
        for source in distances
        if any(node in distances.get(node, {}) for node in distances[source])
    }
    return [
        (
            source,
            target,
            depth,
            source in reaches_cycle,
            None if source in reaches_cycle else sum_path_weights(source, target),
        )
        for source in distances
        for target, depth in distances[source].items()
    ]
