"""Test graph operators against brute-force results, with shards small enough that all are used."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from rollbook.operators import components
from rollbook.operators.components import ConvergenceError, connected_components
from rollbook.operators.cycles import rank_cycles
from rollbook.operators.paths import find_nearest_source, transitive_closure
from rollbook.operators.schema import create_inline_table
from rollbook.operators.triangles import count_triangles
from tests.support import query, rows

EDGE_SCHEMA = "year int, i bigint, j bigint"


def make_pairs() -> list[tuple[int, int, int]]:
    """Build a random graph with a hub, cliques and a shuffled chain; year 2 is a sorted chain."""
    rng = random.Random(3)
    hub = [(150, n) for n in range(150)]
    random_edges = [rng.sample(range(170), 2) for _ in range(200)]
    cliques = [
        pair for n in range(200, 240, 5) for pair in combinations(range(n, n + 5), 2)
    ]
    chain = list(pairwise(rng.sample(range(300, 500), 200)))
    by_year = {1: hub + random_edges + cliques + chain, 2: pairwise(range(120))}
    return sorted(
        {
            (year, min(pair), max(pair))
            for year, pairs in by_year.items()
            for pair in pairs
        }
    )


PAIRS = make_pairs()
NEIGHBOURS = defaultdict(set)
for _year, _i, _j in PAIRS:
    NEIGHBOURS[_year, _i].add((_year, _j))
    NEIGHBOURS[_year, _j].add((_year, _i))


def distances(start, neighbours=NEIGHBOURS) -> dict:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture(scope="module")
def pairs(spark):
    return create_inline_table(spark, PAIRS, EDGE_SCHEMA)


def test_connected_components(spark, many_partitions):
    reversed_edges = [(year, j, i) for year, i, j in PAIRS[::3]]
    edges_df = create_inline_table(
        spark, [*PAIRS, *reversed_edges, (3, 7, 7), (1, 150, 150)], EDGE_SCHEMA
    )
    expected = [(*node, min(distances(node))[1]) for node in sorted(NEIGHBOURS)]
    assert rows(connected_components(edges_df)) == [*expected, (3, 7, 7)]


def test_long_chain_converges_in_few_passes(spark):
    chain_df = spark.range(5, 5_000).selectExpr("id AS i", "id + 1 AS j")
    result_df = connected_components(chain_df, by=(), max_passes=9)
    assert rows(result_df) == [(node, 5) for node in range(5, 5_001)]


def test_star_graph_converges_in_one_pass(spark):
    star_df = spark.range(5_000).selectExpr("id AS i", "9999 AS j")
    result_df = connected_components(star_df, by=(), max_passes=1)
    assert rows(result_df) == [(node, 0) for node in [*range(5_000), 9999]]


def test_closed_components_are_never_contracted(spark, monkeypatch):
    contracted_edges = []
    original_contract = components._contract

    def contract_spy(graph_df, *args):
        contracted_edges.extend(rows(graph_df))
        return original_contract(graph_df, *args)

    monkeypatch.setattr(components, "_contract", contract_spy)
    households = [
        pair for n in range(100, 400, 3) for pair in combinations(range(n, n + 3), 2)
    ]
    # Two triangles joined by a bridge. Each would appear closed if only its own edges were checked.
    bridged = [(0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5), (2, 5)]
    edges_df = create_inline_table(
        spark, [*households, (10, 11), (10, 12), *bridged], "i bigint, j bigint"
    )
    expected = [(n, 0) for n in range(6)] + [(n, 10) for n in (10, 11, 12)]
    expected += [(n, n - (n - 100) % 3) for n in range(100, 400)]
    assert rows(connected_components(edges_df, by=())) == expected
    assert contracted_edges == [(0, 2), (2, 3)]


def test_cycles_of_any_length_are_ranked_from_their_lowest_id(spark, many_partitions):
    ids = iter(random.Random(5).sample(range(999), 999))
    links = []
    expected = []
    for length, bound in [
        (1, 1),
        (1, 9),
        (2, 2),
        (4, 4),
        (5, 5),
        (16, 16),
        (17, 200),
        (200, 200),
    ]:
        cycle = [next(ids) for _ in range(length)]
        links += [(node, cycle[n - 1], bound) for n, node in enumerate(cycle)]
        min_index = cycle.index(min(cycle))
        expected += [
            (node, min(cycle), (n - min_index) % length) for n, node in enumerate(cycle)
        ]
    links_df = create_inline_table(
        spark, links, "id bigint, previous bigint, bound bigint"
    )
    assert rows(rank_cycles(links_df)) == sorted(expected)


def reference_mean_distance(nodes, neighbours) -> float:
    total_hops = sum(sum(distances(node, neighbours).values()) for node in nodes)
    return total_hops / len(nodes) / (len(nodes) - 1)


def test_connected_components_raises_if_not_converged(pairs):
    with pytest.raises(ConvergenceError):
        connected_components(pairs, max_passes=1)


def test_nearest_source_handles_long_chains_and_breaks_ties_by_lowest_id(spark, pairs):
    sources = [
        (1, 3),
        (1, 160),
        (1, 201),
        (1, 999),
        *[(2, n) for n in (19, 55, 85, 101)],
    ]
    nearest = {}
    for source in sources:
        for node, hops in distances(source).items():
            nearest[node] = min(nearest.get(node, (hops, source[1])), (hops, source[1]))
    assert nearest[2, 37] == (18, 19)
    result_df = find_nearest_source(
        pairs, create_inline_table(spark, sources, "year int, id bigint")
    )
    assert rows(result_df) == sorted(
        (*node, *best_match) for node, best_match in nearest.items()
    )


def test_transitive_closure_handles_long_chains_shortcuts_and_cycles(spark):
    edges = [
        *pairwise(range(40)),
        (5, 20),
        (39, 30),
        (50, 50),
        (51, 52),
        (52, 51),
        (0, 1),
    ]
    successors = defaultdict(set)
    for i, j in edges:
        successors[i].add(j)
    expected = [
        (i, j, hops)
        for i in successors
        for j, hops in distances(i, successors).items()
        if hops
    ]
    closure_df = transitive_closure(
        create_inline_table(spark, edges, "i bigint, j bigint")
    )
    assert rows(closure_df) == sorted(expected)


@pytest.mark.parametrize("busy_contacts", [4, 1_000])
def test_count_triangles(pairs, busy_contacts):
    expected = [
        (
            *node,
            len(neighbours),
            sum(b in NEIGHBOURS[a] for a, b in combinations(neighbours, 2)),
        )
        for node, neighbours in sorted(NEIGHBOURS.items())
    ]
    assert rows(count_triangles(pairs, busy_contacts)) == expected


@pytest.mark.parametrize("operator", [connected_components, count_triangles])
def test_empty_edge_list_returns_no_nodes(spark, operator):
    assert operator(create_inline_table(spark, [], EDGE_SCHEMA)).isEmpty()
