"""Tests for graph, chain and set operators against brute-force references on adversarial inputs."""

from itertools import combinations
from random import Random

import pytest

from forgelens.operators import graphs, set_overlap
from forgelens.operators.chains import find_chain_roots
from tests import brute_force
from tests.compare import collect_sorted_rows


def make_edges_df(spark, edges):
    return spark.createDataFrame(list(edges), "node long, member string")


def make_chain_edges(start_node: int, length: int) -> set[tuple]:
    return {
        (node + offset, f"between-{node}")
        for node in range(start_node, start_node + length)
        for offset in (0, 1)
    }


def make_random_edges(
    seed: int, max_edges: int, num_nodes: int, num_members: int
) -> set[tuple]:
    rng = Random(seed)
    return {
        (rng.randrange(num_nodes), f"m{rng.randrange(num_members)}")
        for _ in range(max_edges)
    }


def test_connected_components_with_long_chain_hub_and_isolated_nodes(spark):
    hub_edges = {(node, "hub") for node in range(2_000, 2_300)}
    edges = (
        make_chain_edges(1_000, 400)
        | hub_edges
        | make_random_edges(1, 150, 120, 120)
        | {(-1, None), (-2, None)}
    )
    assert dict(
        collect_sorted_rows(graphs.connected_components(make_edges_df(spark, edges)))
    ) == brute_force.components(edges)


def test_hop_distances_use_shortest_paths_and_omit_unreachable_nodes(spark):
    edges = (
        make_chain_edges(0, 10)
        | {(1, "shortcut"), (6, "shortcut")}
        | make_chain_edges(100, 2)
    )
    distances_df = graphs.hop_distances(
        make_edges_df(spark, edges), make_edges_df(spark, [(0, None)])
    )
    assert dict(collect_sorted_rows(distances_df)) == brute_force.shortest_path_lengths(
        edges, 0
    )


def test_bipartite_core_iteratively_prunes_dangling_chain(spark):
    cycle_edges = make_chain_edges(0, 4) | {(4, "closing"), (0, "closing")}
    core_df = graphs.bipartite_core(
        make_edges_df(spark, cycle_edges | make_chain_edges(4, 5)),
        min_members=2,
        min_nodes=2,
    )
    assert set(collect_sorted_rows(core_df)) == cycle_edges


def test_pagerank_matches_exact_scores_within_tolerance(spark):
    rng = Random(3)
    weights = {
        edge: rng.choice([1, 1, 2, 5_000])
        for edge in sorted(make_random_edges(2, 90, 30, 40) | make_chain_edges(100, 12))
    }
    weights[(999, "alone")] = 7
    rows = [(*edge, weight) for edge, weight in weights.items()]

    scores = dict(
        collect_sorted_rows(
            graphs.pagerank(
                spark.createDataFrame(rows, "node long, member string, weight long")
            )
        )
    )
    assert scores == pytest.approx(brute_force.exact_pagerank(weights), rel=0.005)
    assert scores[999] == pytest.approx(1)


def test_find_chain_roots_resolves_chains_and_drops_cycles(spark):
    long_chain = [("a", n, n - 1) for n in range(1, 71)]
    cycles = [("b", 1, 1), ("b", 2, 3), ("b", 3, 4), ("b", 4, 2), ("b", 5, 4)]
    edges_df = spark.createDataFrame(
        [*long_chain, *cycles, ("b", 9, 70)], "scope string, source int, target int"
    )

    actual = collect_sorted_rows(
        find_chain_roots(edges_df, ["scope"], "source", "target")
    )
    assert actual == [("a", n, n - 1, 0, n) for n in range(1, 71)] + [
        ("b", 9, 70, 70, 1)
    ]


@pytest.fixture(scope="module")
def sets() -> dict[int, set[str]]:
    """Build near-duplicate sets, exact duplicates, one large set and more sets sharing an item than fit in a tile."""
    rng = Random(4)
    item_pool = [f"i{index}" for index in range(25)]
    items_by_owner = {
        owner: set(rng.sample(item_pool, rng.randint(1, 7))) for owner in range(120)
    }
    items_by_owner |= {
        owner: {"everywhere", f"own-{owner}", rng.choice(item_pool)}
        for owner in range(200, 500)
    }
    return items_by_owner | {
        900: set(items_by_owner[0]),
        901: set(items_by_owner[0]),
        902: set(item_pool),
    }


@pytest.mark.parametrize(
    "search, qualifies",
    [
        (set_overlap.pairs_sharing_any, lambda a, b: a & b),
        (
            lambda members_df: set_overlap.find_overlapping_pairs(members_df, 2),
            lambda a, b: len(a & b) >= 2,
        ),
        (
            lambda members_df: set_overlap.find_similar_pairs(
                members_df, 0.5, min_size=3
            ),
            lambda a, b: min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= 0.5,
        ),
        (
            lambda members_df: set_overlap.find_similar_pairs(members_df, 0.2),
            lambda a, b: len(a & b) / len(a | b) >= 0.2,
        ),
    ],
    ids=["any", "two", "half", "a fifth"],
)
def test_overlap_searches_match_brute_force(spark, sets, search, qualifies):
    member_rows = [(owner, item) for owner, items in sets.items() for item in items]
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if qualifies(sets[a], sets[b])
    ]
    assert (
        collect_sorted_rows(
            search(spark.createDataFrame(member_rows, "owner long, item string"))
        )
        == expected
    )
