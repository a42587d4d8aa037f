"""Tests for connected components, PageRank and set co-occurrence against brute-force results."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from airtally.operators import graph
from airtally.operators.cooccurrence import count_shared_members, find_similar_sets
from tests.support import create_df, rows


def test_connected_components_on_long_chain_star_and_cycle(spark, monkeypatch):
    calls, store_edges = [], graph._store_edges
    monkeypatch.setattr(
        graph, "_store_edges", lambda edges: calls.append(1) or store_edges(edges)
    )
    chain = [(node, node + 1) for node in range(999)]
    star = [(5000, leaf) for leaf in range(4000, 4300)]
    cycle = [(9001, 9002), (9002, 9003), (9003, 9001), (9002, 9001), (9001, 9001)]
    components = graph.connected_components(
        create_df(spark, "a int, b int", chain + star + cycle)
    )
    assert rows(components) == (
        [(node, 0, 1000) for node in range(1000)]
        + [(node, 4000, 301) for node in (*range(4000, 4300), 5000)]
        + [(node, 9001, 3) for node in (9001, 9002, 9003)]
    )
    assert len(calls) < 25


def test_page_rank_redistributes_dangling_node_rank(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("d", "a", 2)]
    ranks = dict.fromkeys("abcd", 1 / 4)
    for _ in range(7):
        contributions = dict.fromkeys(ranks, ranks["c"] / 4)
        for source, target, weight in edges:
            contributions[target] += (
                ranks[source] * weight / sum(w for s, _, w in edges if s == source)
            )
        ranks = {node: 0.15 / 4 + 0.85 * value for node, value in contributions.items()}
    result = graph.page_rank(
        create_df(spark, "source string, target string, weight long", edges), 7
    )
    assert dict(rows(result, "node", "rank")) == pytest.approx(ranks, abs=1e-14)


@pytest.mark.parametrize(("min_shared", "block_size"), [(1, 512), (5, 3), (12, 7)])
def test_shared_member_counts_are_exact_with_members_in_every_set(
    spark, min_shared, block_size
):
    rng = Random(1)
    sets = {
        f"s{index:02}": {"everywhere", "also everywhere"}
        | {f"m{rng.randrange(30)}" for _ in range(rng.randrange(40))}
        for index in range(40)
    }
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    result = count_shared_members(
        create_df(spark, "set_id string, member string", memberships),
        min_shared,
        block_size,
    )
    assert rows(result) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]


@pytest.mark.parametrize(
    ("min_shared", "least"), [(5, Fraction(1, 5)), (1, Fraction(1, 3))]
)
def test_similarity_filters_keep_all_pairs_meeting_thresholds(spark, min_shared, least):
    rng = Random(2)
    sets = {
        f"s{index:02}": {
            f"m{int(rng.expovariate(0.03))}" for _ in range(rng.randrange(120))
        }
        for index in range(70)
    }
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    memberships_df = create_df(spark, "set_id string, member string", memberships)
    result = find_similar_sets(memberships_df, min_shared, least, block_size=8)
    expected = [
        [a, b]
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= max(min_shared, least * len(sets[a] | sets[b]))
    ]
    assert expected and sorted(map(sorted, result.collect())) == expected
