import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from newsloom.analytics import entity_network
from newsloom.operators import graph
from tests.support import traffic, collect_sorted_tuples


def test_cooccurrence_counts_for_small_large_and_duplicate_groups(spark):
    rng = random.Random(3)
    groups = [rng.sample(range(200), size) for size in (1, 2, 63, 64, 65, 150)] * 2
    expected = Counter(
        (a, b) for group in groups for a in group if a < 100 for b in group
    )
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    members_df = spark.createDataFrame(rows, "owner int, member int")
    actual = collect_sorted_tuples(
        graph.count_cooccurrences(members_df.filter("member < 100"), members_df)
    )
    assert actual == sorted((*pair, count) for pair, count in expected.items())


def test_long_entity_lists_avoid_pair_explosion(spark):
    """Five ids with 20,000 entities each, sharing only A and B, would expand to a billion pairs."""
    unique_entities_expr = (
        "array_join(transform(sequence(1, 50), n -> concat(id, '-', n)), ', ')"
    )
    facts_df = spark.range(2_000).selectExpr(
        f"concat('A, B, ', {unique_entities_expr}) AS entities", "id % 5 AS id"
    )
    facts_df = facts_df.withColumn("feed", lit("blogs"))
    assert collect_sorted_tuples(entity_network.compute_cooccurrence(facts_df)) == [
        ("A", "B", 5, 5, 5, 1.0)
    ]
    ranked_df = entity_network.compute_centrality(facts_df, iterations=1).filter(
        "entity IN ('A', '7-7')"
    )
    num_nodes = 100_002
    assert collect_sorted_tuples(ranked_df) == [
        (
            "7-7",
            20_001,
            pytest.approx((0.15 + 0.85 * (19_999 + 2 / 5) / 20_001) / num_nodes),
        ),
        ("A", 100_001, pytest.approx((0.15 + 0.85 * 100_001 / 20_001) / num_nodes)),
    ]


def test_many_group_totals_are_not_collected_to_driver_each_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 500_000)
    groups_df = spark.range(300_000, numPartitions=2)
    ring_df = groups_df.selectExpr(
        "id AS group", "explode(array(id % 5, (id + 1) % 5)) AS member"
    )
    with traffic(spark) as metrics:
        ranked = collect_sorted_tuples(
            graph.rank_members(ring_df.withColumn("size", lit(2)), iterations=4)
        )
    assert ranked == [(member, pytest.approx(0.2)) for member in range(5)]
    assert 0 < metrics["returned"] < 2_000_000


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_page_rank_with_dangling_and_isolated_nodes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", broadcast_limit)
    num_nodes = 6
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 5), (4, 0, 1)]
    adjacency = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        adjacency[src, dst] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(6):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    edges_df = spark.createDataFrame(edges, "src long, dst long, weight long")
    ranked_df = graph.page_rank(
        spark.range(num_nodes).toDF("node"), edges_df, iterations=6
    )
    assert [score for _, score in collect_sorted_tuples(ranked_df)] == pytest.approx(
        expected
    )


def test_connected_components_of_random_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(200), 200)
    star = [(300, leaf) for leaf in range(250, 300)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, *star, (400, 400)], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 250) for node in range(251, 301)
    ]
    assert collect_sorted_tuples(graph.connected_components(edges_df)) == expected
