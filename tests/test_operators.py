"""Tests of the distributed operators against brute force, on inputs spanning multiple partitions."""

import random
from fractions import Fraction
from itertools import accumulate, combinations

import pytest

from freightbook.functions.text import fingerprint
from freightbook.operators.components import connected_components
from freightbook.operators.joins import left_join_lookup
from freightbook.operators.ordering import (
    with_row_number,
    with_running_count,
    with_preceding_values,
)
from freightbook.operators.partitioning import range_partition
from freightbook.operators.similarity import find_similar_sets
from freightbook.session import settings
from tests.support import make_df, to_sorted_tuples


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def events(spark):
    """Return an unordered, skewed DataFrame and its rows as sorted tuples.

    One client has about two thirds of the rows.
    """
    pairs = [
        (max(at % 12 - 7, 0), at) for at in random.Random(1).sample(range(5000), 600)
    ]
    df = make_df(
        spark, "client int, at int", [{"client": c, "at": at} for c, at in pairs]
    )
    return df, sorted(pairs)


def test_row_numbers_are_contiguous_across_partitions(events):
    df, sorted_pairs = events
    numbered_df = with_row_number(df, ["client", "at"], "number", first=2**40)
    assert to_sorted_tuples(numbered_df) == [
        (*pair, 2**40 + index) for index, pair in enumerate(sorted_pairs)
    ]


def test_running_count_accumulates_across_partitions(events):
    df, sorted_pairs = events
    expected_counts = accumulate(int(at % 3 == 0) for _, at in sorted_pairs)
    counted_df = with_running_count(df, ["client", "at"], "at % 3 = 0", "so_far")
    assert to_sorted_tuples(counted_df) == [
        (*pair, count) for pair, count in zip(sorted_pairs, expected_counts)
    ]


@pytest.mark.parametrize("block_rows", [3, 16])
def test_preceding_values_span_blocks_but_not_groups(events, block_rows):
    df, sorted_pairs = events
    expected = [
        (
            client,
            at,
            [
                prev_at
                for prev_client, prev_at in sorted_pairs[:index]
                if prev_client == client
            ][-5:],
        )
        for index, (client, at) in enumerate(sorted_pairs)
    ]
    assert (
        to_sorted_tuples(
            with_preceding_values(df, "client", ["at"], "at", 5, block_rows)
        )
        == expected
    )


def test_connected_components_finds_chain_star_and_pairs(spark):
    nodes = random.Random(2).sample(range(10**6), 900)
    chain = nodes[:400]
    star = nodes[400:700]
    remaining_nodes = nodes[700:]
    pairs = list(zip(remaining_nodes[::2], remaining_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    edges_df = make_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges]
    )

    components_df = connected_components(edges_df, edges_in_memory=50)

    nodes_by_component = dict(
        components_df.groupBy("component").agg({"node": "collect_list"}).collect()
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 3)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    sets = [{0}] * 270
    for _ in range(60):
        base_items = rng.sample(range(300), rng.randrange(1, 40))
        for _ in range(rng.randrange(1, 6)):
            sampled_items = {item for item in base_items if rng.random() < 0.9}
            sets.append(
                {0} | sampled_items | set(rng.sample(range(10**6), rng.randrange(3)))
            )
    members = [
        {"set_id": n, "value": item} for n, items in enumerate(sets) for item in items
    ]
    members_df = make_df(spark, "set_id bigint, value bigint", members * 2)

    similar_df = find_similar_sets(
        members_df.selectExpr("set_id", f"{fingerprint(['value'])} AS item"), threshold
    )

    assert to_sorted_tuples(similar_df) == [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]


def test_jaccard_estimate_is_accurate_for_sets_larger_than_signature(spark):
    spans = [(0, end) for end in (20_000, 20_000, 14_100, 900, 1200)]
    spans += [(1000, 21_000), (9000, 29_000)]
    bounds = [(set_id, *span) for set_id, span in enumerate(spans)]
    bounds_df = spark.createDataFrame(bounds, ["set_id", "a", "b"])
    values_df = bounds_df.selectExpr("set_id", "explode(sequence(a, b - 1)) AS value")
    items_df = values_df.selectExpr("set_id", f"{fingerprint(['value'])} AS item")

    estimates = {
        (a, b): score
        for a, b, score in to_sorted_tuples(
            find_similar_sets(items_df, Fraction(7, 10))
        )
    }

    sets = [set(range(*span)) for span in spans]
    for a, b in combinations(range(len(sets)), 2):
        exact_jaccard = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert exact_jaccard < 0.7 or (a, b) in estimates
        assert estimates.get((a, b), exact_jaccard) == pytest.approx(
            exact_jaccard, abs=0.05
        )


def test_recall_at_threshold_is_full_when_exact_and_high_when_estimated(spark):
    # 300 pairs of 3,400-item sets: 200 have a Jaccard similarity of exactly 0.7, and 100 share one item fewer.
    offset_expr = "if(id % 2 = 0, 0, if(id < 400, 600, 601))"
    df = spark.range(600).selectExpr(
        "id", f"explode(sequence({offset_expr}, {offset_expr} + 3399)) AS value"
    )
    values_df = df.selectExpr("id AS set_id", "id DIV 2 AS pair", "value")
    items_df = values_df.selectExpr(
        "set_id", f"{fingerprint(['pair', 'value'])} AS item"
    )

    exact = to_sorted_tuples(
        find_similar_sets(items_df, Fraction(7, 10), signature_size=None)
    )
    estimated = to_sorted_tuples(find_similar_sets(items_df, Fraction(7, 10)))

    assert exact == [(set_id, set_id + 1, 0.7) for set_id in range(0, 400, 2)]
    assert len({row[:2] for row in exact} & {row[:2] for row in estimated}) >= 199
    assert all(abs(score - 0.7) < 0.06 for _, _, score in estimated)


def test_join_to_aggregated_lookup_uses_skew_join(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, NULL) AS key", "sha2(string(id), 256) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = left_join_lookup(df, df.groupBy("key").count(), ["key"])
        assert {row["count"] for row in joined_df.collect()} == {1, 40_000}
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "n_rows, ranges", [(0, 3), (2, 5), (60, 1), (60, 4), (60, 5), (480, 48)]
)
def test_range_partitions_are_ordered_and_balanced_with_null_and_hot_keys(
    spark, n_rows, ranges
):
    name_expr = (
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN md5(string(id)) ELSE 'a' END AS name"
    )
    df = spark.range(n_rows, numPartitions=3).selectExpr(name_expr, "id")

    partitioned_rows = to_sorted_tuples(
        range_partition(df, n_rows, ranges, "name", "id"), "*", "spark_partition_id()"
    )

    assert [row[:2] for row in partitioned_rows] == to_sorted_tuples(df)
    partition_ids = [
        pid
        for *_, pid in sorted(partitioned_rows, key=lambda row: (row[0] or "", row[1]))
    ]
    partition_sizes = [partition_ids.count(pid) for pid in range(ranges)]
    assert (
        partition_ids == sorted(partition_ids)
        and max(partition_sizes) - min(partition_sizes) <= 1
    )
