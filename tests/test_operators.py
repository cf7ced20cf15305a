"""Tests comparing distributed operators with brute-force results on small inputs with ties, nulls and hot keys."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    minutes_after_noon,
    collect_tuples,
)
from yardmark.operators import ranking, sequences
from yardmark.operators.breaks import find_optimal_breaks, natural_breaks
from yardmark.operators.components import connected_components
from yardmark.operators.constraints import flag_violations, list_violations
from yardmark.operators.joins import lookup, null_safe_anti_join
from yardmark.operators.merge import assign_surrogate_keys
from yardmark.operators.neighbours import nearest_neighbours
from yardmark.session import settings


def test_lookup_is_null_safe_only_when_requested(spark):
    df = create_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = create_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert_same_rows(
        lookup(df, lookup_df, "key", "left"), [(1, "one"), (2, None), (None, None)]
    )
    assert_same_rows(
        lookup(df, lookup_df, "key", nulls_match=True), [(1, "one"), (None, "none")]
    )
    assert_same_rows(null_safe_anti_join(df, lookup_df, ["key"]), [(2,)])


def test_lookup_enables_aqe_skew_join_unlike_plain_join(spark):
    facts = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    dimension = spark.range(2000).groupBy(F.expr("id DIV 2 AS key")).count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in get_executed_plan(facts.join(dimension, "key"))
        assert "skew=true" in get_executed_plan(
            lookup(facts, dimension, "key")
            .groupBy("key")
            .agg(F.sum("id"), F.sum("count"))
        )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_rows_per_group_for_small_and_large_k(spark, k):
    df = spark.range(0, 9000, numPartitions=3).selectExpr("id % 2 AS parity", "id")
    expected = [
        (rank + 1, parity, 8998 + parity - 2 * rank)
        for parity in (0, 1)
        for rank in range(k)
    ]
    assert_same_rows(
        ranking.top_rows_per_group(df, ["parity"], [F.desc("id")], k), expected
    )


def test_number_rows_is_gapless_across_partitions_and_ties(spark):
    values = [0] * 100 + random.Random(1).sample(range(-500, 500), 200)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = ranking.number_rows(
            create_df(spark, "x int", zip(values)).repartition(5),
            [F.desc("x")],
            "n",
            start=10,
        )
    assert sorted(collect_tuples(numbered, "n", "x")) == list(
        enumerate(sorted(values, reverse=True), start=10)
    )
    assert (
        collect_tuples(ranking.number_rows(create_df(spark, "x int"), ["x"], "n")) == []
    )


def test_rank_by_value_assigns_same_rank_to_ties(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("ab"), rng.choice([0.0, round(rng.uniform(-5, 5), 1), 1e12]))
        for _ in range(200)
    ]
    expected = [(g, v, 1 + sum(h == g and w > v for h, w in rows)) for g, v in rows]
    expected += [(None, 1.0, None), ("a", None, None)]
    ranked = ranking.rank_by_value(
        create_df(spark, "g string, v double", [row[:2] for row in expected]),
        ["g"],
        "v",
        "rank",
    )
    assert_same_rows(ranked, expected)


@pytest.mark.parametrize("in_memory_rows", [0, 10, 1000])
def test_exact_quantiles_match_numpy_for_small_and_large_groups(spark, in_memory_rows):
    rng = random.Random(3)
    groups = {
        name: [round(rng.gauss(0, 4), 1) for _ in range(size)]
        for name, size in [("a", 1), ("b", 6), (None, 150)]
    }
    df = create_df(
        spark,
        "g string, v double",
        [(g, v) for g, values in groups.items() for v in [*values, None]],
    )
    quantiles = {"least": 0.0, "low": 0.25, "middle": 0.5, "most": 1.0}
    expected = [
        (g, *np.quantile(values, list(quantiles.values())).tolist())
        for g, values in groups.items()
    ]
    assert_same_rows(
        ranking.exact_quantiles(df, ["g"], "v", quantiles, in_memory_rows), expected
    )


@pytest.mark.parametrize("window_rows", [10, 80])
def test_timeline_results_match_with_and_without_splitting(
    spark, monkeypatch, window_rows
):
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", window_rows)
    rng = random.Random(4)
    events = sorted(
        (
            rng.choice("aab"),
            minutes_after_noon(rng.randrange(60) / 4),
            n,
            rng.choice([None, None, n]),
        )
        for n in range(90)
    )
    expected = []
    for index, event in enumerate(events):
        before = [other[3] for other in events[:index] if other[0] == event[0]]
        after = [other[3] for other in events[index + 1 :] if other[0] == event[0]]
        nearest = [
            next((value for value in values if value is not None), None)
            for values in (before[::-1], after)
        ]
        expected.append((event[2], *nearest, len(before) + 1))
    df = create_df(spark, "key string, at timestamp_ntz, n int, value int", events)
    df, timeline = sequences.Timeline.over(df, ["key"], ["at", "n"])
    assert timeline.split == (window_rows == 10)
    previous_df = timeline.with_previous(df, "value", "found")
    next_df = timeline.with_next(df, "value", "found")
    numbered_df = timeline.with_number(df, "found")
    for column_index, result in enumerate([previous_df, next_df, numbered_df], start=1):
        assert_same_rows(
            result.select("n", "found"),
            [(row[0], row[column_index]) for row in expected],
        )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    skewed_df = create_df(
        spark,
        "key string, at timestamp_ntz, n int",
        [("hot", minutes_after_noon(0), n) for n in range(400)],
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, no_coalesce_conf):
        lagged_df = sequences.Timeline(["key"], ["at", "n"], split=True).with_previous(
            skewed_df, "n", "before"
        )
        rows = collect_tuples(
            lagged_df.selectExpr("n", "before", "spark_partition_id()")
        )
    assert_same_rows([row[:2] for row in rows], zip(range(400), [None, *range(399)]))
    assert max(Counter(row[2] for row in rows).values()) < 150


def test_first_and_last_keep_nulls(spark):
    df = create_df(
        spark,
        "key int, seq int, a string, b string",
        [(1, 2, "x", "y"), (1, 1, None, "z"), (1, 3, "w", None)],
    )
    assert collect_tuples(
        sequences.first_and_last(df, ["key"], ["seq"], ["a"], ["b"])
    ) == [(1, None, None)]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    keys = spark.range(10_000).toDF("key")
    results = [
        sorted(
            collect_tuples(
                assign_surrogate_keys(keys.repartition(count), ["key"], "id", 41)
            )
        )
        for count in (1, 7)
    ]
    assert results[0] == results[1]
    assert (
        len({row[1] for row in results[0]}) == 10_000
        and min(row[1] for row in results[0]) > 41
    )


def test_all_constraint_violations_are_reported(spark):
    df = create_df(
        spark,
        "id int, name string, parent int",
        [
            (1, "🏈🏈🏈", 1),
            (2, None, None),
            (3, "abc ", 9),
            (4, "abc", 1),
            (4, "abc", 1),
        ],
    )
    flagged = flag_violations(
        df,
        ["name"],
        {"name": 3},
        {"parent": create_df(spark, "id int", [(1,)])},
        unique=["id"],
    )
    assert_same_rows(
        list_violations(flagged, "things", "id").drop("table_name"),
        [
            (2, "name", "not_null", 1),
            (3, "name", "too_long", 1),
            (3, "parent", "foreign_key", 1),
            (4, "id", "primary_key", 2),
        ],
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-100, 1000), 260)
    chain = nodes[:120]
    spokes = nodes[120:200]
    other_nodes = nodes[200:]
    edges = [*zip(chain, chain[1:]), *((spokes[0], node) for node in spokes)]
    edges += [tuple(rng.sample(other_nodes, 2)) for _ in range(35)]
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )
    assert (
        collect_tuples(
            connected_components(
                create_df(spark, "a bigint, b bigint", [(1, 1), (2, None)])
            )
        )
        == []
    )


@pytest.mark.parametrize("cell_rows", [25, 4096])
def test_nearest_neighbours_are_exact(spark, cell_rows):
    rng = random.Random(6)
    vectors = [
        [rng.gauss(0, 1), rng.choice([0.0, 0.0, rng.random()]), 0.0] for _ in range(240)
    ]
    vectors += [[0.0, 0.0, 0.0]] * 120 + [[500.0, -3.0, 1.0]]
    points = [("large", n, vector) for n, vector in enumerate(vectors)]
    points += [
        ("pair", 900, [1.0, 1.0, 1.0]),
        ("pair", 901, [1.0, 1.0, 2.0]),
        ("alone", 902, [0.0, 0.0, 0.0]),
    ]
    actual = nearest_neighbours(
        create_df(spark, "group string, id bigint, vector array<double>", points),
        3,
        3,
        cell_rows,
    )
    actual = actual.collect()

    expected = []
    for group, point_id, vector in points:
        distances = sorted(
            math.dist(vector, other[2])
            for other in points
            if other[0] == group and other[1] != point_id
        )
        expected += [
            (point_id, rank, distance)
            for rank, distance in enumerate(distances[:3], start=1)
        ]
    assert_same_rows([(row.id, row.rank, row.distance) for row in actual], expected)
    vector_by_id = {point[1]: point[2] for point in points}
    assert all(
        row.distance
        == pytest.approx(math.dist(vector_by_id[row.id], vector_by_id[row.neighbour]))
        for row in actual
    )
    assert len(
        {(row.id, row.neighbour) for row in actual if row.id != row.neighbour}
    ) == len(actual)


def squared_error(clusters) -> float:
    return sum(np.var(cluster) * len(cluster) for cluster in clusters)


def test_optimal_breaks_minimize_squared_error():
    values = np.sort(np.random.default_rng(7).exponential(size=12))
    start_indices, error = find_optimal_breaks(values, np.ones(12), 4)
    min_error = min(
        squared_error(np.split(values, split_indices))
        for split_indices in combinations(range(1, 12), 3)
    )
    assert error == pytest.approx(min_error) and squared_error(
        np.split(values, start_indices[1:])
    ) == pytest.approx(min_error)


def test_natural_breaks_are_near_optimal_with_outliers(spark):
    rng = random.Random(8)
    groups = {
        "outlier": [rng.gauss(10, 3) for _ in range(200)] + [0.0] * 100 + [1e9],
        "three values": [1.0, 1.0, 1.000001, 50.0],
        "constant": [2.0, 2.0],
    }
    df = create_df(
        spark,
        "g string, v double",
        [(g, v) for g, values in groups.items() for v in values],
    )
    classes = defaultdict(lambda: defaultdict(list))
    for row in natural_breaks(df, "g", "v", 5).collect():
        classes[row.g][row.class_no, row.class_mean].append(row.v)
    for group, values in groups.items():
        labels = sorted(classes[group])
        clusters = [classes[group][label] for label in labels]
        assert [class_no for class_no, _ in labels] == list(
            range(1, min(5, len(set(values))) + 1)
        )
        assert [mean for _, mean in labels] == pytest.approx(
            [np.mean(cluster) for cluster in clusters]
        )
        assert all(
            min(higher) > max(lower) for higher, lower in zip(clusters, clusters[1:])
        )
        assert (
            squared_error(clusters)
            <= 1.16 * find_optimal_breaks(np.sort(values), np.ones(len(values)), 5)[1]
        )
