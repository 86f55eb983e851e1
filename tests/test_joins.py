"""Tests that skew-aware joins match plain joins and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from stageledger.operators import joins
from stageledger.operators.joins import (
    salted_full_join,
    salted_lookup,
    adaptive_skew_join,
)
from stageledger.workspace import create_small_df
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    get_final_plan,
    settings,
    count_shuffled_rows,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_df(spark, seed, hot_key, value_col):
    rng = random.Random(seed)
    keys = [
        (rng.choice([None, *"abcdefg", value_col]), rng.choice([None, "x", "y"]))
        for _ in range(120)
    ]
    rows = [
        (*key, rng.randrange(3))
        for key in keys + [hot_key] * 60 + [(None, None)] * 40 + [(value_col, "x")] * 40
    ]
    return create_small_df(spark, rows, f"k string, e string, {value_col} int")


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("pairs_per_task", "listed_keys"), [(10**6, 100), (10, 100), (10, 2)]
)
def test_salted_full_join_matches_plain_join(
    spark, monkeypatch, pairs_per_task, listed_keys
):
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", listed_keys)
    left = make_skewed_df(spark, 1, ("a", None), "l")
    right = make_skewed_df(spark, 2, ("b", "x"), "r")
    plain_join = left.alias("x").join(
        right.alias("y"), F.expr("x.k = y.k AND x.e <=> y.e"), "full"
    )
    expected = plain_join.selectExpr(
        "coalesce(x.k, y.k) AS k", "coalesce(x.e, y.e) AS e", "l", "r"
    )
    assert_same_rows(
        salted_full_join(left, right, ["k", "e"], ["e"], pairs_per_task).drop(
            joins.SALT_COLUMN
        ),
        expected,
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    left = spark.range(30_000).selectExpr(f"if(id < 20000, {hot_key}, id) AS k")
    right = spark.range(100).selectExpr("id AS k", "id AS r")
    with settings(spark, NO_COALESCE_CONF):
        joined = salted_full_join(left, right, ["k"], pairs_per_task=200)
        assert max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize(
    ("hot_key", "how"), [("0", "inner"), ("NULL", "left"), ("-1", "left")]
)
def test_lookup_too_large_to_broadcast_is_salted(spark, monkeypatch, hot_key, how):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 100)
    df = spark.range(0, 30_000, numPartitions=60).selectExpr(
        f"if(id % 3 > 0, {hot_key}, id) AS k", "'same' AS v"
    )
    lookup = spark.range(20_000).selectExpr("id AS k", "id AS found")
    with settings(spark, NO_COALESCE_CONF | NO_BROADCAST_CONF):
        joined = salted_lookup(df, lookup, ["k"], "v", how)
        assert (
            max_partition_fraction(joined)
            < 0.33
            < max_partition_fraction(df.join(lookup, "k", how))
        )
        assert_same_rows(joined, df.join(lookup, "k", how))


@pytest.mark.parametrize(
    ("threshold", "is_salted"),
    [("10MB", False), ("20k", False), ("100", True), ("-1", True)],
)
def test_lookup_is_salted_only_above_broadcast_threshold(
    spark, tmp_path, capsys, threshold, is_salted
):
    spark.range(10).write.parquet(str(tmp_path / "a b%20+c"))
    df = spark.range(5_000).selectExpr("0L AS id", "id AS v")
    lookup = spark.read.parquet(str(tmp_path / "a b%20+c"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            joins.SALT_COLUMN
            in get_final_plan(salted_lookup(df, lookup, ["id"], "v"), capsys)
        ) == is_salted


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_adaptive_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, capsys, how
):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id % 500, 1) AS k", "xxhash64(id) AS v"
    )
    lookup = spark.range(2_000).groupBy(F.expr("id % 1000 AS k")).count()
    with settings(spark, NO_BROADCAST_CONF | low_threshold_conf):
        plain_join = df.join(lookup, "k", how).groupBy("k").max()
        skew_join = adaptive_skew_join(df, lookup, ["k"], how).groupBy("k").max()
        assert "skew=true" not in get_final_plan(plain_join, capsys)
        assert "skew=true" in get_final_plan(skew_join, capsys)
        assert_same_rows(skew_join, plain_join)


def test_hot_key_detection_does_not_shuffle_key_strings(spark, monkeypatch):
    shuffle_counts = []
    find_hot_keys = joins._hot_keys
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda df: shuffle_counts.append(count_shuffled_rows(df, "k"))
        or find_hot_keys(df),
    )
    left = make_skewed_df(spark, 1, ("a", None), "l")
    right = make_skewed_df(spark, 2, ("b", "x"), "r")
    salted_full_join(left.union(left), right, ["k", "e"])
    salted_lookup(
        spark.range(100).selectExpr("string(id) AS k", "id"), right, ["k"], "id"
    )
    assert shuffle_counts == [0, 0]


def test_salted_full_join_handles_hash_collisions(spark, monkeypatch):
    left = make_skewed_df(spark, 1, ("a", None), "l")
    right = make_skewed_df(spark, 2, ("b", "x"), "r")
    expected = salted_full_join(left, right, ["k", "e"], ["e"]).drop(joins.SALT_COLUMN)
    monkeypatch.setattr(joins, "_key_hash", lambda keys: F.xxhash64(*keys) % 2)
    assert_same_rows(
        salted_full_join(left, right, ["k", "e"], ["e"], 500).drop(joins.SALT_COLUMN),
        expected,
    )
