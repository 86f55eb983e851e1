"""Tests that compare the generic operators with brute-force results on multi-partition input."""

import itertools
import math
import random
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from stageledger.operators.categories import chi_square_tests
from stageledger.operators.components import connected_components
from stageledger.operators.distributions import exact_medians, kernel_density
from stageledger.operators.ordering import (
    find_preceding_values,
    number_rows,
    find_consecutive_runs,
)
from stageledger.operators.periods import fill_missing_periods
from stageledger.operators.reshape import pivot_blocks, pivot_wide
from stageledger.operators.trees import walk_forest
from stageledger.workspace import create_small_df
from tests.support import NO_COALESCE_CONF, settings, collect_tuples


@pytest.fixture
def many_tasks(spark):
    with settings(spark, NO_COALESCE_CONF):
        yield


def make_partitioned_df(spark, rows, schema):
    return create_small_df(spark, rows, schema).repartition(5)


def test_rows_are_numbered_across_partitions(spark, many_tasks):
    values = random.Random(1).sample(range(10_000), 500)
    numbered = number_rows(
        make_partitioned_df(spark, [(value,) for value in values], "v int"),
        [F.desc("v")],
        "place",
    )
    assert sorted(collect_tuples(numbered.select("place", "v"))) == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_consecutive_runs_are_merged_across_range_partitions(spark, many_tasks):
    rng = random.Random(2)
    series = {
        "hot": [
            value
            for _ in range(30)
            for value in [rng.choice("abc")] * rng.choice([1, 1, 2, 7, 200])
        ],
        "steady": ["a"] * 400,
        "single": ["b"],
    }
    rows = [
        (key, pos, value)
        for key, values in series.items()
        for pos, value in enumerate(values)
    ]
    expected = []
    for key, values in series.items():
        runs = [
            (value, [pos for pos, _ in run])
            for value, run in itertools.groupby(enumerate(values), lambda x: x[1])
        ]
        padded_values = [None, *(value for value, _ in runs), None]
        for (value, positions), previous_value, next_value in zip(
            runs, padded_values, padded_values[2:]
        ):
            expected.append(
                (
                    key,
                    positions[0],
                    positions[-1],
                    len(positions),
                    value,
                    previous_value,
                    next_value,
                )
            )

    runs_df = find_consecutive_runs(
        make_partitioned_df(spark, rows, "k string, at int, v string"),
        ["k"],
        ["at"],
        "v",
    )
    actual = runs_df.select(
        "k", "first.at", "last.at", "length", "v", "previous_value", "next_value"
    )
    assert sorted(collect_tuples(actual)) == sorted(expected)


def test_preceding_values_are_found_across_range_partitions(spark, many_tasks):
    rng = random.Random(3)
    lookup_rows = [
        ("hot", 50),
        ("hot", 50),
        ("hot", 900),
        ("other", 5),
        (None, 1),
        ("other", None),
    ]
    query_rows = [
        (rng.choice(["hot"] * 8 + ["other", "new"]), rng.randrange(1_000))
        for _ in range(400)
    ] + lookup_rows[:4]
    expected = {
        (
            key,
            value,
            max(
                (v for k, v in lookup_rows if k == key and v is not None and v < value),
                default=None,
            ),
        )
        for key, value in query_rows
    }
    input_dfs = (
        make_partitioned_df(spark, rows, "k string, v bigint")
        for rows in (query_rows, lookup_rows)
    )
    assert sorted(
        collect_tuples(find_preceding_values(*input_dfs, ["k"], "v", "below"))
    ) == sorted(expected)


def test_medians_are_exact(spark, many_tasks):
    rng = random.Random(4)
    groups = {
        "even": [1, 2, 3, 10, None],
        "far apart": [-(10**11), 3 * 10**11],
        "constant": [7] * 50,
        "no values": [None],
        None: [-4, -1, 0, 0, 1],
        **{
            f"random {n}": [int(rng.gauss(0, 10**n)) for _ in range(100 + n)]
            for n in range(8)
        },
    }
    df = make_partitioned_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "k string, v bigint",
    )
    non_null = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = {
        key: (len(values), statistics.median(values) if values else None)
        for key, values in non_null.items()
    }
    assert {
        key: (n, median)
        for key, n, median in collect_tuples(exact_medians(df, ["k"], "v"))
    } == expected


def test_kernel_density_is_numerically_stable_for_large_values(spark):
    values = np.array(
        [10**10 + value for value in [0, 0, 1, 2, 2, 2, 5] * 300 + [4_000]]
    )
    rows = [("wide", int(value)) for value in values] + [
        ("constant", 3),
        ("constant", 3),
        ("wide", None),
    ]
    curve = (
        kernel_density(
            make_partitioned_df(spark, rows, "k string, v bigint"), ["k"], "v"
        )
        .orderBy("point")
        .toArrow()
    )

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    density = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(math.tau)
    )
    assert curve["k"].to_pylist() == ["wide"] * 200
    np.testing.assert_allclose(curve["bandwidth"], bandwidth, rtol=1e-12)
    np.testing.assert_allclose(
        curve["density"], np.where(density < 1e-18, 0, density), rtol=1e-5
    )


def test_chi_square_matches_worked_examples(spark):
    tables = {
        "corrected": [(10, 40), (30, 20)],
        "three": [(10, 20), (20, 10), (15, 15)],
        "gap below a half": [(5, 6), (6, 6)],
        "equal shares": [(1, 2), (10, 20), (7, 14)],
        "one category": [(4, 9)],
        "nothing missing": [(0, 11), (0, 12)],
    }
    rows = [(name, *counts) for name, table in tables.items() for counts in table]
    results = chi_square_tests(
        create_small_df(spark, rows, "k string, n_missing bigint, n_present bigint"),
        ["k"],
    )
    assert {
        row.k: (row.dof, row.statistic, row.p_value) for row in results.collect()
    } == {
        "corrected": (
            1,
            pytest.approx(361 / 24),
            pytest.approx(math.erfc(math.sqrt(361 / 48))),
        ),
        "three": (2, pytest.approx(20 / 3), pytest.approx(math.exp(-10 / 3))),
        "gap below a half": (1, 0, 1),
        "equal shares": (2, 0, 1),
        "one category": (0, 0, 1),
    }


def test_missing_months_are_filled(spark):
    rows = [(date(2023, 11, 30), 2, 0.5), (date(2024, 3, 31), 3, 0.1), (None, 9, 0.9)]
    filled = fill_missing_periods(
        create_small_df(spark, rows, "m date, n int, x double"),
        "m",
        "month",
        zeros=["n"],
        mark_last="z",
    )
    assert sorted(collect_tuples(filled)) == [
        (date(2023, 11, 30), 2, 0.5, False),
        (date(2023, 12, 31), 0, None, False),
        (date(2024, 1, 31), 0, None, False),
        (date(2024, 2, 29), 0, None, False),
        (date(2024, 3, 31), 3, 0.1, True),
    ]


def test_connected_components_are_merged_across_arrow_batches(spark):
    rng = random.Random(5)
    nodes = rng.sample(
        [f"{prefix}{n}" for prefix in ("a", "B", "～", "😀") for n in range(100)], 400
    )
    chain = nodes[:200]
    star = nodes[200:350]
    ring = nodes[350:397]
    pair = nodes[397:399]
    edges = [
        *itertools.pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *itertools.pairwise(ring + ring[:1]),
    ]
    edges += [tuple(pair), tuple(pair), (nodes[399], nodes[399])]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = collect_tuples(
            connected_components(create_small_df(spark, edges, "a string, b string"))
        )
    groups = (chain, star, ring, pair)
    assert sorted(actual) == sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


def test_walk_forest_handles_deep_branch_and_cycles(spark):
    branch = [
        (f"n{depth}", f"n{depth - 1}" if depth else None, "x", 1) for depth in range(65)
    ]
    unrooted = [
        ("a", "b", "x", 1),
        ("b", "a", "x", 1),
        ("under", "a", "x", 1),
        ("cut", "gone", "y", None),
    ]
    nodes = create_small_df(
        spark, branch + unrooted, "id string, parent string, name string, weight bigint"
    )
    assert {row[0]: row[1:] for row in collect_tuples(walk_forest(nodes))} == {
        **{
            f"n{n}": ("n0", False, n, "/".join("x" * (n + 1)), 64 - n, 65 - n)
            for n in range(65)
        },
        **dict.fromkeys(["a", "b", "under"], (None, True, None, None, None, None)),
        "cut": ("cut", True, 0, "y", 0, 0),
    }


def test_pivot_disambiguates_colliding_column_names(spark):
    rows = [
        (1, "Android", "9", 1),
        (1, "android", "9", 2),
        (2, "a b", "c.`", 3),
        (2, "a", "b c.`", 4),
    ]
    cells = create_small_df(spark, rows, "week int, os string, version string, n int")
    wide = pivot_wide(cells, "week", ["os", "version"], "n")
    assert wide.columns == [
        "week",
        "Android 9",
        "a b c.`",
        "a b c.` #2",
        "android 9 #2",
    ]
    assert sorted(collect_tuples(wide)) == [(1, 1, 0, 0, 2), (2, 0, 4, 3, 0)]
    with settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        blocks = [
            sorted(collect_tuples(block))
            for block in pivot_blocks(cells, "week", ["os", "version"], "n", 3)
        ]
    assert blocks == [[(1, 1, 0, 0), (2, 0, 4, 3)], [(1, 2), (2, 0)]]
