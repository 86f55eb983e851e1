"""Estimates from mergeable sketches. Each takes a single pass and shuffles only fixed-size sketches."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.times import month_end
from stageledger.plans.cohorts import filter_completed, filter_valid_timestamps
from stageledger.plans.dashboard.delays import DELAYS, with_delays
from stageledger.stages import DELIVERY_STAGES

PERCENTILES = (50, 90, 99)
HEAVY_HITTER_COLUMNS = ("external_id", "session_instance_guid", "device_name")

# Standard errors of 0.8% for users and 0.4% for record ids, and a rank error of 0.02% for delays.
_USER_SKETCH_BITS = 14
_RECORD_SKETCH_BITS = 16
_QUANTILE_ACCURACY = 5_000


def build_user_sketches(ledger: DataFrame) -> DataFrame:
    """Compute the exact `row_count` and a HyperLogLog `sketch` of active health codes per study and month."""
    # Hash the codes first, because the sketch ignores empty strings.
    return (
        filter_valid_timestamps(
            ledger.filter("study_id IS NOT NULL AND health_code IS NOT NULL")
        )
        .groupBy("study_id", month_end("started_on").alias("month_end"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"hll_sketch_agg(xxhash64(health_code), {_USER_SKETCH_BITS}) AS sketch"
            ),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate `users` per study and month, per study, per month and overall from `build_user_sketches` output."""
    return (
        sketches.cube("study_id", "month_end")
        .agg(
            F.expr(
                "array('study_month', 'study', 'month', 'all')[int(grouping_id())] AS grain"
            ),
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS users"),
        )
        .select("grain", "study_id", "month_end", "row_count", "users")
    )


def estimate_delay_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the exact value count and an observed `delay_s` near each `pct_rank`, per study and delay metric."""
    fractions = f"array({', '.join(f'{rank} / 100' for rank in percentiles)})"
    summary_exprs = (
        F.expr(
            f"struct(count({metric}_s) AS n, approx_percentile({metric}_s, {fractions}, {_QUANTILE_ACCURACY}) AS found)"
        ).alias(f"{metric}_s")
        for metric in DELAYS
    )
    stack_args = ", ".join(f"'{metric}', {metric}_s" for metric in DELAYS)
    inline_expr = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), summary.found)) AS (pct_rank, delay_s)"
    return (
        with_delays(ledger.filter("study_id IS NOT NULL"))
        .groupBy("study_id")
        .agg(*summary_exprs)
        .selectExpr(
            "study_id", f"stack({len(DELAYS)}, {stack_args}) AS (metric, summary)"
        )
        .selectExpr("*", inline_expr)
        .select("study_id", "metric", "pct_rank", "summary.n", "delay_s")
    )


def estimate_stage_overlap(exports: DataFrame, valid_listings: DataFrame) -> DataFrame:
    """For each pair of raw stages, estimate the distinct record ids in each, in both, and only in the first.

    `valid_listings` holds the listings of the study stages. No ledger is built and no ids are shuffled.
    """
    ids = (
        exports.selectExpr("'in_parent' AS stage", "record_id")
        .dropna()
        .union(valid_listings.select("stage", "record_id"))
    )
    sketches = (
        ids.groupBy("stage")
        .agg(
            F.expr(
                f"theta_sketch_agg(xxhash64(record_id), {_RECORD_SKETCH_BITS}) AS sketch"
            )
        )
        .selectExpr(
            *(
                f"theta_union_agg(if(stage = '{stage}', sketch, NULL), {_RECORD_SKETCH_BITS}) AS {stage}"
                for stage in DELIVERY_STAGES
            )
        )
    )
    pairs = [
        f"'{first}', '{second}', {first}, {second}"
        for first, second in combinations(DELIVERY_STAGES, 2)
    ]
    return sketches.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (stage_a, stage_b, a, b)"
    ).selectExpr(
        "stage_a",
        "stage_b",
        "theta_sketch_estimate(a) AS n_a",
        "theta_sketch_estimate(b) AS n_b",
        "theta_sketch_estimate(theta_intersection(a, b)) AS n_both",
        "theta_sketch_estimate(theta_difference(a, b)) AS n_only_a",
    )


def find_loss_heavy_hitters(
    ledger: DataFrame,
    variables: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find all categories with at least `min_share` of the completed but unscored rows, and none below half of that."""
    # The frequent-items sketch error is at most 3.5 / max_items_tracked of the total, well within the threshold's
    # margin of min_share / 4 on either side. At most 4 / (3 * min_share) categories can pass the threshold.
    top_k = round(2 / min_share)
    max_items_tracked = round(100 / min_share)
    sketches = (
        filter_completed(ledger)
        .filter("in_scores = 0")
        .selectExpr(
            "count(*) AS total_lost",
            *(
                f"approx_top_k(string({name}), {top_k}, {max_items_tracked}) AS {name}"
                for name in variables
            ),
        )
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in variables)
    return (
        sketches.selectExpr(
            f"stack({len(variables)}, {stack_args}) AS (variable, frequent)",
            "total_lost",
        )
        .selectExpr("variable", "inline(frequent) AS (category, lost)", "total_lost")
        .filter(f"category IS NOT NULL AND lost >= {0.75 * min_share}D * total_lost")
    )
