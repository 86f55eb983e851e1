"""Assessment duration and the upload, export and storage delays of its result.

Delays are total elapsed seconds. The `wrapped` variants are taken modulo one day, to match legacy dashboards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.times import SECONDS_PER_DAY, elapsed_seconds, week_end
from stageledger.operators.distributions import exact_medians, kernel_density
from stageledger.operators.periods import fill_missing_periods

# Maps each delay metric to its (start, end) timestamp columns.
DELAYS = {
    "completion": ("started_on", "finished_on"),
    "upload": ("finished_on", "uploaded_on"),
    "export": ("finished_on", "exported_on"),
    "store": ("finished_on", "created_on"),
}


def with_delays(ledger: DataFrame) -> DataFrame:
    """Add a `<metric>_s` column for each of the four delays, e.g. `completion_s`."""
    return ledger.withColumns(
        {
            f"{metric}_s": elapsed_seconds(*time_cols)
            for metric, time_cols in DELAYS.items()
        }
    )


def record_delays(ledger: DataFrame) -> DataFrame:
    """Return the four delays for each row, in both elapsed and wrapped form."""
    return with_delays(ledger).selectExpr(
        "line_id",
        *(f"{metric}_s" for metric in DELAYS),
        *(
            f"pmod({metric}_s, {SECONDS_PER_DAY}) AS {metric}_wrapped"
            for metric in DELAYS
        ),
    )


def delay_values(ledger: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot each ledger row into four rows of `id_cols`, `metric` and nullable `seconds`."""
    stack_args = ", ".join(f"'{metric}', {metric}_s" for metric in DELAYS)
    return with_delays(ledger).selectExpr(
        *id_cols, f"stack({len(DELAYS)}, {stack_args}) AS (metric, seconds)"
    )


def delay_counts(ledger: DataFrame, weekly: bool = False) -> DataFrame:
    """Count rows (`times`) per `metric` and `seconds`. If `weekly`, also group by the start time's `week_end`.

    Medians and densities need only this frequency table, so a job can materialize it once and reuse it.
    """
    group_cols = ["week_end"] if weekly else []
    unpivoted = delay_values(
        ledger.withColumn("week_end", week_end("started_on")), group_cols
    )
    return unpivoted.groupBy(*group_cols, "metric", "seconds").agg(
        F.count("*").alias("times")
    )


def delay_medians(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the value count and exact elapsed and wrapped medians per group and `metric` from `delay_counts`."""
    stack_expr = f"stack(2, false, seconds, true, pmod(seconds, {SECONDS_PER_DAY})) AS (wrapped, value)"
    values = counts.selectExpr(*group_cols, "metric", stack_expr, "times")
    if not group_cols:
        # Null placeholders do not affect the results, but guarantee a row per metric when the ledger is empty.
        metrics = counts.sparkSession.tvf.explode(F.lit(list(DELAYS)))
        values = values.union(metrics.selectExpr("col", "false", "NULL", "0"))
    return (
        exact_medians(values, [*group_cols, "metric", "wrapped"], "value", "times")
        .groupBy(*group_cols, "metric")
        .agg(
            F.expr("max(n) AS n"),
            F.expr("max(if(wrapped, NULL, median)) AS median_s"),
            F.expr("max(if(wrapped, median, NULL)) AS median_wrapped"),
        )
    )


def weekly_delay_medians(weekly_counts: DataFrame) -> DataFrame:
    """Compute medians from weekly `delay_counts`, including empty weeks between the first and last."""
    return fill_missing_periods(
        delay_medians(weekly_counts, ["week_end"]),
        "week_end",
        "week",
        by=["metric"],
        zeros=["n"],
    )


def delay_density(counts: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of each delay from `delay_counts`, evaluated at `num_points` points."""
    return kernel_density(counts, ["metric"], "seconds", num_points, "times")
