"""Time series helpers for finding the latest timestamp and filling gaps in daily, weekly or monthly aggregates."""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# SQL templates per grain: one counts the periods between two dates, the other adds periods to a date.
_GRAINS = {
    "day": ("datediff({end}, {start})", "date_add({start}, {steps})"),
    "week": ("int(datediff({end}, {start}) DIV 7)", "date_add({start}, 7 * {steps})"),
    "month": (
        "int(months_between({end}, {start}))",
        "last_day(add_months({start}, {steps}))",
    ),
}

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> datetime | None:
    """Return the column's latest timestamp in UTC. Collecting it directly would use the driver's local time zone."""
    micros = df.selectExpr(f"unix_micros(max({timestamp_col}))").collect()[0][0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def fill_missing_periods(
    df: DataFrame,
    period_col: str,
    grain: str,
    by: Sequence[str] = (),
    zeros: Collection[str] = (),
    until: str | None = None,
    mark_last: str | None = None,
) -> DataFrame:
    """Add a row for each missing period in a series, with 0 in the `zeros` columns and null in the others.

    `df` has one row per `by` and `period_col`, so the date range bounds the rows per task. Each series runs from its
    first period to its last, or to the date in the `until` column, which is dropped. Rows with a null period are also
    dropped. Months are labelled by their last day. `mark_last` names a new boolean column flagging the last period.
    """
    diff_template, add_template = _GRAINS[grain]
    periods_to_next = diff_template.format(start=period_col, end="_next")
    periods_to_end = diff_template.format(start=period_col, end=until or period_col)
    # Null periods get their own window partition and explode to no rows. A filter would be pushed down to the scan,
    # where it would compute the period a second time for every row.
    series_window = Window.partitionBy(*by, F.isnull(period_col)).orderBy(period_col)
    exploded_df = df.withColumn(
        "_next", F.lead(period_col).over(series_window)
    ).withColumn(
        "_step",
        F.expr(
            f"explode(sequence(0, coalesce({periods_to_next} - 1, {periods_to_end})))"
        ),
    )

    def build_fill_sql(column: str) -> str:
        if column == period_col:
            return add_template.format(start=period_col, steps="_step")
        return (
            column
            if column in by
            else f"if(_step = 0, {column}, {'0' if column in zeros else 'NULL'})"
        )

    select_exprs = [
        f"{build_fill_sql(column)} AS {column}"
        for column in df.columns
        if column != until
    ]
    if mark_last:
        select_exprs.append(
            f"_next IS NULL AND _step = {periods_to_end} AS {mark_last}"
        )
    return exploded_df.selectExpr(*select_exprs)
