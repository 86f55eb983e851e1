"""Filtering on columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Return the same rows as `df.where(condition)` while preventing predicate pushdown on parsed columns.

    Spark pushes a filter below the projection that computes its columns, which re-parses each row for every column
    reference in the condition. Exploding a single-element or null array filters rows without being pushed down.
    """
    return df.withColumn(
        "_kept", F.expr(f"explode(if({condition}, array(true), NULL))")
    ).drop("_kept")
