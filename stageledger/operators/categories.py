"""Single-pass binary outcome counts and independence tests for multiple categorical variables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The regularized upper incomplete gamma function from Apache Commons Math, which ships with Spark.
_GAMMA_Q = "'org.apache.commons.math3.special.Gamma', 'regularizedGammaQ'"


def unpivot_categories(
    df: DataFrame, variables: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `variables` into `variable` and `category` columns, keeping `id_cols` and dropping null categories."""
    stack_args = ", ".join(
        f"'{variable}', string({variable})" for variable in variables
    )
    unpivoted = df.selectExpr(
        *id_cols, f"stack({len(variables)}, {stack_args}) AS (variable, category)"
    )
    return unpivoted.filter("category IS NOT NULL")


def category_totals(
    profiles: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum `n_rows` and `n_missing` per group, `variable` and `category`."""
    return (
        unpivot_categories(profiles, variables, [*by, "n_rows", "n_missing"])
        .groupBy(*by, "variable", "category")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_missing) AS n_missing"))
    )


def chi_square_tests(
    counts: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Run Pearson's chi-square test per group, returning `n`, `dof`, `statistic` and `p_value`.

    `counts` has `n_missing` and `n_present` for each category. Groups with two categories use Yates' continuity
    correction, with the corrected difference clamped at zero. Groups missing either outcome cannot be tested and are
    omitted. `extra_aggs` are added to the result. The statistic is computed from simple aggregates, so a group may
    have any number of categories.
    """
    category_size = "(n_missing + n_present)"
    group_stats = counts.groupBy(*by).agg(
        F.expr(f"sum({category_size}) AS n"),
        F.expr("count(*) - 1 AS dof"),
        F.expr("double(sum(n_missing)) * sum(n_present) AS _margins"),
        F.expr(f"sum(double(n_missing) * n_present / {category_size}) AS _within"),
        F.expr(
            f"max(n_missing / {category_size}) - min(n_missing / {category_size}) AS _spread"
        ),
        F.expr(f"double(min({category_size})) * max({category_size}) AS _sizes"),
        *extra_aggs,
    )
    # With two categories, _spread * _sizes equals the integer |ad - bc| of the 2x2 contingency table.
    statistic = (
        "CASE WHEN _spread = 0 THEN 0D"
        " WHEN dof = 1 THEN n * pow(greatest(rint(_spread * _sizes) - n / 2, 0), 2) / (_sizes * _margins)"
        " ELSE greatest(n * (1 - n * _within / _margins), 0) END"
    )
    return (
        group_stats.filter("_margins > 0")
        .withColumn("statistic", F.expr(statistic))
        .withColumn(
            "p_value",
            F.expr(
                f"if(statistic = 0, 1D, double(reflect({_GAMMA_Q}, dof / 2, statistic / 2)))"
            ),
        )
        .drop("_margins", "_within", "_spread", "_sizes")
    )
