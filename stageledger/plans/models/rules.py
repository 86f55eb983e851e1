"""Short, interpretable decision rules that describe the conditions under which scores are missing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stageledger.defaults import CONDITIONS, RARE_CATEGORY_ROWS
from stageledger.operators.categories import category_totals
from stageledger.plans.diagnostics.profiles import build_missingness_profiles
from stageledger.workspace import create_small_df


@dataclass(frozen=True)
class _SplitCondition:
    variable: str
    category: str
    is_equal: bool

    def __str__(self) -> str:
        return f"{self.variable}{'=' if self.is_equal else '!='}{self.category}"


@dataclass(frozen=True)
class _Leaf:
    tests: tuple[_SplitCondition, ...]
    n_rows: int
    n_missing: int

    def holds(self) -> Column:
        predicate = F.lit(True)
        for condition in self.tests:
            predicate &= (
                F.col(condition.variable).eqNullSafe(condition.category)
                == condition.is_equal
            )
        return predicate

    def split(self, best_split: Row) -> list["_Leaf"]:
        equal, not_equal = (
            _SplitCondition(best_split.variable, best_split.category, is_equal)
            for is_equal in (True, False)
        )
        return [
            _Leaf((*self.tests, equal), best_split.n_rows, best_split.n_missing),
            _Leaf(
                (*self.tests, not_equal),
                self.n_rows - best_split.n_rows,
                self.n_missing - best_split.n_missing,
            ),
        ]


def fit_missingness_rules(
    ledger: DataFrame, max_depth: int = 4, variables: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Fit a decision tree for missing scores and return its leaves as rules, by descending missing rate.

    Splits are one-vs-rest on a single category, and nulls follow the '!=' branch. The tree grows one level per pass,
    choosing the split that most reduces each leaf's Gini impurity. MLlib's trees split on sets of categories and
    limit cardinality, so they cannot produce rules of this form.
    """
    profiles = build_missingness_profiles(ledger, variables)
    frontier = (
        [_Leaf((), profiles.n_rows, profiles.n_missing)] if profiles.n_rows else []
    )
    leaves: list[_Leaf] = []
    while frontier and len(frontier[0].tests) < max_depth:
        splits = _find_best_splits(profiles.table, frontier, variables)
        leaves += [leaf for index, leaf in enumerate(frontier) if index not in splits]
        frontier = [
            child
            for index, best_split in sorted(splits.items())
            for child in frontier[index].split(best_split)
        ]

    ranked = sorted(leaves + frontier, key=lambda leaf: -leaf.n_missing / leaf.n_rows)
    rules = [
        (rank, list(map(str, leaf.tests)), leaf.n_rows, leaf.n_missing)
        for rank, leaf in enumerate(ranked, 1)
    ]
    schema = "rule_id int, conditions array<string>, n_rows bigint, n_missing bigint"
    return create_small_df(ledger.sparkSession, rules, schema)


def _find_best_splits(
    profiles: DataFrame, leaves: Sequence[_Leaf], variables: Sequence[str]
) -> dict[int, Row]:
    """Return the best splits keyed by index in `leaves`, omitting leaves where no valid split has positive gain."""
    leaf_cases = (
        F.when(
            leaf.holds(),
            F.expr(
                f"({index} AS leaf, {leaf.n_rows}L AS size, {leaf.n_missing}L AS missing)"
            ),
        )
        for index, leaf in enumerate(leaves)
    )
    assigned_profiles = (
        profiles.withColumn("place", F.coalesce(*leaf_cases))
        .filter("place IS NOT NULL")
        .select("*", "place.*")
    )
    gain = "double(n_rows) * (size - n_rows) * pow(n_missing / n_rows - (missing - n_missing) / (size - n_rows), 2)"
    meets_min_leaf_size = f"least(n_rows, size - n_rows) > {RARE_CATEGORY_ROWS}"
    best_splits = (
        category_totals(assigned_profiles, variables, by=["leaf", "size", "missing"])
        .withColumn("gain", F.expr(f"if({meets_min_leaf_size}, {gain}, 0)"))
        .filter("gain > 0")
        .groupBy("leaf")
        .agg(
            F.expr(
                "min(struct(-gain AS rank, variable, category, n_rows, n_missing)) AS best"
            )
        )
    )
    return dict(best_splits.collect())
