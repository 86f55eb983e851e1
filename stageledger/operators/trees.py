"""Traverse a parent-pointer forest of any depth using pointer jumping."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stageledger.operators.joins import salted_lookup
from stageledger.workspace import scratch_table


def walk_forest(nodes_df: DataFrame) -> DataFrame:
    """Compute the ancestry and subtree totals of nodes with a unique `id`, a `parent`, a `name` and a `weight`.

    Returns `id`, `root`, `detached` (the root references a missing parent), `depth`, `path`, `descendants` and
    `total_weight`. A node whose ancestor chain contains a cycle is detached, and null in all other computed columns.

    Each iteration doubles the distance covered towards both ancestors and descendants, so the traversal takes about
    log2(depth) iterations and never holds more than one row per node.
    """
    state_df = nodes_df.selectExpr(
        "id",
        "parent AS next_up",
        "id AS root",
        "parent IS NOT NULL AS detached",
        "0 AS depth",
        "name AS path",
        "1L AS members",
        "coalesce(weight, 0) AS total_weight",
    )
    unresolved_count = None
    while True:
        observation = Observation()
        state_df = scratch_table(
            _pointer_jump(state_df).observe(observation, F.count("next_up").alias("n")),
            "forest",
        )
        # Depths are contiguous, so if an iteration resolves no nodes, the rest are all in or below a cycle.
        if observation.get["n"] in (0, unresolved_count):
            break
        unresolved_count = observation.get["n"]

    def null_if_unresolved(expr: str, alias: str) -> str:
        return f"if(next_up IS NULL, {expr}, NULL) AS {alias}"

    return state_df.selectExpr(
        "id",
        null_if_unresolved("root", "root"),
        "detached OR next_up IS NOT NULL AS detached",
        null_if_unresolved("depth", "depth"),
        null_if_unresolved("path", "path"),
        null_if_unresolved("members - 1", "descendants"),
        null_if_unresolved("total_weight", "total_weight"),
    )


def _pointer_jump(state_df: DataFrame) -> DataFrame:
    """Prepend the path of each node's `next_up` ancestor, and add the subtree totals of the nodes pointing to it."""
    ancestors_df = state_df.selectExpr(
        "id AS next_up", "struct(next_up, root, detached, depth, path) AS above"
    )
    descendant_totals_df = (
        state_df.filter("next_up IS NOT NULL")
        .groupBy(F.col("next_up").alias("id"))
        .agg(
            F.expr("sum(members) AS members_below"),
            F.expr("sum(total_weight) AS weight_below"),
        )
    )
    # Resolved nodes skip the lookup. Salting spreads the children of a large folder across tasks.
    joined_df = salted_lookup(
        state_df.filter("next_up IS NOT NULL"),
        ancestors_df,
        ["next_up"],
        spread_by="id",
        how="left",
    )
    all_nodes_df = joined_df.unionByName(
        state_df.filter("next_up IS NULL"), allowMissingColumns=True
    )
    return all_nodes_df.join(descendant_totals_df, "id", "left").selectExpr(
        "id",
        "above.next_up AS next_up",
        "coalesce(above.root, root) AS root",
        "coalesce(above.detached, detached) AS detached",
        "depth + coalesce(above.depth + 1, 0) AS depth",
        "concat_ws('/', above.path, path) AS path",
        "members + coalesce(members_below, 0) AS members",
        "total_weight + coalesce(weight_below, 0) AS total_weight",
    )
