"""Data quality checks on the file store's hierarchy of projects, folders and files."""

from pyspark.sql import DataFrame

from stageledger.operators.trees import walk_forest
from stageledger.plans.ledger.catalog import (
    STUDY_ASSETS,
    find_first_listed_asset,
    study_asset_catalog,
)
from stageledger.workspace import scratch_table


def build_asset_tree_paths(assets: DataFrame) -> DataFrame:
    """Return each asset with its root, depth and path, and the count and total size of its descendants.

    `detached` flags branches whose parent was deleted or that lead into a cycle; the latter get null values.
    """
    nodes = assets.selectExpr(
        "asset_id AS id",
        "parent_id AS parent",
        "asset_name AS name",
        "size_bytes AS weight",
    )
    return walk_forest(nodes).withColumnsRenamed(
        {
            "id": "asset_id",
            "root": "root_id",
            "path": "asset_path",
            "total_weight": "total_bytes",
        }
    )


def study_setup_gaps(studies: DataFrame, assets: DataFrame) -> DataFrame:
    """Find the assets missing from each tracked study, with a `near_miss` candidate if there is one.

    A missing asset makes a whole stage look like data loss. A near miss is in the expected folder and matches the
    expected name, ignoring case and surrounding spaces. `problem` is 'wrong_type' for an exact name match,
    'wrong_name' for any other near miss, and 'absent' if there is none.
    """
    required_assets = [
        f"'{column}', {column}, project_id, '{name}'"
        for column, (name, _) in STUDY_ASSETS.items()
    ]
    required_assets.append("'score_file_id', score_file_id, score_folder_id, study_id")
    missing_assets = (
        study_asset_catalog(studies, assets)
        .selectExpr(
            "*",
            f"stack({len(required_assets)}, {', '.join(required_assets)}) AS (lacks, found, folder_id, wanted_name)",
        )
        .filter("found IS NULL")
    )
    near_miss_condition = (
        "parent_id = folder_id AND if(lacks = 'score_file_id', contains(lower(asset_name), lower(wanted_name)),"
        " lower(trim(asset_name)) = lower(wanted_name))"
    )
    problem_expr = "if(first IS NULL, 'absent', if(first.asset_name = wanted_name, 'wrong_type', 'wrong_name')) AS problem"
    return find_first_listed_asset(
        scratch_table(missing_assets, "gaps"), assets, near_miss_condition
    ).selectExpr(
        "project_id",
        "study_id",
        "lacks",
        problem_expr,
        "first.asset_id AS near_miss",
        "first.asset_name AS near_name",
    )
