"""Locate each tracked study's data assets in the file store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.operators.joins import adaptive_skew_join

# Maps each catalog column to the name and type of the project's child asset that populates it.
STUDY_ASSETS = {
    "view_id": ("Raw Data View", "EntityView"),
    "versions_table_id": ("Participant Versions", "TableEntity"),
    "parquet_folder_id": ("parquet", "Folder"),
    "score_folder_id": ("scores", "Folder"),
}

_LISTING_SORT_KEY = "struct(list_order, asset_id, asset_name)"


def with_tracked_flag(df: DataFrame, studies: DataFrame) -> DataFrame:
    """Add a `tracked` column indicating whether the row's `study_id` is in the registry."""
    registered = (
        studies.select("study_id").distinct().withColumn("tracked", F.lit(True))
    )
    return adaptive_skew_join(df, registered, ["study_id"], "left").withColumn(
        "tracked", F.isnotnull("tracked")
    )


def study_asset_catalog(studies: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the first listed asset of each kind per project and study, or null if there is none.

    The score file is the first child of the scores folder whose name contains the study ID.
    """
    names = [name for name, _ in STUDY_ASSETS.values()]
    aggs = [
        F.expr(
            f"min(if(asset_name = '{name}' AND asset_type = '{kind}', {_LISTING_SORT_KEY}, NULL)).asset_id AS {column}"
        )
        for column, (name, kind) in STUDY_ASSETS.items()
    ]
    by_project = (
        assets.filter(F.col("asset_name").isin(names))
        .groupBy(F.expr("parent_id AS project_id"))
        .agg(*aggs)
    )
    catalog = studies.select("project_id", "study_id").join(
        by_project, "project_id", "left"
    )
    is_score_file = "parent_id = score_folder_id AND contains(asset_name, study_id)"
    return find_first_listed_asset(catalog, assets, is_score_file).selectExpr(
        *catalog.columns, "first.asset_id AS score_file_id"
    )


def find_first_listed_asset(
    df: DataFrame, assets: DataFrame, condition: str
) -> DataFrame:
    """Return each distinct row of `df` with the `first` listed asset matching `condition`, as a struct, or null."""
    # Unlike a left join, an inner join lets Spark broadcast `df` or split the skewed partition of a very large folder.
    matches = df.join(assets, F.expr(condition)).selectExpr(
        *df.columns, f"{_LISTING_SORT_KEY} AS first"
    )
    candidates = matches.unionByName(df, allowMissingColumns=True)
    return candidates.groupBy(*df.columns).agg(F.min("first").alias("first"))
