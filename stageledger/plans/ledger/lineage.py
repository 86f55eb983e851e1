"""Track lineage: the tables, views, folders and files that each ledger version was built from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.defaults import CODE_REF
from stageledger.operators.joins import adaptive_skew_join
from stageledger.plans.ledger.listings import LIST_KEY, union_listings
from stageledger.sources.tables import StudySources
from stageledger.sources.versions import Version, VersionedFolder

_PART = "lineage"
_INPUT_KINDS = {
    "in_study_project": "view",
    "in_parquet": "parquet_folder",
    "in_scores": "score_file",
}


def summarize_build_inputs(
    sources: StudySources, listings: DataFrame, exports: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row per build input with its raw `row_count`, including empty inputs."""
    counts = union_listings(sources).groupBy(*LIST_KEY).count()
    kind_sql = (
        "CASE stage "
        + " ".join(
            f"WHEN '{stage}' THEN '{name}'" for stage, name in _INPUT_KINDS.items()
        )
        + " END"
    )
    inputs = adaptive_skew_join(
        listings.select(*LIST_KEY).distinct(),
        counts,
        LIST_KEY,
        "left",
        ["dataset_name"],
    ).selectExpr(
        f"{kind_sql} AS input_kind",
        "asset_id AS input_id",
        "dataset_name",
        "coalesce(`count`, 0) AS row_count",
    )
    for name, table in (("exports", exports), ("participant_versions", versions)):
        inputs = inputs.union(
            table.selectExpr("'table'", f"'{name}'", "NULL", "count(*)")
        )
    return inputs


def write_lineage(draft: Version, inputs: DataFrame, code_ref: str) -> None:
    """Write the input lineage to a draft version."""
    draft.write(
        _PART,
        inputs.withColumns(
            {"ledger_version": F.expr(f"{draft.number}L"), "code_ref": F.lit(code_ref)}
        ),
    )


def record_lineage(
    table: VersionedFolder,
    inputs: DataFrame,
    ledger_version: int,
    code_ref: str = CODE_REF,
) -> None:
    """Append a version's inputs to a standalone lineage table, unless that version is already recorded."""
    if table.find(ledger_version) is None:
        draft = table.draft(ledger_version)
        write_lineage(draft, inputs, code_ref)
        table.commit(draft)


def read_lineage(table: VersionedFolder) -> DataFrame:
    """Read each committed version's inputs, `ledger_version` and `code_ref` from a ledger store or lineage table."""
    return table.read(_PART, table.newest_first())
