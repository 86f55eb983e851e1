"""Load the studies' score files into a single typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.plans.ledger.catalog import study_asset_catalog
from stageledger.plans.ledger.listings import filter_with_record_id
from stageledger.sources.landed import SCORE_ID, read_score_files
from stageledger.sources.versions import VersionedFolder

# Maps each output column to its header name in the score files.
SCORE_FIELDS = {
    **SCORE_ID,
    "assessment_id": "assessmentid",
    "score": "score",
    "scored_on": "scored_on",
    "remark": "remark",
}

# Validate formats before casting, since Spark's casts also accept 'NaN', '5d' or a bare year.
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def load_score_table(
    score_dir: str, studies: DataFrame, assets: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the tracked studies' score records that have an id as the 'scores' part, and return them.

    Duplicates and text values are preserved. Missing or empty fields and unparseable scores or dates become null.
    """
    spark = studies.sparkSession
    records = read_score_files(
        spark, score_dir, study_asset_catalog(studies, assets), fields=SCORE_FIELDS
    )
    typed_columns = {
        "score": F.when(
            F.col("score").rlike(_DECIMAL_PATTERN), F.col("score").try_cast("double")
        ),
        "scored_on": F.when(
            F.col("scored_on").rlike(_DATE_PATTERN), F.col("scored_on").try_cast("date")
        ),
    }
    return VersionedFolder(spark, output_dir).publish(
        "scores", filter_with_record_id(records).withColumns(typed_columns)
    )
