"""Reproducible stratified sampling of records for manual audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageledger.functions.flags import flag_pattern
from stageledger.operators.joins import adaptive_skew_join

_STRATUM_KEY = ("study_id", "pattern")


def audit_sample(ledger: DataFrame, per_stratum: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to `per_stratum` distinct records per study and flag pattern, each with its sampling `weight`.

    Records are ranked by a seeded hash, so each is equally likely to be selected regardless of its row count, and
    the sample does not depend on row order or on the cluster.
    """
    records = ledger.filter("record_id IS NOT NULL").select(
        "study_id", flag_pattern().alias("pattern"), "record_id"
    )
    records = records.distinct()
    # Spark also applies the rank limit before the shuffle, so no task processes an entire stratum.
    hash_window = Window.partitionBy(*_STRATUM_KEY).orderBy(
        F.xxhash64(F.lit(seed), *_STRATUM_KEY, "record_id"), "record_id"
    )
    selected = (
        records.withColumn("place", F.row_number().over(hash_window))
        .filter(f"place <= {per_stratum}")
        .drop("place")
    )
    stratum_sizes = records.groupBy(*_STRATUM_KEY).agg(
        F.count("*").alias("stratum_size")
    )
    sample = adaptive_skew_join(
        selected, stratum_sizes, _STRATUM_KEY, null_safe=_STRATUM_KEY
    )
    return sample.withColumn(
        "weight", F.expr(f"stratum_size / least(stratum_size, {per_stratum})")
    )
