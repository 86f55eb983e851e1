"""SparkSession factory with the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. Splitting skewed join keys requires AQE, which Spark enables by default.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "stageledger", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and checkpoint directory come from the cluster or `overrides`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
