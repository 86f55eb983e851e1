"""Entry points that run the models on a data directory. Jobs write to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from stageledger.plans.models import odds, regimes, risk, rules, weights
from stageledger.sources.snapshots import read_latest_ledger
from stageledger.workspace import create_scratch_dir


def missing_score_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each record in Parquet stays unscored, given its collection conditions."""
    return risk.train_and_score_risk(
        read_latest_ledger(spark, data_dir), create_scratch_dir(spark, "risk-model")
    )


def adjusted_missingness_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each condition's effect on score missingness, controlling for the others."""
    return odds.estimate_adjusted_odds_ratios(read_latest_ledger(spark, data_dir))


def missingness_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit short decision rules that describe the conditions under which scores are missing."""
    return rules.fit_missingness_rules(read_latest_ledger(spark, data_dir))


def nonresponse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight scored records to represent all completed assessments by study, assessment and OS."""
    return weights.compute_nonresponse_weights(read_latest_ledger(spark, data_dir))


def delay_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the prompt, deferred and very late storage delay regimes, with the typical delay and share of each."""
    return regimes.fit_delay_regimes(read_latest_ledger(spark, data_dir))
