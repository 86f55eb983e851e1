"""Mixture model of storage delays, with prompt, deferred and very late regimes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.functions.times import SECONDS_PER_DAY
from stageledger.operators.mixture import fit_log_normal_mixture
from stageledger.plans.dashboard.delays import with_delays

# Initial boundaries in seconds for three regimes: within an hour, within a day, and later.
DEFAULT_REGIME_BOUNDARIES = (3_600, SECONDS_PER_DAY)


def fit_delay_regimes(
    ledger: DataFrame, metric: str = "store", n_regimes: int = 3
) -> DataFrame:
    """Fit a log-normal mixture to positive delays and return each `regime` with its `share` and `typical_s`.

    The result is empty if there are fewer than ten distinct values per regime.
    """
    mixture = fit_log_normal_mixture(
        with_delays(ledger),
        f"{metric}_s",
        n_regimes,
        10 * n_regimes,
        DEFAULT_REGIME_BOUNDARIES,
    )
    return mixture.withColumnRenamed("component", "regime").withColumn(
        "typical_s", F.exp("log_mean")
    )
