"""Registry of all queries that run on a directory of tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stageledger.plans.dashboard import queries as dashboard
from stageledger.plans.diagnostics import queries as diagnostics
from stageledger.plans.estimates import queries as estimates
from stageledger.plans.history import queries as history
from stageledger.plans.ledger import queries as ledger
from stageledger.plans.models import queries as models
from stageledger.plans.quality import queries as quality

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ledger, dashboard, diagnostics, history, quality, estimates, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
