"""Fixtures that exercise large-scale code paths with small tables."""

import pytest

from tests.llm.support import CLUSTER_LIKE_CONF
from tests.support import settings


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Disable automatic broadcast joins and lower the hot-key threshold to a few rows."""
    monkeypatch.setattr("stageledger.operators.joins.ROWS_PER_SHARD", 5)
    with settings(spark, CLUSTER_LIKE_CONF):
        yield
