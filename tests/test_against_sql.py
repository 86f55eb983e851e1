"""Compare each query against its reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stageledger.registry import QUERIES
from tests.support import (
    SQL_DEFINITIONS,
    NO_COALESCE_CONF,
    assert_same_rows,
    run_reference_sql,
    settings,
    collect_tuples,
)

# The edge-case tables are shuffle-joined, salted and spread across tasks as large tables would be.
CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=list(CONF_BY_DATASET))
def runs(request, spark):
    """Return the data directory and a future per selected query. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(
        spark, CONF_BY_DATASET[request.param]
    ), pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr("stageledger.operators.joins.ROWS_PER_SHARD", 5)
        futures = {
            name: pool.submit(run_query, name)
            for name in QUERIES
            if name in selected_queries
        }
    return data_dir, futures


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_DEFINITIONS])
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    assert_same_rows(futures[name].result(), run_reference_sql(name, data_dir))


def test_edge_case_tables_produce_rows_for_every_reference_query(awkward_dir):
    assert [
        name
        for name in QUERIES
        if name in SQL_DEFINITIONS
        and run_reference_sql(name, awkward_dir).num_rows == 0
    ] == []


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_DEFINITIONS]
)
def test_approximate_and_model_queries_handle_empty_tables(spark, empty_dir, name):
    rows = collect_tuples(QUERIES[name](spark, empty_dir))
    if name == "approx_stage_overlap":
        assert [row[2:] for row in rows] == [(0, 0, 0, 0)] * 6
    else:
        assert rows == []
