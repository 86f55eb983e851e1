"""Tests for the shuffle cost of retaining all source columns and client keys in the ledger."""

from stageledger.plans.ledger.reconcile import build_ledger
from stageledger.sources.tables import LedgerSources
from tests.support import settings, count_shuffled_rows, written_tables


def test_all_fields_adds_no_extra_shuffle_of_uploads(spark, awkward_dir):
    def count_shuffled_uploads(all_fields):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), written_tables() as written_dfs:
            build_ledger(LedgerSources.read(spark, awkward_dir), all_fields=all_fields)
            return sum(
                count_shuffled_rows(df, "session_guid")
                for df in written_dfs
                if "session_guid" in df.columns
            )

    assert (
        count_shuffled_uploads(all_fields=True)
        == count_shuffled_uploads(all_fields=False)
        > 0
    )
