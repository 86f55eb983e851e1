"""Tests that Bloom filtering has no false negatives and keeps unaffected rows out of merge shuffles."""

from dataclasses import replace

import pytest

from stageledger.operators import screening
from stageledger.plans.ledger.incremental import IncrementalLedger
from stageledger.sources.tables import LedgerSources
from tests import made_up_tables
from tests.support import assert_same_rows, count_shuffled_rows, written_tables


@pytest.mark.parametrize(("word_bits", "most_rows"), [(20, 110), (1, 1_000)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, word_bits, most_rows
):
    monkeypatch.setattr(screening, "WORD_BITS", word_bits)
    df = spark.range(2_000).selectExpr(
        "string(nullif(id % 1000, 0)) AS k", "'same' AS v"
    )
    is_match = "k IS NULL OR int(k) < 50"
    candidates, unmatched = screening.split_by_bloom_filter(
        df, df.filter(is_match), ["k"]
    )
    assert_same_rows(candidates.union(unmatched), df)
    assert unmatched.filter(is_match).isEmpty()
    assert candidates.count() <= most_rows


def test_merge_and_read_shuffle_only_affected_rows(spark, salted, tmp_path):
    participant = {"health_code": "h", "participant_version": 1}
    tables = {
        "studies": [{"project_id": "p", "study_id": "s"}],
        "participant_versions": [
            {**participant, "row_id": 1, "study_memberships": "|s=x|"}
        ],
        "exports": [
            {
                **participant,
                "row_id": n,
                "record_id": f"r{n % 200}",
                "instance_guid": f"i{n}",
            }
            for n in range(202)
        ],
    }
    sources = LedgerSources.read(
        spark, made_up_tables.write(tables, tmp_path / "tables")
    )
    ledger = IncrementalLedger(spark, str(tmp_path / "ledger"))
    with written_tables() as written:
        ledger.create(replace(sources, exports=sources.exports.filter("row_id < 200")))
    # Each upload is shuffled at most three times: by participant, by record and to join its report.
    assert (
        sum(count_shuffled_rows(table, "session_guid") for table in written) <= 3 * 200
    )

    ledger.merge(replace(sources, exports=sources.exports.filter("row_id >= 200")))
    merged = ledger.read()
    assert (merged.count(), count_shuffled_rows(merged, "session_guid")) == (200, 4)
