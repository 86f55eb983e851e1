"""Track record-level changes between consecutive ledger versions."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageledger.functions.flags import percent
from stageledger.stages import DELIVERY_STAGES

# A state is a presence bit followed by the delivery flags, so 0 means the record is absent from that version.
_STATE_BITS = 1 + len(DELIVERY_STAGES)
_STATES_PER_WORD = 63 // _STATE_BITS


def format_version_array(versions: Sequence[int]) -> str:
    """Format version numbers as a SQL array expression."""
    return f"cast(array({', '.join(map(str, versions))}) AS array<bigint>)"


def diff_snapshots(history: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Return the records that were added, removed or changed stage between consecutive ordered `versions`.

    A state has one character per delivery stage, e.g. '1110', and is null when the record is absent.
    """
    transitions = ", ".join(
        f"({slot}, {old}, {new})" for slot, (old, new) in enumerate(pairwise(versions))
    )
    transitions_type = (
        "array<struct<slot: int, previous_version: bigint, snapshot_version: bigint>>"
    )
    change_kind = (
        "CASE WHEN old = 0 THEN 'added' WHEN new = 0 THEN 'removed'"
        " WHEN (old & ~new) != 0 THEN 'regressed' ELSE 'advanced' END"
    )
    return (
        _pack_states(history, versions)
        .selectExpr("*", f"inline(cast(array({transitions}) AS {transitions_type}))")
        .withColumns({"old": _unpack_state("slot"), "new": _unpack_state("(slot + 1)")})
        .filter("old != new")
        .selectExpr(
            "snapshot_version",
            "record_id",
            "previous_version",
            "substr(bin(nullif(old, 0)), 2) AS old_state",
            "substr(bin(nullif(new, 0)), 2) AS new_state",
            f"{change_kind} AS change_kind",
        )
    )


def _pack_states(history: DataFrame, versions: Sequence[int]) -> DataFrame:
    """Bit-pack each record's states across all versions into 64-bit `words`, so one aggregation collects them."""
    state = reduce(lambda acc, stage: f"({acc} * 2 + {stage})", DELIVERY_STAGES, "1L")
    shifted_state = (
        f"shiftleft({state}, int(slot % {_STATES_PER_WORD}) * {_STATE_BITS})"
    )
    words = (
        f"bit_or(if(slot DIV {_STATES_PER_WORD} = {word_index}, {shifted_state}, 0))"
        for word_index in range(len(versions) // _STATES_PER_WORD + 1)
    )
    return (
        history.filter(
            F.isnotnull("record_id") & F.col("snapshot_version").isin(*versions)
        )
        .withColumn(
            "slot",
            F.expr(
                f"array_position({format_version_array(versions)}, snapshot_version) - 1"
            ),
        )
        .groupBy("record_id")
        .agg(F.expr(f"array({', '.join(words)}) AS words"))
    )


def _unpack_state(slot: str) -> Column:
    word = f"words[int({slot} DIV {_STATES_PER_WORD})]"
    shift = f"{slot} % {_STATES_PER_WORD} * {_STATE_BITS}"
    return F.expr(f"shiftright({word}, {shift}) & {2**_STATE_BITS - 1}")


def compute_record_recovery(history: DataFrame, versions: Sequence[int]) -> DataFrame:
    """For records that were unscored in their first version, count how many had been scored by each later version."""
    outcomes = (
        history.filter("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(
            F.expr("min(snapshot_version) AS first_version"),
            F.expr("min(if(in_scores = 1, snapshot_version, NULL)) AS first_scored"),
        )
        .filter("first_scored IS DISTINCT FROM first_version")
        .groupBy("first_version", "first_scored")
        .agg(F.count("*").alias("records"))
    )
    return (
        outcomes.withColumn(
            "snapshot_version", F.expr(f"explode({format_version_array(versions)})")
        )
        .filter("snapshot_version >= first_version")
        .groupBy("first_version", "snapshot_version")
        .agg(
            F.expr("sum(records) AS cohort_size"),
            F.expr(
                "sum(if(first_scored <= snapshot_version, records, 0)) AS recovered"
            ),
        )
        .withColumn("pct", percent("recovered", "cohort_size"))
    )
