"""Update each record's stage flags incrementally as rows arrive in study views, datasets and score files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stageledger.functions.flags import has_skipped_stage
from stageledger.plans.ledger import listings
from stageledger.sources.changelog import ReduceFn
from stageledger.sources.tables import parse_score_lines
from stageledger.stages import STUDY_STAGES
from stageledger.streaming.job import UpsertJob


class StagePresence(UpsertJob):
    """Merges three listing streams into one row per record. Once set, a flag is never reset to 0."""

    def start(
        self,
        view_records: DataFrame,
        parquet_records: DataFrame,
        score_lines: DataFrame,
        study_lists: DataFrame,
    ) -> StreamingQuery:
        """Start the query on the three streams. The static `study_lists` selects the views, datasets and files."""
        listing_stream = (
            listings.normalize_view_listings(view_records)
            .union(listings.normalize_parquet_listings(parquet_records))
            .union(listings.normalize_score_listings(parse_score_lines(score_lines)))
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._tables.batch(batch_id) as write_table:
                write_table(
                    "presence",
                    listings.stage_presence(
                        listings.filter_valid_listings(batch_df, study_lists)
                    ),
                )

        return self._start(listing_stream, upsert_batch)

    def read(self) -> DataFrame:
        """Read the flags as of the latest committed batch. `skipped` marks records that have skipped a stage so far."""
        return self._tables.read("presence").withColumn(
            "skipped", has_skipped_stage(STUDY_STAGES)
        )

    def _folds(self) -> dict[str, ReduceFn]:
        return {"presence": _merge_flags}


def _merge_flags(presence: DataFrame) -> DataFrame:
    return presence.groupBy("record_id").agg(
        *(F.expr(f"max({stage}) AS {stage}") for stage in STUDY_STAGES)
    )
