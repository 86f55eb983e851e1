"""Stream the parent export into a typed upload log and a table of the latest upload per record."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stageledger.functions.client_info import with_client_fields
from stageledger.functions.times import parse_epoch_millis, parse_iso_timestamp
from stageledger.plans.ledger.uploads import (
    merge_tallies,
    build_upload_tallies,
    with_uploader,
)
from stageledger.sources.changelog import ReduceFn
from stageledger.sources.schemas import TABLE_SCHEMAS, to_ddl
from stageledger.streaming.job import AppendJob, UpsertJob
from stageledger.workspace import cached

UPLOAD_LOG = {
    "row_id": "bigint",
    "record_id": "string",
    "study_id": "string",
    "external_id": "string",
    "os_name": "string",
    "app_version": "string",
    "uploaded_on": "timestamp",
    "created_on": "timestamp",
}


class UploadIngest(AppendJob):
    """Appends valid export rows to a typed log partitioned by study, and invalid rows to a quarantine table.

    Each batch is committed to both tables atomically, so every row ends up in exactly one of them.
    """

    def start(self, exports: DataFrame, uploader_lookup: DataFrame) -> StreamingQuery:
        """Start the query on a stream of `exports` rows, with participant versions from `build_uploader_lookup`."""
        return self._start(exports, partial(self._store, uploader_lookup))

    def read(self) -> DataFrame:
        """Read the log of accepted uploads."""
        return self._tables.read("log")

    def quarantined(self) -> DataFrame:
        """Read the rejected rows with their original values and a rejection `reason`."""
        return self._tables.read("quarantine")

    def _store(
        self, uploader_lookup: DataFrame, exports: DataFrame, batch_id: int
    ) -> None:
        with cached(with_uploader(exports, uploader_lookup)) as validated:
            timestamps = {
                "uploaded_on": parse_iso_timestamp("uploaded_on"),
                "created_on": parse_epoch_millis("created_on"),
            }
            accepted = (
                with_client_fields(validated.filter("rejection IS NULL"))
                .withColumns(timestamps)
                .selectExpr(*UPLOAD_LOG)
            )
            rejected = validated.filter("rejection IS NOT NULL").selectExpr(
                *TABLE_SCHEMAS["exports"], "rejection AS reason"
            )
            self._tables.append(batch_id, {"log": accepted, "quarantine": rejected})

    def _layouts(self) -> dict[str, tuple[str, list[str]]]:
        quarantine_schema = to_ddl({**TABLE_SCHEMAS["exports"], "reason": "string"})
        return {
            "log": (to_ddl(UPLOAD_LOG), ["study_id"]),
            "quarantine": (quarantine_schema, []),
        }


class LatestUploads(UpsertJob):
    """Maintains the latest upload and the upload count for each record, regardless of arrival order."""

    def start(self, exports: DataFrame) -> StreamingQuery:
        """Start the query on a stream of `exports` rows."""
        return self._start(build_upload_tallies(exports), self._upsert)

    def read(self) -> DataFrame:
        """Return one row per record, equivalent to `latest_uploads` over all rows processed so far."""
        return self._tables.read("uploads").drop("upload_rank")

    def _upsert(self, tallies: DataFrame, batch_id: int) -> None:
        with self._tables.batch(batch_id) as write_table:
            write_table("uploads", merge_tallies(tallies))

    def _folds(self) -> dict[str, ReduceFn]:
        return {"uploads": merge_tallies}
