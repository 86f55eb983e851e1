"""Schema definitions and validation for the input tables and the ledger."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from stageledger.errors import SchemaError
from stageledger.stages import STAGES

Columns = Mapping[str, str]


def _declare_columns(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


# Every ledger starts with these columns. The rest follow in alphabetical order.
LEADING_COLUMNS = (
    "record_id",
    *STAGES,
    "assessment_id",
    "started_on",
    "external_id",
    "health_code",
    "study_id",
    "study_memberships",
    "instance_guid",
)


def order_ledger_columns(names: Iterable[str]) -> list[str]:
    """Return the column names in ledger storage order."""
    present = set(names)
    return [name for name in LEADING_COLUMNS if name in present] + sorted(
        present.difference(LEADING_COLUMNS)
    )


# Snapshot columns required by the dashboard, in addition to the stage flags.
SNAPSHOT_TIMESTAMP_COLUMNS = tuple(
    "started_on finished_on uploaded_on exported_on created_on modified_on event_timestamp".split()
)
SNAPSHOT_STRING_COLUMNS = tuple(
    """record_id assessment_id external_id health_code study_id study_memberships instance_guid app_version
    assessment_revision client_time_zone declined device_name languages os_name os_version schedule_guid
    session_guid session_instance_guid session_instance_start_day session_start_event_id""".split()
)
SNAPSHOT_COLUMNS = tuple(
    order_ledger_columns(STAGES + SNAPSHOT_TIMESTAMP_COLUMNS + SNAPSHOT_STRING_COLUMNS)
)

_SNAPSHOT_TYPES = {
    **dict.fromkeys(STAGES, "int"),
    **dict.fromkeys(SNAPSHOT_TIMESTAMP_COLUMNS, "timestamp"),
    **dict.fromkeys(SNAPSHOT_STRING_COLUMNS, "string"),
}
TYPED_SNAPSHOT_SCHEMA: Columns = {
    **_declare_columns("bigint", "line_id snapshot_version"),
    **{name: _SNAPSHOT_TYPES[name] for name in SNAPSHOT_COLUMNS},
}

_LEDGER_TYPES = {
    **_SNAPSHOT_TYPES,
    **_declare_columns("string", "app_name assessment_guid sdk_version user_id"),
    **_declare_columns(
        "bigint", "assessment_revision participant_version session_instance_start_day"
    ),
    "declined": "boolean",
    "export_event_timestamp": "timestamp",
}
LEDGER_SCHEMA: Columns = {
    name: _LEDGER_TYPES[name] for name in order_ledger_columns(_LEDGER_TYPES)
}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "studies": _declare_columns("string", "project_id study_id study_name"),
    "assets": {
        **_declare_columns("string", "asset_id parent_id asset_name asset_type"),
        "list_order": "int",
        "size_bytes": "bigint",
    },
    "participants": {
        **_declare_columns("string", "user_id external_id created_on"),
        "study_ids": "array<string>",
    },
    "participant_details": _declare_columns("string", "user_id sharing_scope"),
    "deny_list": {"user_id": "string"},
    "participant_versions": {
        **_declare_columns("bigint", "row_id participant_version"),
        **_declare_columns(
            "string", "health_code study_memberships client_time_zone languages"
        ),
    },
    "adherence": {
        **_declare_columns(
            "string", "user_id study_id instance_guid assessment_guid client_time_zone"
        ),
        **_declare_columns("string", "started_on finished_on event_timestamp"),
        "declined": "boolean",
    },
    "exports": {
        **_declare_columns(
            "bigint",
            "row_id participant_version assessment_revision session_instance_start_day",
        ),
        **_declare_columns(
            "bigint", "exported_on created_on modified_on event_timestamp"
        ),
        **_declare_columns(
            "string",
            "record_id instance_guid health_code uploaded_on client_info assessment_id assessment_guid",
        ),
        **_declare_columns(
            "string",
            "schedule_guid session_guid session_instance_guid session_start_event_id",
        ),
    },
    "study_view_records": _declare_columns("string", "view_id record_id"),
    "parquet_records": _declare_columns("string", "folder_id dataset_name recordid"),
    "score_lines": _declare_columns("string", "file_id csv_header csv_line"),
    "ledger_snapshots": {
        **_declare_columns("bigint", "line_id snapshot_version"),
        **dict.fromkeys((*SNAPSHOT_COLUMNS, "event_timestamp_x"), "string"),
    },
}

# Types that can be safely upcast to the declared type.
_NARROWER_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
}


def to_ddl(columns: Columns) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def require_columns(
    source: str, actual: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `SchemaError` if `actual` is missing any required columns, listing all of them."""
    missing = sorted(set(required).difference(actual))
    if missing:
        raise SchemaError(
            f"{source} lacks the required column(s): {', '.join(missing)}"
        )


def check_schema(table: str, actual_schema: Columns) -> None:
    """Raise `SchemaError` unless `actual_schema` has every column of `table` with its declared or a narrower type."""
    require_columns(table, actual_schema, TABLE_SCHEMAS[table])
    type_mismatches = [
        f"{name} is {actual_schema[name]}, not {expected_type}"
        for name, expected_type in TABLE_SCHEMAS[table].items()
        if actual_schema[name]
        not in (expected_type, *_NARROWER_TYPES.get(expected_type, ()))
    ]
    if type_mismatches:
        raise SchemaError(
            f"{table} has column(s) of the wrong type: {'; '.join(type_mismatches)}"
        )


def checked(rows: DataFrame, table: str) -> DataFrame:
    """Validate `rows` with `check_schema` and return the DataFrame unchanged."""
    check_schema(table, dict(rows.dtypes))
    return rows
