"""Preserve extra source columns and client keys that are not in the ledger schema.

Extra fields pass through the build as one map per join side, keyed by ``source:field``, and are flattened to string
columns at the end. Field names do not need to be known in advance.
"""

import re
import zlib
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, TimestampType

from stageledger.functions.client_info import CLIENT_FIELDS, with_client_values
from stageledger.plans.ledger.uploads import (
    DELIVERED_COLUMNS,
    last_uploads,
    filter_usable_uploads,
)
from stageledger.sources.ledger_store import LedgerStore
from stageledger.sources.schemas import (
    LEDGER_SCHEMA,
    TABLE_SCHEMAS,
    order_ledger_columns,
)
from stageledger.workspace import create_small_df

REPORT_FIELDS, UPLOAD_FIELDS = FIELD_MAPS = ("report_fields", "upload_fields")

# The part of a ledger version that maps each extra `column_name` to its `source` and `field`.
FIELDS_PART = "fields"

# Adherence columns that add no information.
_EXCLUDED_COLUMNS = ("record_type", "uploaded_on")


def with_report_fields(adherence: DataFrame) -> DataFrame:
    """Add the `REPORT_FIELDS` map column to adherence rows."""
    return adherence.withColumn(
        REPORT_FIELDS,
        _build_extra_columns_map(adherence, "adherence", _EXCLUDED_COLUMNS),
    )


def delivered_with_fields(
    exports: DataFrame, participant_versions: DataFrame, studies: DataFrame
) -> DataFrame:
    """Return the delivered uploads with an `UPLOAD_FIELDS` map of extra export, client and participant fields.

    The fields are passed through with their rows, so no additional join is needed.
    """
    unknown_values = F.map_filter(
        "client_values", lambda key, _: ~key.isin("type", *CLIENT_FIELDS.values())
    )
    client_extras = F.transform_keys(
        unknown_values, lambda key, _: F.concat(F.lit("client:"), key)
    )
    uploads = exports.select(
        *TABLE_SCHEMAS["exports"],
        _build_extra_columns_map(exports, "exports").alias("own"),
    )
    uploads = with_client_values(uploads).withColumn(
        "own", F.map_concat("own", client_extras)
    )
    versions = participant_versions.withColumn(
        "others", _build_extra_columns_map(participant_versions, "participant_versions")
    )
    delivered = filter_usable_uploads(
        last_uploads(uploads, versions, studies, ["own"], ["others"]), ["own", "others"]
    )
    return delivered.select(
        *DELIVERED_COLUMNS, F.map_concat("own", "others").alias(UPLOAD_FIELDS)
    )


def flatten_field_maps(
    ledger: DataFrame, expected: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger with one column per field map key, and the `FIELDS_PART` rows.

    The distinct keys of the materialized `expected` and `records` are collected to the driver to define the schema.
    """
    keys = expected.select(F.map_keys(REPORT_FIELDS).alias("keys")).union(
        records.select(F.map_keys(UPLOAD_FIELDS))
    )
    names = _normalize_column_names(
        [key for (key,) in keys.select(F.explode("keys")).distinct().collect()]
    )
    extra_columns = {
        name: F.coalesce(*(F.col(map_col)[key] for map_col in FIELD_MAPS))
        for key, name in names.items()
    }
    field_rows = [(name, *key.split(":", 1)) for key, name in names.items()]
    return (
        ledger.withColumns(extra_columns).selectExpr(
            *order_ledger_columns([*LEDGER_SCHEMA, *extra_columns])
        ),
        create_small_df(
            ledger.sparkSession,
            field_rows,
            "column_name string, source string, field string",
        ),
    )


def read_field_values(store: LedgerStore, version: int | None = None) -> DataFrame:
    """Read each record's non-empty extra fields from a stored version, along with its `ledger_rows` count."""
    fields = store.read(FIELDS_PART, [store.get(version)]).collect()
    field_structs = [
        F.struct(F.lit(source), F.lit(field), F.max(name))
        for name, source, field in fields
    ]
    field_array = F.array(*field_structs).cast(
        "array<struct<source: string, field: string, field_value: string>>"
    )
    return (
        store.ledger(version)
        .filter("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(
            field_array.alias("cells"),
            F.count("*").alias("ledger_rows"),
            F.max("in_scores").alias("in_scores"),
        )
        .selectExpr("record_id", "inline(cells)", "ledger_rows", "in_scores")
        .filter("field_value != ''")
    )


def _build_extra_columns_map(
    df: DataFrame, table: str, exclude: Collection[str] = ()
) -> Column:
    """Build a map of the table's row ID and any columns that are not in its declared schema."""
    known = {*TABLE_SCHEMAS[table], *exclude} - {"row_id"}
    entries = (
        (F.lit(f"{table}:{field.name}"), _cast_to_string(field))
        for field in df.schema
        if field.name not in known
    )
    return F.create_map(*(part for entry in entries for part in entry)).cast(
        "map<string, string>"
    )


def _cast_to_string(field: StructField) -> Column:
    value = F.col(f"`{field.name.replace('`', '``')}`")
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    }
    if isinstance(field.dataType, TimestampType):
        return F.get_json_object(
            F.to_json(F.struct(value.alias("time")), json_options), "$.time"
        )
    is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
    return F.to_json(value, json_options) if is_nested else value.cast("string")


def _normalize_column_names(keys: list[str]) -> dict[str, str]:
    """Map each key to a snake_case name such as `client_screen_width`, appending the key's checksum on collision."""
    names = {
        key: re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+", "_", key).lower()
        for key in sorted(keys)
    }
    counts = Counter([*LEDGER_SCHEMA, *names.values()])
    return {
        key: name if counts[name] == 1 else f"{name}__{zlib.crc32(key.encode()):08x}"
        for key, name in names.items()
    }
