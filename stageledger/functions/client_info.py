"""Parse the client info sent with an upload: a JSON object or the legacy ``ClientInfo [k=v, k=v]`` format."""

import json
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each ledger column to its key in the client payload.
CLIENT_FIELDS = {
    "app_name": "appName",
    "app_version": "appVersion",
    "device_name": "deviceName",
    "os_name": "osName",
    "os_version": "osVersion",
    "sdk_version": "sdkVersion",
}

_LEGACY_PREFIX = "ClientInfo ["
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_IS_JSON = "_json.closed AND _json.broken IS NULL AND size(_json.sent) = 1"


def with_client_fields(
    df: DataFrame, text_col: str = "client_info", fields: dict[str, str] = CLIENT_FIELDS
) -> DataFrame:
    """Add `client_form` ('json', 'legacy', 'missing' or 'unreadable') and one string column per entry in `fields`.

    Only top-level keys are matched, case-sensitively. For duplicate keys, the last value is kept.
    """
    parsed_df = df.withColumns(
        {
            "_json": _parse_json_object(text_col, fields.values()),
            "_pairs": _extract_legacy_pairs(text_col),
        }
    )
    client_form_sql = (
        f"CASE WHEN {text_col} IS NULL THEN 'missing' WHEN {_IS_JSON} THEN 'json'"
        " WHEN _pairs IS NOT NULL THEN 'legacy' ELSE 'unreadable' END"
    )
    field_exprs = {
        column: F.expr(
            f"CASE WHEN {_IS_JSON} THEN _json.sent[0].`{key}` WHEN contains(_pairs, ', {key}=')"
            f" THEN substring_index(substring_index(_pairs, ', {key}=', -1), ', ', 1) END"
        )
        for column, key in fields.items()
    }
    return parsed_df.withColumns(
        {"client_form": F.expr(client_form_sql), **field_exprs}
    ).drop("_json", "_pairs")


def with_client_values(df: DataFrame, text_col: str = "client_info") -> DataFrame:
    """Add `client_values`, a map of dotted key paths to string values that is empty for null or unparseable input.

    Arrays are not flattened, and duplicate paths keep the last value. Legacy text and flat objects are parsed natively.
    Spark expressions cannot recurse to arbitrary depth, so only input with nested brackets uses a pandas UDF.
    """
    may_be_nested = F.expr(rf"({text_col} RLIKE r'^\s*\{{[^{{\[]*+[{{\[]') IS TRUE")
    classified_df = with_client_fields(df, text_col, {"_unused": "type"}).drop(
        "_unused"
    )
    json_text = F.when(F.col("client_form") == "json", F.col(text_col))

    pairs = F.filter(
        F.split(_extract_legacy_pairs(text_col), ", "), lambda pair: pair.contains("=")
    )
    legacy_entries = F.transform(pairs, _split_pair)
    entries = F.coalesce(
        F.map_entries(F.from_json(json_text, "map<string, string>")),
        legacy_entries,
        F.array(),
    )
    dedup_entries_sql = "transform(array_distinct(_sent.key), key -> _sent[array_position(_sent.key, key) - 1])"
    flat_df = (
        classified_df.where(~may_be_nested)
        .withColumn("_sent", F.reverse(entries))
        .withColumn("client_values", F.map_from_entries(F.expr(dedup_entries_sql)))
        .drop("_sent")
    )
    nested_df = classified_df.where(may_be_nested).withColumn(
        "client_values", _flatten_json_objects(json_text)
    )
    return flat_df.union(nested_df).drop("client_form")


def _parse_json_object(text_col: str, keys: Iterable[str]) -> Column:
    """Parse `text_col` so that `_IS_JSON` is true if and only if the entire string is a single JSON object.

    `from_json` stops after the first value, so the input is wrapped in an array inside an envelope object, where
    trailing content fails to parse. To detect input that closes the array itself, append an element and check that
    the array length increases.
    """
    fields_ddl = ", ".join(f"`{key}`: string" for key in keys)
    envelope = F.expr(f"""concat('{{"sent":[', {text_col}, '],"closed":true}}')""")
    length_exprs = (
        f"json_array_length('[' || {text_col} || '{suffix}')" for suffix in ("]", ",0]")
    )
    no_early_close_sql = f"NOT contains({text_col}, ']') OR {' < '.join(length_exprs)}"
    parsed = F.from_json(
        envelope,
        f"sent array<struct<{fields_ddl}>>, closed boolean, broken string",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        F.expr(rf"{text_col} RLIKE r'^\s*\{{' AND ({no_early_close_sql})"), parsed
    )


def _extract_legacy_pairs(text_col: str) -> Column:
    """Extract the legacy key-value pairs as a string with ', ' before each pair, or null for other formats."""
    is_legacy = (
        f"startswith({text_col}, '{_LEGACY_PREFIX}') AND endswith({text_col}, ']')"
    )
    start_pos = len(_LEGACY_PREFIX) + 1
    return F.expr(
        f"if({is_legacy}, ', ' || substr({text_col}, {start_pos}, length({text_col}) - {start_pos}), NULL)"
    )


def _split_pair(pair: Column) -> Column:
    parts = F.split(pair, "=", 2)
    return F.struct(parts[0].alias("key"), parts[1].alias("value"))


def _flatten_json_objects(json_text: Column) -> Column:
    """Flatten JSON objects into maps keyed by dotted path, parsing each distinct string once per batch."""

    def sanitize_utf8(text: str) -> str:
        # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
        return text.encode(errors="replace").decode()

    def flatten_object(payload: str | None) -> dict[str, str | None]:
        flattened: dict[str, str | None] = {}
        try:
            stack = list(json.loads(payload or "{}").items())[::-1]
        except (ValueError, RecursionError):
            return flattened
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack.extend(
                    (f"{path}.{key}", child) for key, child in reversed(value.items())
                )
            else:
                value_str = (
                    value
                    if isinstance(value, str)
                    else json.dumps(value, ensure_ascii=False, separators=",:")
                )
                flattened[sanitize_utf8(path)] = (
                    None if value is None else sanitize_utf8(value_str)
                )
        return flattened

    @F.pandas_udf("map<string, string>")
    def flatten_batch(payloads: pd.Series) -> pd.Series:
        flattened_by_payload = {
            payload: flatten_object(payload) for payload in set(payloads)
        }
        return pd.Series([flattened_by_payload[payload] for payload in payloads])

    return flatten_batch(json_text)
