"""Extract a field from CSV lines whose header may vary by row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Matches a comma followed by a quoted field (with quotes escaped by doubling) or an unquoted field.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_QUOTE_PATTERN = r'^"|"\z|"(")'


def with_csv_field(
    df: DataFrame, header_col: str, line_col: str, field_name: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the unquoted value of `field_name`, or null if the header or line lacks that field.

    The first matching header position is used. Text with no quotes up to and including that field is split on
    commas, which is several times faster than regex matching.
    """
    header_fields_sql = _raw_fields_sql(header_col)
    position_sql = (
        f"""CASE WHEN NOT contains({header_col}, '"') THEN nullif(find_in_set('{field_name}', {header_col}), 0)"""
        f" ELSE int(least(nullif(array_position({header_fields_sql}, '{field_name}'), 0),"
        f""" nullif(array_position({header_fields_sql}, '"{field_name}"'), 0))) END"""
    )
    # With a trailing comma appended, the field exists if and only if substring_index truncates the string.
    value_sql = (
        f"""CASE WHEN contains(_through, '"')"""
        f" THEN regexp_replace(try_element_at({_raw_fields_sql(line_col)}, _place), r'{_QUOTE_PATTERN}', '$1')"
        f" WHEN octet_length(_through) <= octet_length({line_col}) THEN substring_index(_through, ',', -1) END"
    )
    return (
        df.withColumn("_place", F.expr(position_sql))
        .withColumn(
            "_through", F.expr(f"substring_index({line_col} || ',', ',', _place)")
        )
        .withColumn(output_col, F.expr(value_sql))
        .drop("_place", "_through")
    )


def _raw_fields_sql(line_col: str) -> str:
    return f"regexp_extract_all(',' || {line_col}, r'{CSV_FIELD_PATTERN}', 1)"
