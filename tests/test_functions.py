"""Tests for column expressions on hand-written cases. The malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from stageledger.functions import labels, times
from stageledger.functions.client_info import with_client_fields, with_client_values
from stageledger.functions.csv_fields import with_csv_field
from stageledger.functions.membership import first_membership, membership_count
from stageledger.workspace import create_small_df
from tests.support import settings, collect_tuples, utc


def make_text_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "text string")


def column(df, expression):
    return [row[0] for row in collect_tuples(df.select(expression))]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_iso_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    cases = {
        "2023-03-12T02:30:00Z": utc("2023-03-12 02:30:00"),
        " 2023-03-12 02:30:00 ": utc("2023-03-12 02:30:00"),
        "2023-03-11T21:30:00-05:00": utc("2023-03-12 02:30:00"),
        "2023-03-12T08:00:00.1234569+05:30": utc("2023-03-12 02:30:00.123456"),
        **dict.fromkeys(
            [None, "", "now", "10:11:12", "14/03/2023 09:12", "2023-02-30T00:00:00Z"]
        ),
        **dict.fromkeys(
            [
                "2023-03-12T24:00:00Z",
                "2023-03-12T02:30:00 UTC",
                "2023-03-12T02:30:00Z\n",
            ]
        ),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert column(
            make_text_df(spark, cases), times.parse_iso_timestamp("text")
        ) == list(cases.values())


def test_strict_parsing_raises_only_on_malformed_timestamps(spark):
    strict_expr = times.parse_iso_timestamp("text", strict=True)
    assert column(make_text_df(spark, [None, "2024-01-01 00:00:00"]), strict_expr) == [
        None,
        utc("2024-01-01"),
    ]
    with pytest.raises(SparkRuntimeException, match="Unreadable time: junk"):
        make_text_df(spark, ["junk"]).select(strict_expr).collect()


def test_week_includes_all_of_sunday(spark):
    timestamps = [
        utc("2024-01-07 23:59:59.9"),
        utc("2024-01-08"),
        utc("2024-02-01"),
        utc("1969-12-28 23:00"),
    ]
    df = create_small_df(
        spark, [(timestamp,) for timestamp in timestamps], "at timestamp"
    )
    sundays = [
        date(2024, 1, 7),
        date(2024, 1, 14),
        date(2024, 2, 4),
        date(1969, 12, 28),
    ]
    assert column(df, times.week_end("at")) == sundays
    assert column(df, times.month_end("at"))[1:3] == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_elapsed_seconds_are_floored(spark):
    end_times = [
        "2024-01-02 01:00:00",
        "2023-12-31 23:59:59.5",
        "9999-01-01 00:00:00.999999",
    ]
    df = create_small_df(
        spark,
        [(utc("2024-01-01"), utc(end)) for end in end_times],
        "a timestamp, b timestamp",
    )
    far_future_seconds = (utc("9999-01-01") - utc("2024-01-01")).days * 86_400
    assert column(df, times.elapsed_seconds("a", "b")) == [
        90_000,
        -1,
        far_future_seconds,
    ]


def test_membership_parsing(spark):
    cases = {
        "|s=a|t=b|": ("s", "a", 2),
        "|s|": ("s", None, 1),
        "|s=|": ("s", "", 1),
        "|| s=a =b||t|": (" s", "a ", 2),
        "||": (None, None, 0),
        None: (None, None, 0),
    }
    df = make_text_df(spark, cases)
    assert collect_tuples(
        df.select(*first_membership("text").values(), membership_count("text"))
    ) == list(cases.values())
    assert (
        column(df, first_membership("text", raw_split=True)["external_id"])[0] == "a|t"
    )


def test_json_and_legacy_client_info_parse_to_same_fields(spark):
    cases = {
        '{"appVersion":1,"deviceName":"Phone12,1","appVersion":12}': (
            "json",
            "12",
            "Phone12,1",
        ),
        "ClientInfo [appVersion=1, deviceName=Phone12,1, appVersion=12]": (
            "legacy",
            "12",
            "Phone12,1",
        ),
        '{"appVersion":1,"appVersion":null,"screen":{"deviceName":"inner"}}': (
            "json",
            None,
            None,
        ),
        "ClientInfo [deviceName=a=b], myappVersion=3]": ("legacy", None, "a=b]"),
        '{"appVersion":12,"deviceName":"Ph': ("unreadable", None, None),
        '{"appVersion":12},{"appVersion":13}': ("unreadable", None, None),
        '{"appVersion":12}],"x":[{}': ("unreadable", None, None),
        '{"appVersion":12}],"closed":true}': ("unreadable", None, None),
        '{"appVersion":1}],"sent":[{"appVersion":2}': ("unreadable", None, None),
        '{"appVersion":1},0],"sent":[{"appVersion":2}': ("unreadable", None, None),
        '{"appVersion":12,"deviceName":"a],[b"}': ("json", "12", "a],[b"),
        None: ("missing", None, None),
    }
    parsed_df = with_client_fields(make_text_df(spark, cases), "text")
    assert collect_tuples(
        parsed_df.select("client_form", "app_version", "device_name")
    ) == list(cases.values())


def test_client_values_flatten_nested_keys_at_any_depth(spark):
    nested_json = '{"k":' * 200 + "1" + "}" * 200
    mixed_json = (
        '{"a":{"b":null,"c":{},"d":[{"e":1}]},"f":"{\\"g\\":1}","\\ud800":true}'
    )
    cases = {
        nested_json: {".".join("k" * 200): "1"},
        mixed_json: {"a.b": None, "a.d": '[{"e":1}]', "f": '{"g":1}', "?": "true"},
        '{"a.b":1,"a":{"b":2}}': {"a.b": "2"},
        '{"a":1,"b":false,"a":"\\u00e9","c":null}': {"a": "é", "b": "false", "c": None},
        "ClientInfo [a=1, loose, b=x=y, a=]": {"a": "", "b": "x=y"},
        **dict.fromkeys(["junk", None, '{"a":1', '{"a":1}],"x":[{}'], {}),
    }
    assert {
        text: dict(entries)
        for text, entries in collect_tuples(
            with_client_values(make_text_df(spark, cases), "text")
        )
    } == cases


def test_csv_field_matches_stdlib_csv_reader(spark):
    rng = random.Random(1)

    def make_csv_line(pool):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            rng.choices(pool, k=rng.randrange(5))
        )
        return buffer.getvalue()

    def parse_expected_id(header, line):
        names, fields = (next(csv.reader([text]), []) for text in (header, line))
        return next((field for name, field in zip(names, fields) if name == "id"), "")

    names = ["id", "id", "x", " id", "a,id,b", '"id"']
    values = ["", "a", " é ", "b", 'q"', ",", '","' * 3_000]
    cases = [(make_csv_line(names), make_csv_line(values)) for _ in range(1_000)]
    parsed_df = with_csv_field(
        create_small_df(spark, cases, "header string, line string"),
        "header",
        "line",
        "id",
        "value",
    )
    assert [value or "" for value in column(parsed_df, "value")] == [
        parse_expected_id(*case) for case in cases
    ]


def test_label_formatting(spark):
    numbers = [0.5, 12.5, 13.5, 1234.56, 0.00012, 0.0001, 3e-07, 1.25e-200, 0.0, 1.0]
    df = create_small_df(
        spark, [(number, 1234) for number in numbers], "x double, n bigint"
    )
    assert column(df, labels.format_funnel_caption("x", "n")) == [
        f"{number:.0f}%\n\nn=1,234" for number in numbers
    ]
    assert column(df, labels.odds_text("x")) == [f"{number:,.1f}" for number in numbers]
    assert column(df, labels.format_p_value("x"))[4:] == [
        "0.00012",
        "0.0001",
        "3e-07",
        "1.3e-200",
        "0",
        "1",
    ]
