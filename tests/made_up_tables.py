"""Input tables full of corner cases. Every value is made up for the tests, and much of it is corrupted on purpose."""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq

from stageledger.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
}

STUDIES = ["alpha", "beta", "Beta", "007", "ünï/=%+ x", "nofiles"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "#x",
    "null",
]
# These two sort one way by code point and the other way in UTF-16.
EDGE_CASE_STRINGS += ["😀", "～"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "now",
    "14/03/2023 09:12",
    "2023-02-30T10:00:00Z",
    "2023-03-01T24:00:00Z",
    "10:11:12",
]
SCORE_HEADERS = [
    ["recordid", "score"],
    ["a,recordid,b", "note", "recordid"],
    ["note", "recordid", "recordid"],
    ["RecordId"],
]
CLIENT_INFO_PAYLOADS = [
    '{"appName":"Demo","appVersion":12,"osName":"Android","osVersion":null,"type":"ClientInfo"}',
    ' {"osName": "android", "appVersion": "12", "deviceName": "N\\u00f6rd \\"X\\"\\n"} ',
    '{"osName":"first","osName":"iPhone OS","appVersion":7,"OSNAME":"other","type":{"kind":true}}',
    '{"screen":{"size":{"w":1,"h":null},"none":{}},"tags":[{"osName":"inner"},2],"appVersion":9007199254740993}',
    "{}",
    "ClientInfo [appName=Demo, appVersion=12, deviceName=Phone12,1, osName=iPhone OS, type=x]",
    "ClientInfo [osName=old, osName=Android, appVersion=a=b], deviceName=, loose words, xosVersion=1]",
    "ClientInfo []",
    "ClientInfo [appName=cut off",
    '{"appName":"Demo","osName":"An',
    '{"appName":"Demo"} trailing',
    '{"appName":[1 2],"osName":"Android"}',
    "{'appName':'Demo'}",
    '[{"appName":"Demo"}]',
    "null",
    "",
    None,
]


def write(rows: dict[str, list[dict]], output_dir: Path) -> str:
    """Write every input table as Parquet and return the directory. Tables missing from `rows` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, rows.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def write_landing_files(rows: dict[str, list[dict]], landing_dir: Path) -> None:
    """Write the feeds, datasets and score files in the formats their source systems deliver."""

    def next_file_path(*subdirs: str) -> Path:
        parent = landing_dir.joinpath(*(quote(name, safe="= +") for name in subdirs))
        parent.mkdir(parents=True, exist_ok=True)
        return parent / f"file-{len(list(parent.iterdir()))}"

    def group_rows(table_name: str, *columns: str):
        return groupby(
            sorted(rows[table_name], key=itemgetter(*columns)), itemgetter(*columns)
        )

    for feed in ("participants", "participant_details", "adherence"):
        next_file_path("feeds", feed).write_text("\n".join(map(json.dumps, rows[feed])))
    for (folder_id, dataset), records in group_rows(
        "parquet_records", "folder_id", "dataset_name"
    ):
        record_ids = to_arrow_table("parquet_records", list(records)).select(
            ["recordid"]
        )
        pq.write_table(
            record_ids,
            next_file_path(
                "datasets", f"folder_id={folder_id}", f"dataset_name={dataset}"
            ),
        )
    for (file_id, header), lines in group_rows("score_lines", "file_id", "csv_header"):
        next_file_path("scores", f"file_id={file_id}").write_text(
            "\n".join([header, *(line["csv_line"] for line in lines)])
        )


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[table_name].items()
            }
        ),
    )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table. IDs are drawn from small pools to force key collisions within and across tables."""
    generator = _RowGenerator(seed)
    return {
        table_name: getattr(generator, table_name)() for table_name in TABLE_SCHEMAS
    }


class _RowGenerator(random.Random):
    def key(self, prefix: str, cardinality: int, nulls: float = 0.05) -> str | None:
        """Return a skewed key: the first ID about a third of the time, and None with probability `nulls`."""
        random_value = self.random()
        return (
            None
            if random_value < nulls
            else f"{prefix}{0 if random_value > 2 / 3 else self.randrange(cardinality)}"
        )

    def instant(self) -> datetime:
        """Return a timestamp at or near midnight or noon, to produce ties and hit week, month and 24-hour boundaries."""
        day = datetime(
            2023,
            *self.choice([(1, 1), (3, 1), (3, 12), (3, 19), (3, 26), (7, 1)]),
            tzinfo=timezone.utc,
        )
        return day + timedelta(
            hours=12 * self.randint(-3, 3),
            milliseconds=self.choice([0, 0, 0, 1, -1, 500, 13_000]),
        )

    def iso(self, timestamp: datetime | None = None, bad: float = 0.1) -> str | None:
        if self.random() < bad:
            return self.choice(INVALID_TIMESTAMPS)
        timestamp = timestamp or self.instant()
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        offset_iso = timestamp.astimezone(
            timezone(timedelta(minutes=self.choice([-300, 330])))
        ).isoformat()
        return self.choice(
            [f"{naive_iso}Z", f" {naive_iso} ", offset_iso, timestamp.isoformat(" ")]
        )

    def millis(self) -> int:
        return (
            10**18 if self.random() < 0.02 else round(self.instant().timestamp() * 1000)
        )

    def listed_record(self) -> str | None:
        return self.choice([self.key("r", 300)] * 12 + ["", " r1", "r,2", 'r"3'])

    def studies(self) -> list[dict]:
        rows = [
            {
                "project_id": f"p{n}",
                "study_id": study,
                "study_name": self.choice(EDGE_CASE_STRINGS),
            }
            for n, study in enumerate(STUDIES)
        ]
        return [
            *rows,
            rows[0],
            {"project_id": "p1", "study_id": "alpha", "study_name": "Second home"},
        ]

    def assets(self) -> list[dict]:
        rows = [
            ("loop1", "loop2", "a", "Folder"),
            ("loop2", "loop1", "b", "Folder"),
            ("self", "self", "c", "Folder"),
        ]
        rows += [
            ("below loop", "loop1", "d", "FileEntity"),
            ("deep0", "deleted", "", "Folder"),
        ]
        rows += [
            (f"deep{n}", f"deep{n - 1}", f"level/{n}", "Folder") for n in range(1, 18)
        ]
        rows += [
            ("miss1", "p5", " PARQUET ", "Folder"),
            ("miss2", "p5", "scores", "FileEntity"),
        ]
        for n, study in enumerate(STUDIES[:5]):
            rows += [
                (f"p{n}", None, study, "Project"),
                (f"view{n}", f"p{n}", "Raw Data View", "EntityView"),
                (
                    f"view{n + 5}",
                    f"p{n}",
                    "Raw Data View",
                    self.choice(["EntityView", "TableEntity"]),
                ),
                (f"folder {n}+%", f"p{n}", "parquet", "Folder"),
                (f"scores{n}", f"p{n}", "scores", "Folder"),
                (f"file:{n}", f"scores{n}", f"{study}.csv", "FileEntity"),
                (
                    f"file:{n + 5}",
                    f"scores{n}",
                    f"old {self.choice(STUDIES)}.csv",
                    "FileEntity",
                ),
            ]
        columns = ("asset_id", "parent_id", "asset_name", "asset_type")
        return [
            {
                **dict(zip(columns, row)),
                "list_order": self.randrange(2),
                "size_bytes": self.choice([None, 5, 2**40]),
            }
            for row in rows
        ]

    def participants(self) -> list[dict]:
        created_timestamps = [
            "2023-05-09T18:03:39.567Z",
            "2023-05-09T13:03:39.568-05:00",
            "2022-01-01 00:00:00",
            "unknown",
        ]
        untracked_study_ids = [None, [], [None, "alpha"], ["test"]]
        return [
            {
                "user_id": f"u{n}",
                "study_ids": (
                    [STUDIES[n % 6], "alpha"]
                    if n < 24
                    else self.choice(untracked_study_ids)
                ),
                "external_id": None if n % 7 == 3 else f"x{n % 18}",
                "created_on": created_timestamps[n % 4],
            }
            for n in range(30)
        ]

    def participant_details(self) -> list[dict]:
        scopes = ["no_sharing", "NO_SHARING", "all_researchers", None, "no_sharing"]
        return [
            {"user_id": f"u{n}", "sharing_scope": scopes[n % 5]} for n in range(2, 34)
        ]

    def deny_list(self) -> list[dict]:
        return [{"user_id": user_id} for user_id in ("u8", "u8", "u9", "closed")]

    def participant_versions(self) -> list[dict]:
        def make_memberships(n: int) -> str | None:
            study = STUDIES[n % 6]
            membership = f"{STUDIES[n % 6]}=x{n % 18}"
            edge_cases = [
                None,
                "",
                "||",
                f"|{study}|",
                f"|{study}=|",
                f"|{membership} |",
                f"|beta=y||{membership}|",
                f"{membership}=z",
                "|test=x|",
            ]
            return self.choice(
                [f"|{membership}|"] * 14
                + [f"|{study}=x{self.randrange(18)}|", f"|beta=x{n % 18}|", *edge_cases]
            )

        return [
            {
                "row_id": row_id,
                "health_code": f"h{row_id % 24}",
                "participant_version": self.choice([1, 2, 4]),
                "study_memberships": make_memberships(row_id % 24),
                "client_time_zone": self.choice([None, "UTC", "Europe/Paris"]),
                "languages": self.choice(EDGE_CASE_STRINGS),
            }
            for row_id in self.sample(range(120), 120)
        ]

    def adherence(self) -> list[dict]:
        def make_adherence_row() -> dict:
            user_id = self.key("u", 32, nulls=0)
            return {
                "user_id": user_id,
                "study_id": self.choice(
                    [STUDIES[int(user_id[1:]) % 6]] * 9 + ["alpha"]
                ),
                "instance_guid": self.key("i", 14),
                "assessment_guid": self.choice([None, "", "g1", "g2"]),
                "client_time_zone": self.choice([None, "UTC"]),
                "declined": self.choice([False, False, False, True, None]),
                **{
                    column: self.iso()
                    for column in ("started_on", "finished_on", "event_timestamp")
                },
            }

        rows = [make_adherence_row() for _ in range(300)]
        return rows + self.sample(rows, 30)

    def exports(self) -> list[dict]:
        return [
            {
                "row_id": row_id,
                "record_id": self.key("r", 260),
                "instance_guid": self.key("i", 16),
                "health_code": self.key("h", 26),
                "participant_version": self.choice(
                    [1, 1, 2, 2, 4, 4, 4, 0, 3, 9, None]
                ),
                "uploaded_on": self.iso(bad=0.2),
                "client_info": self.choice(CLIENT_INFO_PAYLOADS),
                "assessment_id": self.choice(["fnamea", "spelling", "spelling", None]),
                "assessment_guid": self.choice([None, "g1", "g1", "g2"]),
                "assessment_revision": self.choice([None, 1, 2**40]),
                "session_guid": self.choice(EDGE_CASE_STRINGS),
                "exported_on": self.choice(
                    [None, -(10**15), self.millis(), self.millis()]
                ),
                **{
                    column: self.millis()
                    for column in ("created_on", "modified_on", "event_timestamp")
                },
            }
            for row_id in self.sample(range(1_000), 500)
        ]

    def study_view_records(self) -> list[dict]:
        return [
            {
                "view_id": self.key("view", 11, nulls=0),
                "record_id": self.listed_record(),
            }
            for _ in range(600)
        ]

    def parquet_records(self) -> list[dict]:
        current = "dataset_archivemetadata_v1"
        legacy = "dataset_metadata"
        datasets = [
            (0, current),
            (0, legacy),
            (1, legacy),
            (1, "other"),
            (2, "other"),
            (3, legacy),
            (9, current),
        ]
        rows = [(*self.choice(datasets), self.listed_record()) for _ in range(700)] + [
            (3, current, None)
        ]
        return [
            {"folder_id": f"folder {n}+%", "dataset_name": name, "recordid": record_id}
            for n, name, record_id in rows
        ]

    def score_lines(self) -> list[dict]:
        def to_csv_line(fields: list) -> str:
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
            return buffer.getvalue()

        def make_field(column: str) -> str | None:
            return (
                self.listed_record()
                if column.lower() == "recordid"
                else self.choice(['x, "y"', "", "1"])
            )

        def make_score_row() -> dict:
            header = self.choice(SCORE_HEADERS)
            fields = [make_field(column) for column in header][
                : self.choice([len(header)] * 8 + [0, 1])
            ]
            file_id = self.key("file:", 11, nulls=0)
            return {
                "file_id": file_id,
                "csv_header": to_csv_line(header),
                "csv_line": to_csv_line(fields),
            }

        return [make_score_row() for _ in range(500)]

    def ledger_snapshots(self) -> list[dict]:
        def make_flag(probability: float) -> str:
            return self.choice(
                ["1", "1.0"]
                if self.random() < probability
                else ["0", "0.0", "0.0", "yes"]
            )

        def make_snapshot_row(version: int) -> dict:
            study = self.choice([*STUDIES[:5], "alpha", "alpha", "test", "", None])
            device = self.key("phone", 3)
            started = self.instant()
            finished = started + timedelta(seconds=self.choice([-0.5, 30, 90_000]))
            clock_skew_seconds = 60 if device == "phone1" else 0
            ingest_times = [
                finished
                + timedelta(seconds=self.lognormvariate(4, 3) - clock_skew_seconds)
                for _ in range(3)
            ]
            return {
                "snapshot_version": version,
                "record_id": self.key("r", 500),
                "was_completed": self.choice([make_flag(0.9)] * 9 + [None]),
                "in_parent": make_flag(0.9),
                "in_study_project": make_flag(
                    0.2 if started.day in range(24, 29) else 0.9
                ),
                "in_parquet": make_flag(0.85),
                "in_scores": make_flag(
                    0.0 if study == "007" else 0.3 if device == "phone2" else 0.9
                ),
                "assessment_id": self.choice(
                    ["fnamea", "Fnamea", "spelling", "spelling", "memory", None]
                ),
                "study_id": study,
                "external_id": self.key("x", 12),
                "health_code": self.key("h", 40, nulls=0.2),
                "instance_guid": self.key("i", 20),
                "app_version": self.choice(["1", "1", "1.0", "2 `b`", None]),
                "os_name": self.choice(
                    ["Android", "Android", "android", "iPhone OS", None]
                ),
                "device_name": device,
                "languages": self.choice(EDGE_CASE_STRINGS),
                "session_guid": self.choice(["s1", "S1", "s.2", None]),
                "session_instance_guid": self.key("si", 30),
                "started_on": self.iso(started),
                "finished_on": self.iso(finished),
                **{
                    column: self.iso(timestamp)
                    for column, timestamp in zip(
                        ("uploaded_on", "exported_on", "created_on"), ingest_times
                    )
                },
                "event_timestamp": self.iso() if version != 7 else None,
                "event_timestamp_x": self.iso(bad=0.5) if version != 9 else None,
            }

        rows = [
            make_snapshot_row(version)
            for version, num_rows in ((6, 20), (7, 200), (9, 300), (12, 1_200))
            for _ in range(num_rows)
        ]
        rows += [
            {**make_snapshot_row(10), "assessment_id": "fnamea"},
            *self.choices(rows, k=150),
        ]
        return [
            {**row, "line_id": line_id}
            for row, line_id in zip(rows, self.sample(range(10**6), len(rows)))
        ]
