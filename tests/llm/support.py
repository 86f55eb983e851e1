"""Corpus test helpers for generating synthetic documents and running reference SQL."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.workspace import create_small_df
from tests.support import SQL_DEFINITIONS, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Force multiple partitions and shuffle joins so that small inputs are processed like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key key_id key_tag digest score size copies target content words node root leader threshold rejected "
    "host path rule verdict address labels tag origin id vector rank"
).split()


def random_text(seed: int | str, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to `text`."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**9)}"
        words[pos : pos + 1] = rng.choice([[new_word], [], [new_word, words[pos]]])
    return " ".join(words)


def make_documents_df(spark, rows) -> DataFrame:
    """Build a DataFrame from texts (IDs start at 0) or tuples of leading columns, adding `CONFLICTING_COLUMNS`."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_small_df(
            spark,
            [(*row, *[None] * (4 - len(row))) for row in records],
            DOCUMENTS_SCHEMA,
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS} | {
        "odd.name": F.create_map(F.lit("k"), F.lit(1))
    }
    return df.withColumns(extra_columns).repartition(2)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset that ignores order and counts duplicates."""
    return Counter(collect_tuples(df.select(*columns or "*")))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(SQL_DEFINITIONS.statement(name)).to_arrow_table()
