"""Detect benchmark contamination using exact and approximate substring matching.

The benchmark is split into bounded-size blocks. Each block is broadcast and matched in a map-side scan of the full
corpus, so only the matches are shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.llm.arrays import rebatch_by_bytes
from stageledger.llm.jobs import (
    KEY_COLUMNS,
    Steps,
    document_key,
    map_arrow_batches,
    stored,
    sanitized_text,
    exclude_documents,
)
from stageledger.llm.qgram_filter import PassageIndex
from stageledger.llm.texts import normalize_texts
from stageledger.operators.joins import adaptive_skew_join
from stageledger.operators.ordering import number_rows
from stageledger.workspace import create_small_df

_MATCH_SCHEMA = "key_id long, key_tag long, item_id long, similarity double"
_TEXT_BYTES_PER_BATCH = 1 << 21


def find_quotes(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    q: int = 8,
    passage_length: int = 100,
    shortest_item: int = 20,
    passages_per_scan: int = 20_000,
) -> DataFrame:
    """Return one row per matching pair of document (keyed by `jobs.KEY_COLUMNS`) and benchmark `item_id`.

    Both sides are lowercased, and each run of ASCII whitespace and punctuation is collapsed to one space. A document
    matches an item if it contains any substring of the item, at any offset, that is at least `passage_length`
    characters long, with an edit rate of at most `error_rate`. Shorter items are matched in full. For very short
    substrings, the allowed edit distance is reduced so that at least one `q`-gram stays intact. `similarity` is 1 minus
    the edit rate of the best-matching substring.

    Null items never match, nor do items under `shortest_item` characters, which would produce false positives.
    Each item is indexed as one passage, or as overlapping passages if it is longer than four times `passage_length`.
    At most `passages_per_scan` passages are collected and broadcast at a time; any more require additional scans.
    """
    if not q <= shortest_item <= passage_length:
        raise ValueError(
            "q, shortest_item and passage_length must not fall in that order"
        )
    spark = docs.sparkSession
    items_df = benchmark.select(F.col("item_id").cast("long"), sanitized_text())
    raw_passages_df = map_arrow_batches(
        items_df,
        _cut_items,
        "item_id long, passage string",
        length=passage_length,
        shortest=shortest_item,
    )
    texts_df = docs.select(*document_key(), sanitized_text())

    with Steps() as checkpoints:
        passages_df = number_rows(
            checkpoints.table(raw_passages_df.distinct(), "passages"),
            ["item_id", "passage"],
            "number",
        )
        match_dfs = [create_small_df(spark, [], _MATCH_SCHEMA)]
        for offset in range(0, passages_df.count(), passages_per_scan):
            block = passages_df.filter(
                F.col("number").between(offset + 1, offset + passages_per_scan)
            ).toArrow()
            broadcast_block = spark.sparkContext.broadcast(block)
            matches_df = map_arrow_batches(
                texts_df,
                _scan,
                _MATCH_SCHEMA,
                block=broadcast_block,
                q=q,
                error_rate=error_rate,
                length=passage_length,
            )
            match_dfs.append(checkpoints.table(matches_df, "quotes"))
            broadcast_block.unpersist()
        best_matches_df = (
            reduce(DataFrame.union, match_dfs)
            .groupBy(*KEY_COLUMNS, "item_id")
            .agg(F.max("similarity").alias("similarity"))
        )
        return stored(best_matches_df, "quoted-items")


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Flag each row of `docs` (`doc_id`, `text`) as `contaminated` if `find_quotes` finds a match anywhere in its text.

    `n_items` is the number of matched items. `closest_item` is the item with the highest `similarity`, with ties broken
    by lowest ID. Clean documents have a null `closest_item` and a similarity of 0. Null and empty texts are clean, as
    are all texts if the benchmark is empty. Duplicate rows and IDs are each evaluated on their own text. Other columns
    are ignored.
    """
    match_stats_df = (
        find_quotes(docs, benchmark, **options)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("min_by(item_id, struct(-similarity, item_id)) AS closest_item"),
            F.expr("max(similarity) AS similarity"),
        )
    )
    return adaptive_skew_join(
        docs.select("doc_id", *document_key()), match_stats_df, KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest_item",
        "coalesce(similarity, 0D) AS similarity",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that have no `find_quotes` match, preserving all columns."""
    return exclude_documents(docs, find_quotes(docs, benchmark, **options))


def _cut_items(
    batches: Iterator[pa.RecordBatch], length: int, shortest: int
) -> Iterator[pa.RecordBatch]:
    """Split items into overlapping passages of bounded length.

    The overlap ensures that every substring `PassageIndex` searches for is fully contained in one passage.
    """
    overlap = 2 * length
    for batch in rebatch_by_bytes(batches, "text"):
        row_indices, passages = [], []
        for row_index, text in enumerate(normalize_texts(batch["text"])):
            if len(text) >= shortest:
                starts = range(0, max(len(text) - overlap, 1), overlap)
                row_indices += [row_index] * len(starts)
                passages += [text[start : start + 2 * overlap] for start in starts]
        item_ids = batch["item_id"].take(np.array(row_indices, np.int64))
        yield pa.record_batch(
            {"item_id": item_ids, "passage": pa.array(passages, pa.string())}
        )


def _scan(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    q: int,
    error_rate: float,
    length: int,
) -> Iterator[pa.RecordBatch]:
    index = PassageIndex(block.value["passage"].to_pylist(), q, error_rate, length)
    item_ids = block.value["item_id"].combine_chunks()
    for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
        for row_indices, passage_indices, edit_distances in index.search(
            normalize_texts(batch["text"])
        ):
            # Round so that equal edit rates tie across substrings of different lengths.
            similarity = np.round(
                1 - edit_distances / index.least_lengths[passage_indices], 12
            )
            match_columns = {
                "item_id": item_ids.take(passage_indices),
                "similarity": similarity,
            }
            yield pa.record_batch(
                {key: batch[key].take(row_indices) for key in KEY_COLUMNS}
                | match_columns
            )
