"""Remove every window of units (bytes or words) that occurs more than once in a corpus, using a given suffix index.

A suffix index needs identical windows in the same task, but shuffling every window would move many times the corpus
size. Instead, each window is keyed by an *anchor*: its minimizer, or n-gram with the smallest hash. Identical windows
have the same anchor, and adjacent windows usually share one, so they are shuffled together as a *segment*. Three steps
reduce the work without missing any repeat:

1. A segment with a unique anchor has no repeats, so its text is never shuffled.
2. Identical segments are deduplicated and indexed once, with their number of `copies`.
3. If an anchor is skewed (shared by too many distinct segments, as at the edge of common boilerplate), its segments
   are reprocessed with whole windows as anchors. Each of these has only one segment, which bounds every group's size.

Segments are treated as identical if two independent 64-bit hashes match.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageledger.llm.arrays import (
    hash_ngrams,
    hash_slices,
    merge_spans,
    rebatch_by_bytes,
)
from stageledger.llm.jobs import (
    KEY_COLUMNS,
    Steps,
    document_key,
    map_arrow_batches,
    stored,
)
from stageledger.llm.texts import ByteSequences
from stageledger.operators.joins import salted_lookup, adaptive_skew_join

SEGMENT_KEY = ("anchor", "digest")
SEGMENT_SPAN_SCHEMA = "anchor long, digest long, start long, end long"

_OCCURRENCE_SCHEMA = "key_id long, key_tag long, copies int, anchor long, digest long, offset int, length int, pivot int"
_WINDOWS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search parameters. Every anchor passed to the index has at most `group_size` segments."""

    units: type[ByteSequences]
    window: int
    anchor_length: int
    group_size: int


# Takes distinct segments: `SEGMENT_KEY`, `copies` (capped at 2), `content`, its `length` in units, and `pivot`, the
# start offset of its anchor. Returns `SEGMENT_SPAN_SCHEMA` rows that cover exactly their repeated windows.
RepeatFinder = Callable[[DataFrame, RepeatSearchConfig, Steps], DataFrame]


def remove_repeats(
    docs: DataFrame,
    find_repeats: RepeatFinder,
    units: type[ByteSequences],
    window: int,
    group_size: int,
) -> DataFrame:
    """Remove repeated windows, returning each document's `n_units`, maximal removed `spans`, `n_removed` and `kept` bytes."""
    if window < 1 or group_size < 1:
        raise ValueError("window and group_size must be positive")
    texts_df = docs.select(
        "doc_id",
        *document_key(),
        F.coalesce("text", F.lit("")).cast("binary").alias("content"),
    )
    search = RepeatSearchConfig(units, window, -(-window // 3), group_size)
    with Steps() as checkpoints:
        repeats_df = _find_repeated_spans(
            texts_df.select(*KEY_COLUMNS, "content", F.lit(1).alias("copies")),
            find_repeats,
            search,
            checkpoints,
        )
        # Pack (start, length) rather than (start, end): similar 32-bit halves cancel out in a long's hash.
        packed_spans = F.expr(
            "collect_set(shiftleft(start, 32) + (end - start)) AS spans"
        )
        spans_df = stored(repeats_df.groupBy(*KEY_COLUMNS).agg(packed_spans), "spans")

    joined_df = adaptive_skew_join(texts_df, spans_df, KEY_COLUMNS, "left").select(
        F.col("doc_id").cast("long"), "content", "spans"
    )
    schema = "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    return map_arrow_batches(joined_df, _cut_out, schema, units=units)


def to_segment_span_batch(
    segments: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge the spans found in the given `rows` of `segments` into a `SEGMENT_SPAN_SCHEMA` batch."""
    rows, starts, ends = merge_spans(rows, starts, ends)
    return pa.record_batch(
        {key: segments[key].take(rows) for key in SEGMENT_KEY}
        | {"start": starts, "end": ends}
    )


def _find_repeated_spans(
    texts_df: DataFrame,
    find_repeats: RepeatFinder,
    search: RepeatSearchConfig,
    checkpoints: Steps,
) -> DataFrame:
    """Return spans (`KEY_COLUMNS`, `start`, `end`) covering the repeated windows of `texts_df`.

    The input has `KEY_COLUMNS`, `content` and `copies`.
    """
    with Steps() as prefilter_checkpoints:
        anchored_df = prefilter_checkpoints.table(
            map_arrow_batches(
                texts_df, _anchor_windows, _OCCURRENCE_SCHEMA, search=search
            ),
            "anchored",
        )
        shared_anchors_df = prefilter_checkpoints.table(
            anchored_df.groupBy("anchor")
            .agg(F.sum("copies").alias("n"))
            .filter("n > 1"),
            "anchors",
        )
        occurrences_df = checkpoints.table(
            salted_lookup(
                anchored_df, shared_anchors_df.drop("n"), ["anchor"], "key_tag", "semi"
            ),
            "piece-places",
        )
    segments_df = checkpoints.table(
        _deduplicate_segments(texts_df, occurrences_df, search.units), "pieces"
    )

    skewed_anchors_df = None
    if search.anchor_length < search.window:
        anchor_counts_df = segments_df.groupBy("anchor").count()
        skewed_anchors_df = checkpoints.table(
            anchor_counts_df.filter(F.col("count") > search.group_size).drop("count"),
            "crowded-anchors",
        )
    if skewed_anchors_df is None or skewed_anchors_df.isEmpty():
        repeats_df = find_repeats(segments_df, search, checkpoints)
    else:
        non_skewed_df, skewed_df = (
            salted_lookup(segments_df, skewed_anchors_df, ["anchor"], "digest", how)
            for how in ("anti", "semi")
        )
        skewed_texts_df = skewed_df.select(*SEGMENT_KEY, "content", "copies").toDF(
            *KEY_COLUMNS, "content", "copies"
        )
        full_window_search = RepeatSearchConfig(
            search.units, search.window, search.window, search.group_size
        )
        repeats_df = find_repeats(non_skewed_df, search, checkpoints).union(
            _find_repeated_spans(
                skewed_texts_df, find_repeats, full_window_search, checkpoints
            )
        )

    joined_df = salted_lookup(
        occurrences_df.select(*KEY_COLUMNS, *SEGMENT_KEY, "offset"),
        checkpoints.table(repeats_df, "repeats"),
        SEGMENT_KEY,
        "key_tag",
    )
    return joined_df.selectExpr(
        *KEY_COLUMNS, "offset + start AS start", "offset + end AS end"
    )


def _deduplicate_segments(
    texts_df: DataFrame, occurrences_df: DataFrame, units: type[ByteSequences]
) -> DataFrame:
    """Count identical segments and extract each one's content from its first occurrence."""
    segments_by_text_df = (
        occurrences_df.groupBy(*SEGMENT_KEY, "length", "pivot")
        .agg(
            F.expr("int(least(sum(copies), 2)) AS copies"),
            F.min(F.struct(*KEY_COLUMNS, "offset")).alias("first"),
        )
        .groupBy(*(f"first.{key}" for key in KEY_COLUMNS))
        .agg(
            F.collect_list(
                F.struct(*SEGMENT_KEY, "copies", "length", "pivot", "first.offset")
            ).alias("wanted")
        )
    )
    source_texts_df = (
        texts_df.select(*KEY_COLUMNS, "content")
        .dropDuplicates(list(KEY_COLUMNS))
        .join(segments_by_text_df, list(KEY_COLUMNS))
    )
    schema = (
        "anchor long, digest long, copies int, length int, pivot int, content binary"
    )
    return map_arrow_batches(
        source_texts_df.select("content", "wanted"), _cut_pieces, schema, units=units
    )


def _anchor_windows(
    batches: Iterator[pa.RecordBatch], search: RepeatSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Split each text into segments of consecutive windows that share an anchor position."""
    window = search.window
    for batch in rebatch_by_bytes(batches, "content"):
        sequences = search.units.of(batch["content"])
        for chunk_start in range(
            0, sequences.bounds[-1] - window + 1, _WINDOWS_PER_CHUNK
        ):
            symbols = sequences.symbols(
                chunk_start, chunk_start + _WINDOWS_PER_CHUNK + window - 1
            )
            gram_hashes = hash_ngrams(symbols, search.anchor_length)
            pivots = _sliding_argmin(gram_hashes, window - search.anchor_length + 1)

            bounds = sequences.bounds - chunk_start
            text_edges = np.clip(
                np.concatenate([bounds, bounds - window + 1]), 0, len(pivots)
            )
            split_points = np.union1d(
                np.flatnonzero(pivots[1:] != pivots[:-1]) + 1, text_edges
            )
            rows = np.searchsorted(bounds, split_points[:-1], "right") - 1
            in_bounds = split_points[:-1] + window <= bounds[rows + 1]
            rows, starts, lengths = (
                rows[in_bounds],
                split_points[:-1][in_bounds],
                np.diff(split_points)[in_bounds] + window - 1,
            )

            columns = {
                name: batch[name].take(rows) for name in (*KEY_COLUMNS, "copies")
            }
            columns["anchor"] = gram_hashes[pivots[starts]].view(np.int64)
            columns["digest"] = hash_slices(
                symbols.view(np.uint8), 8 * starts, 8 * lengths
            ).view(np.int64)
            positions = {
                "offset": starts - bounds[rows],
                "length": lengths,
                "pivot": pivots[starts] - starts,
            }
            yield pa.record_batch(
                columns
                | {name: values.astype(np.int32) for name, values in positions.items()}
            )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _cut_pieces(
    batches: Iterator[pa.RecordBatch], units: type[ByteSequences]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "content", 1 << 20):
        sequences = units.of(batch["content"])
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        text_offsets = np.repeat(
            sequences.bounds[:-1], pc.list_value_length(batch["wanted"]).to_numpy()
        )
        starts = text_offsets + segments["offset"].to_numpy()
        contents = list(
            map(
                sequences.excerpt,
                starts.tolist(),
                (starts + segments["length"].to_numpy()).tolist(),
            )
        )
        yield segments.drop_columns("offset").append_column(
            "content", pa.array(contents, pa.binary())
        )


def _cut_out(
    batches: Iterator[pa.RecordBatch], units: type[ByteSequences]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "content", 1 << 20):
        sequences = units.of(batch["content"])
        starts, lengths = np.divmod(batch["spans"].flatten().to_numpy(), 1 << 32)
        parent_rows = np.repeat(
            np.arange(len(batch)),
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
        )
        rows, starts, ends = merge_spans(parent_rows, starts, starts + lengths)
        span_bounds = np.searchsorted(rows, np.arange(len(batch) + 1))

        removed_offsets = (
            (np.column_stack([starts, ends]) + sequences.bounds[rows, None])
            .ravel()
            .tolist()
        )
        cleaned_texts = []
        for row in range(len(batch)):
            row_offsets = removed_offsets[
                2 * span_bounds[row] : 2 * span_bounds[row + 1]
            ]
            edges = [sequences.bounds[row], *row_offsets, sequences.bounds[row + 1]]
            cleaned_texts.append(
                units.separator.join(
                    sequences.excerpt(start, end)
                    for start, end in zip(edges[::2], edges[1::2])
                    if start < end
                )
            )

        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_units": np.diff(sequences.bounds),
            "n_removed": np.bincount(rows, ends - starts, len(batch)).astype(np.int64),
            "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
            "kept": pa.array(cleaned_texts, pa.binary()),
        }
        yield pa.record_batch(columns)
