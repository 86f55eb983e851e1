"""Score documents for toxicity with a convolutional classifier and filter them using per-language thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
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
from stageledger.llm.text_cnn import TextCnn, to_embedding_indices
from stageledger.operators.joins import salted_lookup, adaptive_skew_join

# Thresholds are multiples of 1 / _SCORE_BINS.
_SCORE_BINS = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits, number of training steps and random seed.

    For each label, the sample contains at most `texts_per_label` distinct, untruncated texts totalling at most
    `bytes_per_label` bytes, selected by text hash. Only this sample is collected to the driver.
    """

    texts_per_label: int = 5_000
    bytes_per_label: int = 20_000_000
    steps: int = 300
    seed: int = 0


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row is in the evaluation fold, based on the CRC-32 of `doc_id`. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)
    )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the `score`, `threshold` and `rejected` flag for each row of `docs` (`doc_id`, `text`, `lang`).

    The network is trained on documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`); conflicting labels resolve
    to 1. Scores range from 0 to 1 and depend only on the full text. Null text is treated as empty. Unless both
    classes have examples, all scores are low and nothing is rejected.

    Each language's threshold minimizes misclassifications over all its labelled documents, with ties going to the
    value closest to 0.5. Null languages form their own group, and a language missing either class defaults to 0.5.
    Duplicate rows and ids are scored independently. Other columns are ignored.
    """
    return _score_and_flag_documents(docs, labels, training).select(
        "doc_id", "score", "threshold", "rejected"
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `score_toxicity` rejects, preserving all columns."""
    rejected = stored(
        _score_and_flag_documents(docs, labels, training)
        .filter("rejected")
        .select(*KEY_COLUMNS),
        "rejected",
    )
    return exclude_documents(docs, rejected, "lang")


def fit_network(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> TextCnn:
    """Fit the network on a bounded sample. `labels` must have one `toxic` value per `doc_id`."""
    examples, targets = _build_training_examples(
        _collect_training_sample(docs, labels, training)
    )
    pa.default_memory_pool().release_unused()
    network = TextCnn(training.seed)
    network.fit(examples, targets, training.steps)
    return network


def calibrate_thresholds(labelled_scores: DataFrame) -> DataFrame:
    """Select the minimum-error `threshold` from a `score` histogram for each `lang` with both `toxic` classes."""
    histogram = (
        labelled_scores.groupBy(
            "lang",
            F.least(
                F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1)
            ).alias("bin"),
        )
        .agg(
            F.expr("count_if(toxic = 1) AS toxic"),
            F.expr("count_if(toxic = 0) AS clean"),
        )
        .groupBy("lang")
        .agg(F.expr("collect_list(struct(bin, toxic, clean)) AS bins"))
        .filter("array_max(bins.toxic) > 0 AND array_max(bins.clean) > 0")
    )
    errors = "aggregate(bins, 0L, (errors, own) -> errors + if(own.bin < cut, own.toxic, own.clean))"
    candidates = f"transform(sequence(1, {_SCORE_BINS - 1}), cut -> ({errors}, abs(2 * cut - {_SCORE_BINS}), cut AS cut))"
    return histogram.selectExpr(
        "lang", f"array_min({candidates}).cut / {_SCORE_BINS} AS threshold"
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Collect the sample's `draw` (sampling hash), `toxic` and `text` columns. Only sampled texts are shuffled."""
    sample_hash = F.xxhash64(F.lit(training.seed), "text")
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text()).withColumn(
        "draw", sample_hash
    )
    text_sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
    with Steps() as checkpoints:
        labelled = adaptive_skew_join(text_sizes, labels, ["doc_id"]).filter(
            F.col("size") <= training.bytes_per_label
        )
        candidates = checkpoints.table(
            labelled.groupBy("draw", "size").agg(F.max("toxic").alias("toxic")),
            "labelled",
        )
        clean, toxic = (
            candidates.filter(F.col("toxic") == label)
            .orderBy("draw")
            .limit(training.texts_per_label)
            for label in (0, 1)
        )
        running_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
        sample_keys = (
            clean.union(toxic)
            .withColumn("so_far", running_bytes)
            .filter(F.col("so_far") <= training.bytes_per_label)
        )
        sample = texts.join(F.broadcast(sample_keys.select("draw", "toxic")), "draw")
        return sample.select("draw", "toxic", "text").distinct().toArrow()


def _build_training_examples(sample: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return embedding indices and labels, sorted by sampling hash so the order is independent of partitioning."""
    examples = [
        indices
        for batch in rebatch_by_bytes(sample.to_batches(), "text")
        for indices in to_embedding_indices(batch["text"])
    ]
    order = np.argsort(sample["draw"].to_numpy())
    return [examples[i] for i in order], sample["toxic"].to_numpy()[order]


def _score_and_flag_documents(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    network = docs.sparkSession.sparkContext.broadcast(
        fit_network(docs, labels, training)
    )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        *document_key("lang"),
        F.col("lang").cast("string"),
        sanitized_text(),
    )
    schema = "doc_id long, key_id long, key_tag long, lang string, score double"
    scores = stored(
        map_arrow_batches(texts, _score_texts, schema, network=network),
        "toxicity-scores",
    )
    network.unpersist()

    thresholds = stored(
        calibrate_thresholds(adaptive_skew_join(scores, labels, ["doc_id"])),
        "toxicity-thresholds",
    )
    with_thresholds = salted_lookup(
        scores, thresholds, ["lang"], "key_id", "left", null_safe=["lang"]
    )
    return with_thresholds.fillna(0.5, "threshold").withColumn(
        "rejected", F.col("score") >= F.col("threshold")
    )


def _score_texts(
    batches: Iterator[pa.RecordBatch], network: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", 1 << 20):
        scores = pa.array(
            map(network.value.score, to_embedding_indices(batch["text"])), pa.float64()
        )
        yield batch.drop_columns("text").append_column("score", scores)
