"""Read and write a tokenized corpus as binary shards.

A corpus is a folder of shards plus a Parquet `manifest` that records their order. Each shard has two files:

- ``NAME.bin``: the concatenated token ids of its documents, as little-endian uint16, or uint32 if the vocabulary
  requires it. A trainer can memory-map this file directly.
- ``NAME.idx``: a header followed by the document offsets and document ids, both Elias-Fano encoded.

Each task attempt writes to unique file names, and only attempts that Spark accepts are recorded in the manifest.
Losing an executor can therefore leave orphaned files, but never a corrupt or partial corpus.
"""

import os
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stageledger.llm.arrays import (
    lengths_to_offsets,
    chunk_ranges_by_cost,
    rebatch_by_bytes,
)
from stageledger.llm.elias_fano import EliasFano
from stageledger.llm.jobs import Steps, map_arrow_batches, sanitized_text
from stageledger.llm.tokenization import shared_encoder
from stageledger.sources.filesystem import FileSystem

_MAGIC = b"TOKEF01"
# Header fields: magic bytes, bytes per token id, and the base that document ids are stored relative to.
_HEADER = struct.Struct("<7sBq")
_TEXT_BYTES_PER_BATCH = 1 << 22
_TOKENS_PER_BATCH = 1 << 20


class _EncodedDocuments(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_shard: int = 1 << 26,
) -> None:
    """Tokenize `docs` (`doc_id`, `text`) without truncation, append `end_id` to each, and write in `doc_id` order.

    Null text is treated as empty and produces only `end_id`. Rows with duplicate ids are all written, ordered by text
    hash, and null ids sort last. Other columns are ignored. `folder` must be empty except for shards left by an
    interrupted run, and must be on storage that executors can access through `pyarrow.fs`: a shared mount, HDFS, S3,
    GCS or Azure.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    if not all(name.startswith("shard-") for name in fs.names(folder)):
        raise FileExistsError(f"{folder} is not empty")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())

    # Sorting by source partition id lets exact duplicates spread across multiple range partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "tag", "origin"]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitized_text())
        .withColumns({"tag": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .orderBy(*sort_keys)
        .select("doc_id", "text")
    )
    shard_metadata = map_arrow_batches(
        sorted_docs,
        _write_shards,
        "name string, part int, n_documents long, n_tokens long, tokens_before long",
        uri=fs.uri(folder),
        definition=spark.sparkContext.broadcast(definition),
        id_type="<u2" if max_token_id < 1 << 16 else "<u4",
        end_id=end_id,
        tokens_per_shard=tokens_per_shard,
    )
    with Steps() as checkpoints:
        shards = checkpoints.table(shard_metadata, "token-shards")
        # The unpartitioned window only processes one row per write task.
        part_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
        partitions = (
            shards.groupBy("part")
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("before", part_offset)
        )
        manifest = shards.join(partitions, "part").withColumn(
            "start", F.col("before") + F.col("tokens_before")
        )
        manifest.select("name", "start", "n_documents", "n_tokens").write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read a corpus as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array, or a binary value of little-endian uint32 integers if `packed` is true.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("name", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    shards = manifest.repartition(max(manifest.count(), 1))
    return map_arrow_batches(
        shards,
        _read_shards,
        schema,
        uri=FileSystem(spark, folder).uri(folder),
        packed=packed,
    )


class ShardReader:
    """Random-access reader for the documents in a shard, indexed by position. Does not require Spark."""

    def __init__(self, folder_uri: str, name: str):
        self._files, folder = _resolve_filesystem(folder_uri)
        self._ids_file = f"{folder}/{name}.bin"
        with self._files.open_input_file(f"{folder}/{name}.idx") as index:
            magic, self._id_bytes, self._first_id = _HEADER.unpack(
                index.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise ValueError(f"{name}.idx is not the index of a token shard")
            self._boundaries = EliasFano.read(index)
            self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the token offset of each document in `[start, end)`, followed by the end offset of the last."""
        return self._boundaries.take(np.arange(start, end + 1)).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        non_null = (
            self._doc_ids.take(np.arange(start, min(end, self._doc_ids.count))).view(
                np.int64
            )
            + self._first_id
        )
        return pa.concat_arrays(
            [pa.array(non_null), pa.nulls(end - start - len(non_null), pa.int64())]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids of the documents in `[start, end)` using a single range read."""
        start_byte, end_byte = (
            self._boundaries.take([start, end]) * self._id_bytes
        ).tolist()
        with self._files.open_input_file(self._ids_file) as file:
            data = file.read_at(end_byte - start_byte, start_byte)
        if len(data) != end_byte - start_byte:
            raise ValueError(f"{self._ids_file} is shorter than its index says")
        return np.frombuffer(data, f"<u{self._id_bytes}")


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    definition: Broadcast,
    id_type: str,
    end_id: int,
    tokens_per_shard: int,
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition and yield a metadata row for each shard."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(batch: pa.RecordBatch) -> _EncodedDocuments:
        ids, offsets = shared_encoder(definition.value).encode(batch["text"])
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        return _EncodedDocuments(
            np.array(batch["doc_id"].drop_null()), np.diff(offsets) + 1, terminated_ids
        )

    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    tokens_before = 0
    encoded_batches = map(
        encode,
        rebatch_by_bytes(batches, "text", min(_TEXT_BYTES_PER_BATCH, tokens_per_shard)),
    )
    for shard_index, first_batch in enumerate(encoded_batches):
        name = f"shard-{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}"
        lengths = _write_shard(
            fs,
            f"{folder}/{name}",
            chain([first_batch], encoded_batches),
            tokens_per_shard,
        )
        stats = {
            "n_documents": [len(lengths)],
            "n_tokens": [int(lengths.sum())],
            "tokens_before": [tokens_before],
        }
        yield pa.record_batch(
            {"name": [name], "part": pa.array([partition_id], pa.int32()), **stats}
        )
        tokens_before += int(lengths.sum())


def _write_shard(
    fs: pyarrow.fs.FileSystem,
    path: str,
    batches: Iterator[_EncodedDocuments],
    target_tokens: int,
) -> np.ndarray:
    """Write `batches` until the shard reaches `target_tokens` or the input ends. Return each document's token count."""
    doc_ids, lengths = [], []
    with fs.open_output_stream(f"{path}.bin") as stream:
        for batch in batches:
            stream.write(batch.ids)
            doc_ids.append(batch.doc_ids)
            lengths.append(batch.lengths)
            if stream.tell() >= target_tokens * batch.ids.itemsize:
                break
    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    with fs.open_output_stream(f"{path}.idx") as stream:
        stream.write(_HEADER.pack(_MAGIC, batch.ids.itemsize, first_id))
        stream.write(EliasFano.encode(lengths_to_offsets(lengths)).to_bytes())
        stream.write(EliasFano.encode(doc_ids - first_id).to_bytes())
    return lengths


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = ShardReader(uri, manifest_row["name"])
        offsets = shard.offsets(0, len(shard))
        for start, end in chunk_ranges_by_cost(np.diff(offsets), _TOKENS_PER_BATCH):
            batch_offsets = (offsets[start : end + 1] - offsets[start]).astype(np.int32)
            values = shard.ids(start, end).astype("<i4")
            if packed:
                ids = pa.Array.from_buffers(
                    pa.binary(),
                    end - start,
                    [None, *map(pa.py_buffer, (4 * batch_offsets, values))],
                )
            else:
                ids = pa.ListArray.from_arrays(batch_offsets, values)
            starts = manifest_row["start"] + offsets[start:end]
            lengths = np.diff(offsets[start : end + 1])
            doc_ids = shard.doc_ids(start, end)
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
            )
