"""Round-trip tests for token files and their Elias-Fano index."""

import io
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stageledger.llm import queries
from stageledger.llm.elias_fano import EliasFano
from stageledger.llm.settings import get_vocabulary_path
from stageledger.llm.token_files import ShardReader, read_token_files, write_token_files
from stageledger.llm.tokenization import Encoder
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_tuples

TEXT_FRAGMENTS = ["a", "It", "'s", "'", "7", " ", "  ", "\n", "\x0b", "\x1c", "\x00"]
TEXT_FRAGMENTS += ["\u00a0", "\u0301", "Σ", "İ", "~", "😀", "."]


def encode_without_special_tokens(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**64 - 1)), max_size=400)
)
def test_elias_fano_round_trips_sorted_values(values):
    stream = io.BytesIO(
        EliasFano.encode(np.array(sorted(values), np.uint64)).to_bytes() + b"next"
    )
    assert EliasFano.read(stream).take(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )
    assert stream.read() == b"next"


def test_elias_fano_offsets_stay_compact_with_large_gaps():
    lengths = np.random.default_rng(0).integers(1, 2_000, 50_000)
    lengths[::5_000] = 2_000_000
    offsets = np.cumsum(lengths)
    encoded = EliasFano.encode(offsets)
    assert (encoded.take(np.arange(50_000)) == offsets).all()
    assert 8 * len(encoded.to_bytes()) / 50_000 < np.log2(lengths.mean()) + 2.5
    with pytest.raises(IndexError):
        encoded.take([50_000])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
            "".join
        ),
        max_size=6,
    )
)
def test_encoder_word_lookup_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_without_special_tokens(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, like_a_cluster, tmp_path, end_id
):
    rows = [(i * 7 - 50, random_text(i, i % 30)) for i in range(60)] + [
        (9, "the same row")
    ] * 30
    rows += [
        (None, "unnamed"),
        (None, None),
        (-(2**63), ""),
        (2**63 - 1, "last"),
        (9, random_text("long", 40_000)),
    ]
    output_dir = tmp_path / "a corpus"
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        get_vocabulary_path(),
        end_id,
        tokens_per_shard=400,
    )
    (output_dir / "shard-of-a-lost-executor.bin").write_bytes(b"\x01\x00")

    actual = sorted(
        collect_tuples(read_token_files(spark, str(output_dir))), key=lambda row: row[1]
    )
    expected = Counter(
        (doc_id, (*encode_without_special_tokens(tokenizer, text), end_id))
        for doc_id, text in rows
    )
    assert Counter((doc_id, tuple(ids)) for doc_id, _, _, ids in actual) == expected
    assert [row[0] for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row[1] + row[2] for row in actual] == np.cumsum(
        [len(row[3]) for row in actual]
    ).tolist()

    shard_names = (
        pq.read_table(output_dir / "manifest").sort_by("start")["name"].to_pylist()
    )
    raw_tokens = np.concatenate(
        [
            np.fromfile(output_dir / f"{name}.bin", "<u2" if end_id == 2 else "<u4")
            for name in shard_names
        ]
    )
    assert len(shard_names) > 5 and raw_tokens.tolist() == [
        token for row in actual for token in row[3]
    ]
    assert (
        ShardReader(output_dir.as_uri(), shard_names[0]).ids(2, 3).tolist()
        == actual[2][3]
    )


def test_empty_corpus_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), get_vocabulary_path(), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, ["text"]), str(tmp_path), get_vocabulary_path(), 2
        )


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    expected = []
    offset = 0
    for doc_id, text in sorted(
        collect_tuples(
            pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    ):
        ids = np.array([*encode_without_special_tokens(tokenizer, text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert sorted(collect_tuples(queries.token_digests(spark, sample_dir))) == expected
