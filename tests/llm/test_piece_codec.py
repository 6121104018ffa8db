"""Tests that encoding and decoding match the SentencePiece library."""

import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.comparison import assert_same_rows
from tests.llm.samples import edge_case_documents
from trialmill.llm import jobs, piece_codec

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "a",
    "aa",
    "e",
    "the",
    "ing",
    "=",
    "--",
    "\r",
    ";",
    "é",
    "梦",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
IDS = st.sampled_from([0, 1, 2, 35, 132, 153, 229, 259, 264, 28705]) | st.integers(
    0, 31999
)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def encoder(pieces):
    return piece_codec.Encoder(pieces)


@pytest.fixture(scope="module")
def decoder(pieces):
    return piece_codec.Decoder(pieces)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=6))
def test_encode_matches_sentencepiece_on_arbitrary_text(library, encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [library.encode(text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=9), max_size=5))
def test_encode_matches_sentencepiece_on_malformed_bytes(library, encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.binary())).to_pylist()
    assert actual == [library.encode(text) for text in texts]


@pytest.mark.parametrize("unit", [" ", "a", "=", "thering", "▁ ", "梦"])
def test_encode_matches_sentencepiece_on_very_long_words(library, encoder, unit):
    texts = [unit * repeats + "end" for repeats in (31, 255, 256, 257, 20_000)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(IDS, max_size=9), max_size=5))
def test_decode_matches_sentencepiece_on_arbitrary_ids(library, decoder, lists):
    actual = decoder.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist()
    assert actual == [library.decode(ids) if ids else "" for ids in lists]


def test_null_and_out_of_range_ids_decode_as_unknown(library, decoder):
    id_lists = pa.array([None, [None], [-1], [32000]], pa.list_(pa.int64()))
    assert decoder.decode(id_lists).to_pylist() == ["", *[library.decode([0])] * 3]


def test_edge_case_documents_round_trip(table, pieces, library):
    rows = edge_case_documents(0)
    ids = piece_codec.encode(col("text"), pieces)
    actual = table(rows).select(ids, piece_codec.decode(ids, pieces)).collect()
    texts = [text or "" for _, text, _, _ in rows]
    assert_same_rows(
        actual, [(library.encode(text), text.replace("▁", " ")) for text in texts]
    )
    assert table([]).select(piece_codec.round_trip(col("text"), pieces)).collect() == []


def test_token_digests_match_sentencepiece_on_sample_data(spark, sample_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "")
        digests = digest(",".join(map(str, ids))), digest(library.decode(ids))
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.token_digests(spark, sample_dir).collect(), expected)
