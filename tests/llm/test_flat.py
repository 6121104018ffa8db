"""Tests that the array helpers match plain Python on arbitrary text."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.samples import documents, lower_words, edge_case_documents
from trialmill.llm import flat
from trialmill.llm.corpus import word_counts

TEXTS = st.lists(st.none() | st.text("aBÉ \t\n\x0b\x1c\x00😀", max_size=12), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_in_sliced_array(texts):
    vocabulary, codes, offsets = flat.words(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    actual = [
        vocabulary.take(codes[start:end]).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [lower_words(text) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_iter_blocks_yields_each_text_once_in_order(texts, size):
    assert (
        pa.concat_arrays(
            flat.iter_blocks(pa.array(texts, pa.string()), size)
        ).to_pylist()
        == texts
    )


def test_partial_counts_preserve_totals_when_buffer_overflows(monkeypatch):
    monkeypatch.setattr(flat, "_PENDING_ROWS", 5)
    tables = [
        pa.table({"key": [step % 7, step % 3], "n": [1, step]}) for step in range(40)
    ]
    totals, expected = Counter(), Counter()
    for counter, batches in (
        (totals, flat.partial_sum_counts(tables)),
        (expected, tables),
    ):
        for row in (row for batch in batches for row in batch.to_pylist()):
            counter[row["key"]] += row["n"]
    assert totals == expected


def test_word_counts_per_group(table):
    rows = documents(30) + edge_case_documents(100)
    actual = word_counts(table(rows), col("text"), col("lang")).collect()
    expected = Counter(
        (lang, word) for _, text, lang, _ in rows for word in lower_words(text)
    )
    assert {(group, bytes(word)): n for group, word, n in actual} == expected
