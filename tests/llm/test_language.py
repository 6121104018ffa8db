"""Tests for language ID: the forward algorithm against brute force, and held-out accuracy."""

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_tuples
from tests.llm.samples import documents, edge_case_documents
from trialmill.llm import jobs, language
from trialmill.llm.corpus import read_table
from trialmill.llm.lattice import RUN_BYTES, Lattice, PieceTrie

TRIE = PieceTrie([b"ab", b"ba", b"aba", b"bb", b"abab", b" a", b"cabba"])


def spellings(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in spellings(word[len(piece) :]))


def test_lattice_sums_over_all_segmentations():
    rng = random.Random(1)
    words = [bytes(rng.choices(b"aabb c", k=rng.randint(1, 9))) for _ in range(60)] + [
        b"cabba"
    ]
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(TRIE.pieces)), 2).T
    word_counts = np.arange(1, len(words) + 1)
    log_likelihoods = []
    expected_counts = np.zeros(len(TRIE.pieces))
    for word, count in zip(words, word_counts):
        paths = list(spellings(word))
        path_probs = np.array([probabilities[path].prod(axis=0) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            np.add.at(expected_counts, path, count * posterior)
    lattice = Lattice(pa.array(words), TRIE)
    np.testing.assert_allclose(lattice.log_likelihoods(probabilities), log_likelihoods)
    np.testing.assert_allclose(
        lattice.expected_counts(probabilities[:, 0], word_counts), expected_counts
    )


def test_very_long_word_is_scored_without_truncation():
    length = 40 * RUN_BYTES + 7
    probabilities = np.full((len(TRIE.pieces), 1), 1e-9)
    actual = Lattice(pa.array([b"z" * length]), TRIE).log_likelihoods(probabilities)
    assert actual.item() == pytest.approx(length * math.log(1e-9))


@pytest.fixture(scope="module")
def model(table, pieces):
    noisy_doc = (999, "que!!! " * 3000, "south", "web")
    return language.train(
        table([*documents(150), *edge_case_documents(1000), noisy_doc]), pieces
    )


def collect_predictions(df, model) -> list[tuple]:
    return collect_tuples(
        df.select(language.predict(col("text"), model).alias("p")).select("p.*")
    )


def test_identifies_short_unseen_texts_regardless_of_punctuation(table, model):
    rows = documents(200, seed=5, lengths=(4, 9))
    rows += [(doc_id, text.replace(" ", "!!! "), *rest) for doc_id, text, *rest in rows]
    predictions = collect_predictions(table(rows), model)
    assert [lang for lang, _ in predictions] == [row[2] for row in rows]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_texts_without_letters_are_undetermined_and_filtered_out(table, model):
    rows = edge_case_documents(0)
    letter_mask = [any(map(str.isalpha, text or "")) for _, text, _, _ in rows]
    predictions = collect_predictions(table(rows), model)
    assert [row != ("und", 0.0) for row in predictions] == letter_mask
    actual = language.filter_by_language_score(
        table(rows), model, min_score=0
    ).collect()
    assert actual == [
        row for row, has_letter in zip(table(rows).collect(), letter_mask) if has_letter
    ]


def test_ties_resolve_to_first_language_with_low_confidence(table, pieces):
    docs = table(
        [
            (1, "same words", "b", None),
            (2, "same words", "a", None),
            (3, " ", "c", None),
        ]
    )
    tied_model = language.train(docs, pieces, passes=1)
    assert collect_predictions(docs, tied_model) == [
        ("a", 0.5),
        ("a", 0.5),
        ("und", 0.0),
    ]
    assert language.filter_by_language_score(docs, tied_model).count() == 0
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.train(docs, pieces, max_languages=1)


def test_empty_input(table, pieces, model):
    untrained_model = language.train(table([]), pieces)
    assert collect_predictions(table(documents(1)), untrained_model) == [("und", 0.0)]
    assert collect_predictions(table([]), model) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir, tokenizer_dir):
    docs = read_table(spark, sample_dir, "documents")
    predictions = (
        jobs.document_languages(spark, sample_dir).join(docs, "doc_id").toPandas()
    )
    assert len(predictions) == docs.count() and 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
