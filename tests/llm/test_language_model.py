"""Tests for context-mixing normalization and training, and for the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.samples import documents, lower_words, edge_case_documents
from trialmill.llm import context_mixing, flat, jobs, unigrams
from trialmill.llm.bit_mixer import Mixer, hash_bit_contexts, compute_logits_and_gates

TRAINING_DOCS = documents(300) + edge_case_documents(1000)
TABLE_BITS = 20


@pytest.fixture(scope="module")
def model(table):
    return context_mixing.train(table(TRAINING_DOCS), table_bits=TABLE_BITS)


def byte_windows(text: str | None) -> np.ndarray:
    data = b"\n" * 5 + b"".join(word + b" " for word in lower_words(text)) + b"\n"
    return np.array(
        [int.from_bytes(data[i : i + 6], "big") for i in range(len(data) - 5)]
    )


def byte_costs(windows: np.ndarray, model) -> np.ndarray:
    bits = hash_bit_contexts(windows, model.orders, model.table_bits)
    costs = model.mixer.costs(
        bits, *compute_logits_and_gates(model.counters.table(), bits)
    )
    return costs.reshape(-1, 8).sum(axis=1, dtype=float)


def collect_code_lengths(df, model) -> np.ndarray:
    scored_df = df.select(context_mixing.code_length(col("text"), model).alias("coded"))
    return np.array(collect_tuples(scored_df.select("coded.*")))


def test_counters_include_every_training_bit(model):
    windows = np.concatenate([byte_windows(row[1]) for row in TRAINING_DOCS])
    bits = hash_bit_contexts(windows, model.orders, TABLE_BITS)
    counter_indices = (2 * bits.slots + bits.value).ravel()
    expected = np.bincount(counter_indices, minlength=2 << TABLE_BITS).reshape(-1, 2)
    scale = np.maximum(expected.max(axis=1, keepdims=True) / 65535, 1)
    np.testing.assert_array_equal(model.counters.table(), np.rint(expected / scale))


@pytest.mark.parametrize("context", [b" ther", b"\n" * 5, b"?!?!?"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = int.from_bytes(context, "big") * 256 + np.arange(256)
    assert (2 ** -byte_costs(windows, model)).sum() == pytest.approx(1, abs=1e-4)


def test_code_length_equals_sum_of_byte_costs(table, model):
    rows = documents(5, seed=3) + edge_case_documents(0)
    windows = [byte_windows(text) for _, text, _, _ in rows]
    expected = [
        (byte_costs(doc_windows, model).sum(), len(doc_windows))
        for doc_windows in windows
    ]
    np.testing.assert_allclose(
        collect_code_lengths(table(rows), model), expected, rtol=1e-5
    )


def test_text_longer_than_block_is_scored_without_truncation(table, model):
    repeats = flat.BLOCK_BYTES // 2
    (short_bits, _), (longer_bits, _), (bits, n_bytes) = collect_code_lengths(
        table([(n, "thon " * n, None, None) for n in (3, 4, repeats)]), model
    )
    assert n_bytes == 5 * repeats + 1
    assert bits == pytest.approx(
        short_bits + (repeats - 3) * (longer_bits - short_bits), rel=1e-5
    )


def test_trained_mixer_beats_uniform_weights_and_separates_prose_from_noise(
    table, model
):
    held_out = documents(40, seed=9)
    rng = random.Random(2)
    noise = [
        (doc_id, "".join(rng.sample(text, len(text))), *rest)
        for doc_id, text, *rest in held_out
    ]
    bits, n_bytes = collect_code_lengths(table(held_out), model).T
    baseline = collect_code_lengths(
        table(held_out), model._replace(mixer=Mixer(len(model.orders)))
    )
    # Entropy per synthetic word: 2 bits (length) + 2.5 syllables * 3 bits + 0.5 bits (punctuation).
    entropy = 10 * sum(len(lower_words(row[1])) for row in held_out)
    assert 0 < bits.sum() - entropy < 0.6 * (baseline[:, 0].sum() - entropy)
    assert (bits / n_bytes).max() < 2
    assert (collect_code_lengths(table(noise), model)[:, 0] > 3 * bits).all()


def test_training_is_independent_of_partitioning(table, model):
    retrained_model = context_mixing.train(
        table(TRAINING_DOCS[::-1]).repartition(7), table_bits=TABLE_BITS
    )
    np.testing.assert_allclose(
        retrained_model.mixer.weights, model.mixer.weights, rtol=1e-9
    )


def test_untrained_model_costs_eight_bits_per_byte(table):
    untrained_model = context_mixing.train(table([]), table_bits=16)
    bits, n_bytes = collect_code_lengths(
        table(edge_case_documents(0)), untrained_model
    ).T
    np.testing.assert_allclose(bits, 8 * n_bytes, rtol=1e-6)
    assert not len(collect_code_lengths(table([]), untrained_model))


@pytest.mark.parametrize(
    "training, common_words",
    [(TRAINING_DOCS, 0), (TRAINING_DOCS, 300), (TRAINING_DOCS, 10**6), ([], 300)],
)
def test_unigram_scores_match_brute_force(table, as_if_large, training, common_words):
    rows = documents(20, seed=4) + edge_case_documents(500)
    counts = Counter(
        token for row in training for token in [*lower_words(row[1]), "end"]
    )
    total, expected = counts.total(), []
    for doc_id, text, _, _ in rows:
        token_counts = [counts[token] for token in [*lower_words(text), "end"]]
        score = math.fsum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(n > 0 for n in token_counts), total, score)
        )
    scores_df = unigrams.score(
        table(rows), table(training), col("doc_id"), common_words
    )
    assert_same_rows(scores_df.collect(), expected)


def test_trains_only_on_training_split_of_sample_data(spark, sample_dir):
    scores = jobs.language_model_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out]
    train_split = scores[~scores.held_out]
    assert set(scores.train_tokens) == {train_split.n_tokens.sum()}
    assert (train_split.n_known == train_split.n_tokens).all()
    assert 1.1 * held_out.base_score.sum() < held_out.score.sum() < 0
