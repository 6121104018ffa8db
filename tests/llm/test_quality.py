"""Test text statistics against a brute-force reference and robust distances on injected outliers."""

import logging
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows
from tests.frames import create_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    split_words,
)
from trialmill.llm import quality
from trialmill.llm.robust import chi_square_quantile, with_robust_distance


def expected_text_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, key in enumerate(trigrams)
        if trigram_counts[key] > 1
        for j in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_brute_force_without_udfs_or_shuffles(table, capsys):
    texts = ["a a a", "a a a a", "x a b c y a b c z", "ab c d a bc d", "A b c a b c"]
    texts += ["go on " * 30_000, " ".join(map(str, range(300_000)))]
    rows = edge_case_documents(0) + [(-1, text, None, None) for text in texts]
    counts_df = quality.text_statistics(table(rows)).select(
        "doc_id", *quality.COUNT_COLUMNS
    )
    assert_same_rows(
        counts_df.collect(),
        [(doc_id, *expected_text_counts(text)) for doc_id, text, _, _ in rows],
    )
    counts_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_filter_drops_corrupted_and_keeps_clean_documents(table, as_if_large):
    clean = documents(400)
    # Deliberately corrupted texts; the last source has too few rows to be fitted separately.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:40] * 30,
    ]
    corrupted = [
        (-1 - n, corruptions[n % 3](text), *rest) for n, text, *rest in clean[:60]
    ]
    corrupted.append((-99, clean[0][1].replace(" ", "$$$ "), clean[0][2], "tiny"))
    edge_cases = edge_case_documents(1000)
    actual = quality.filter_by_quality(table(corrupted + clean + edge_cases)).collect()
    assert_same_rows(
        actual, table(clean + edge_cases[len(EDGE_CASE_TEXTS) :]).collect()
    )


def test_small_language_group_uses_only_base_rule_thresholds(table):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["x"] * 25,
        unique_words[:24] + ["x"] * 26,
    ]
    result_df = quality.evaluate_quality(
        table([(n, " ".join(words), "a", "b") for n, words in enumerate(texts)])
    )
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "distance", "kept").collect(),
        [
            (n, failed, None, not failed)
            for n, failed in enumerate([True, False, False, True])
        ],
    )


def test_filter_keeps_identical_texts_and_handles_empty_input(table):
    assert quality.filter_by_quality(table(documents(1) * 40)).count() == 40
    assert quality.filter_by_quality(table([])).count() == 0


@pytest.fixture(scope="module")
def cloud() -> tuple[np.ndarray, np.ndarray]:
    """Correlated Gaussian points and their covariance. The last 20% are an off-axis outlier cluster."""
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.95, 0.2], [0.95, 1, 0.1], [0.2, 0.1, 4]])
    outliers = rng.normal([6.5, -3.5, 0], 0.2, (1000, 3))
    inliers = rng.multivariate_normal([5, -2, 0], covariance, 4000)
    return np.vstack([inliers, outliers]), covariance


def compute_robust_distances(spark, points: np.ndarray, **options) -> np.ndarray:
    rows = [(n, None, "s", *point) for n, point in enumerate(points.tolist())]
    points_df = create_df(
        spark, rows, "id long, lang string, source string, x double, y double, z double"
    )
    spreads = dict.fromkeys("xyz", 0.01)
    distances_df = with_robust_distance(
        points_df, ["lang", "source"], spreads, lit(True), **options
    )
    return distances_df.toPandas().sort_values("id").distance.to_numpy()


def test_robust_distance_detects_outliers_masked_by_sample_covariance(spark, cloud):
    def squared_mahalanobis(centre: np.ndarray, covariance: np.ndarray) -> np.ndarray:
        return ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(
            axis=1
        )

    points, covariance = cloud
    distances = compute_robust_distances(spark, points)
    threshold = chi_square_quantile(0.999, 3)
    assert (
        squared_mahalanobis(points.mean(axis=0), np.cov(points.T))[4000:].max()
        < threshold
        < distances[4000:].min()
    )
    ratios = (
        distances[:4000] / squared_mahalanobis(np.array([5, -2, 0]), covariance)[:4000]
    )
    assert 0.6 < np.quantile(ratios, 0.05) and np.quantile(ratios, 0.95) < 1.1


def test_warns_when_fit_does_not_converge(spark, cloud, caplog):
    with caplog.at_level(logging.WARNING):
        compute_robust_distances(spark, cloud[0], max_steps=1)
    assert "still improved after 1 steps" in caplog.text


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)
