"""Tests that raked probabilities match their target marginals and that sampling follows them."""

import logging
import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.frames import create_df
from tests.llm.samples import (
    SYLLABLES,
    documents,
    edge_case_documents,
    prose,
    split_words,
)
from trialmill import settings
from trialmill.llm import mixing
from trialmill.llm.mixing import MixtureConfig

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long, probability string"


@pytest.fixture(scope="module")
def profiles(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 6 + ["books", "books", "news", None])
        lang = rng.choice(["en", "de"] + ["en"] * 3 * (source == "web"))
        topic = rng.choice([0, 1, 2] + [0] * (lang == "de"))
        rows.append((doc_id, source, lang, topic, rng.randint(50, 150), "extra"))
    return create_df(spark, rows, PROFILES_SCHEMA)


def compute_token_shares(pdf: pd.DataFrame, group_col: str, weight_col: str) -> dict:
    tokens = (
        (pdf.n_tokens * pdf[weight_col]).groupby(pdf[group_col].fillna("null")).sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_matches_source_language_and_topic_marginals(profiles, as_if_large):
    targets = {
        "source": {"web": 0.4, "books": 0.3, "news": 0.2, None: 0.1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.25, 1: 0.25, 2: 0.5},
    }
    actual = mixing.sample_profiles(
        profiles, MixtureConfig(targets, token_share=0.3)
    ).toPandas()
    assert (
        actual.n_tokens @ actual.probability
    ) / actual.n_tokens.sum() == pytest.approx(0.3, 1e-4)
    assert actual.probability.between(0, 1).all()
    for dimension, expected in targets.items():
        expected = {
            "null" if value is None else value: share
            for value, share in expected.items()
        }
        assert compute_token_shares(actual, dimension, "probability") == pytest.approx(
            expected, abs=1e-4
        )
        assert compute_token_shares(actual, dimension, "sampled") == pytest.approx(
            expected, abs=0.02
        )


def test_fully_samples_scarce_source_and_excludes_unlisted_sources(profiles):
    mixture = MixtureConfig(
        {"source": {"news": 9, "web": 1, "absent": 5}}, token_share=0.4
    )
    actual = mixing.sample_profiles(profiles, mixture).toPandas()
    assert actual[actual.source == "news"].probability.min() > 0.99
    assert actual[~actual.source.isin(["news", "web"])].probability.max() == 0
    assert (
        actual.n_tokens @ actual.probability
    ) / actual.n_tokens.sum() == pytest.approx(0.4, 1e-3)


def test_sampling_depends_on_seed_but_not_partitioning(profiles):
    def get_sampled_ids(df, seed: int) -> set[int]:
        return set(
            mixing.sample_profiles(df, MixtureConfig(seed=seed))
            .where("sampled")
            .toPandas()
            .doc_id
        )

    assert (
        get_sampled_ids(profiles.repartition(5), 1)
        == get_sampled_ids(profiles, 1)
        != get_sampled_ids(profiles, 2)
    )


def test_raking_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    rows, columns = np.divmod(np.arange(4), 2)
    margins = [(rows, np.array([60, 40])), (columns, np.array([50, 50]))]
    a, b, c, d = tokens * mixing.rake(tokens, margins, 1e-12, 100)
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((60, 50, 6))


def test_conflicting_targets_log_warning(caplog):
    margins = [
        (np.arange(2), np.array([90.0, 10])),
        (np.arange(2), np.array([10.0, 90])),
    ]
    with caplog.at_level(logging.WARNING):
        actual = mixing.rake(np.full(2, 100.0), margins, 1e-6, 50)
    assert "still missed" in caplog.text and actual == pytest.approx([0.1, 0.9])


def test_conflicting_derived_targets_keep_every_stratum_represented(caplog):
    languages = {"en": 60, "de": 15, "es": 15, "fr": 10}
    sources = {"web": 12} | {f"small{n}": 1 for n in range(19)}
    rows = [
        (0, lang, source, 100 * languages[lang] * sources[source])
        for lang, source in product(languages, sources)
    ]
    strata = pd.DataFrame(rows, columns=[*mixing.DIMENSIONS, "tokens"])
    with caplog.at_level(logging.WARNING):
        probabilities = mixing.calibrate(pa.table(strata), MixtureConfig())
    assert not caplog.text and probabilities.min() >= 0.06
    assert strata.tokens @ probabilities / strata.tokens.sum() == pytest.approx(
        0.6, 1e-4
    )
    actual = strata.assign(n_tokens=strata.tokens, probability=probabilities)
    assert compute_token_shares(actual, "source", "probability")["web"] < 0.2
    assert compute_token_shares(actual, "lang", "probability")["en"] < 0.46


def test_explicit_targets_override_derived_targets():
    strata = {
        "topic": [0, 0],
        "lang": ["en", "de"],
        "source": ["web", "news"],
        "tokens": [100, 100],
    }
    mixture = MixtureConfig({"source": {"web": 4, "news": 1}}, token_share=0.5)
    assert mixing.calibrate(pa.table(strata), mixture) == pytest.approx([0.8, 0.2])


def test_topics_cluster_by_subject_not_language(table):
    rng = random.Random(2)
    subjects = ["planet orbit comet", "butter flour sugar"]
    languages = rng.choices([*SYLLABLES], k=120)
    rows = [
        (
            n,
            f"{prose(rng, language, 40)} " + f"{subjects[n % 2]} {language} " * 4,
            language,
            "web",
        )
        for n, language in enumerate(languages)
    ]
    actual = mixing.profile_documents(table(rows), n_topics=2).collect()
    assert (
        len({(row.doc_id % 2, row.topic) for row in actual})
        == len({r.topic for r in actual})
        == 2
    )


def test_profiles_edge_case_documents_and_never_samples_blank_texts(table):
    rows = documents(20) + edge_case_documents(100)
    token_counts = (
        mixing.profile_documents(table(rows), topic_passes=1)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert_same_rows(
        token_counts, [(doc_id, len(split_words(text))) for doc_id, text, _, _ in rows]
    )
    full_sample = mixing.sample_documents(
        table(rows), MixtureConfig(token_share=1)
    ).collect()
    assert_same_rows(
        full_sample, table([row for row in rows if split_words(row[1])]).collect()
    )


def test_sampled_documents_match_sampled_profiles(table, as_if_large):
    docs = table(documents(200, lengths=(1000, 2000)) + edge_case_documents(1000))
    sampled_profiles = mixing.sample_profiles(
        mixing.profile_documents(docs, topic_passes=2)
    ).where("sampled")
    sampled_docs = mixing.sample_documents(docs, topic_passes=2)
    actual = [
        (row.doc_id, len(split_words(row.text))) for row in sampled_docs.collect()
    ]
    assert sampled_docs.dtypes == docs.dtypes and 0 < len(actual) < 200
    assert_same_rows(actual, sampled_profiles.select("doc_id", "n_tokens").collect())


def test_avoids_shuffling_texts_when_sampled_keys_exceed_broadcast_limit(
    spark, table, configure, tmp_path, capsys
):
    configure(settings.BROADCAST_BYTES.key, 10_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table(documents(600)).write.parquet(str(tmp_path / "docs"))
    mixing.sample_documents(
        spark.read.parquet(str(tmp_path / "docs")), n_topics=2, topic_passes=1
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1
    )


def test_empty_input(table):
    assert mixing.sample_documents(table([])).collect() == []
