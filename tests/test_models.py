"""Test that models beat simple baselines on held-out data and have no target leakage."""

import logging
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import registries
from tests.brute_force import items, load_trials
from tests.comparison import assert_same_rows, collect_tuples
from trialmill.catalog import get_topic_jobs
from trialmill.models import jobs
from trialmill.models.outcomes import score_trials
from trialmill.models.training import HashedDataset
from trialmill.plans.steps.jobs import with_duration_and_year
from trialmill.plans.trials import ONGOING_STATUSES
from trialmill.storage.versioned import VersionedFolder

LABELS = ("INTERVENTIONAL", "OBSERVATIONAL")


@pytest.fixture(scope="module")
def trials(spark, sample_dir):
    return set(with_duration_and_year(spark, sample_dir).collect())


@pytest.fixture(scope="module", params=["sample", "awkward"])
def either_registry(spark, request):
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    return data_dir, set(with_duration_and_year(spark, data_dir).collect())


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_regression_matches_numpy_least_squares(spark, either_registry):
    data_dir, trials = either_registry
    eligible = [
        t for t in trials if t.duration is not None and t.enrollment is not None
    ]
    eligible = [t for t in eligible if t.enrollment >= 0]
    features = {
        "intercept": [1] * len(eligible),
        "start_year": [t.start_date.year - 2000 for t in eligible],
        "log_enrollment": np.log1p([t.enrollment for t in eligible]),
        "interventional": [t.study_type == "INTERVENTIONAL" for t in eligible],
        "industry": [t.funder_type == "INDUSTRY" for t in eligible],
    }
    design_matrix = np.array(list(features.values()), float).T
    coefs = np.linalg.lstsq(design_matrix, np.log1p([t.duration for t in eligible]))[0]
    expected = [
        (name, value, len(eligible)) for name, value in zip(features, coefs.tolist())
    ]
    assert_same_rows(jobs.duration_regression(spark, data_dir).collect(), expected)


def test_duration_model_beats_median_baseline_and_reloads(
    spark, sample_dir, trials, tmp_path
):
    completed = [
        t for t in trials if t.study_status == "COMPLETED" and t.duration is not None
    ]
    durations = {
        t.trial_id: t.duration for t in completed if t.completion_date >= t.start_date
    }
    result = jobs.predict_trial_duration(spark, sample_dir, tmp_path).toPandas()
    held_out = [row for row in durations.items() if row[0] % 5 == 0]
    assert_same_rows(zip(result.trial_id, result.duration), held_out)

    train_median = np.median(
        [months for trial_id, months in durations.items() if trial_id % 5]
    )
    mae = (result.duration - result.predicted_duration).abs().mean()
    assert mae < 0.9 * (result.duration - train_median).abs().mean()

    rescored = dict(score_trials(spark, sample_dir, tmp_path).collect())
    assert result.trial_id.map(rescored).tolist() == pytest.approx(
        result.predicted_duration.tolist()
    )


def test_early_stop_model_meets_auc_threshold_and_reloads(
    spark, sample_dir, trials, tmp_path
):
    result = jobs.predict_early_stop(spark, sample_dir, tmp_path).toPandas()
    ended = [
        t for t in trials if t.study_status in ("COMPLETED", "TERMINATED", "WITHDRAWN")
    ]
    held_out = [
        (t.trial_id, t.study_status != "COMPLETED")
        for t in ended
        if t.trial_id % 5 == 0
    ]
    assert_same_rows(zip(result.trial_id, result.stopped), held_out)
    assert roc_auc(result.stopped, result.risk) > 0.65

    rescored = dict(score_trials(spark, sample_dir, tmp_path).collect())
    assert result.trial_id.map(rescored).tolist() == pytest.approx(result.risk.tolist())


def test_ongoing_trials_are_scored_with_saved_models(
    spark, sample_dir, trials, tmp_path, monkeypatch
):
    result = jobs.score_new_trials(spark, sample_dir, tmp_path).toPandas()
    ongoing = [t for t in trials if t.study_status in ONGOING_STATUSES]
    assert_same_rows(
        zip(result.trial_id, result.study_status), [(t[0], t[2]) for t in ongoing]
    )
    planned_durations = result.trial_id.map(
        {t.trial_id: t.duration for t in ongoing}
    ).astype(float)
    assert planned_durations.rank().corr(result.predicted_duration.rank()) > 0.3
    assert result.risk.between(0, 1).all()

    monkeypatch.delattr(HashedDataset, "_fit")
    versions = VersionedFolder(spark, tmp_path).versions()
    rescored = jobs.score_new_trials(spark, sample_dir, tmp_path).collect()
    assert_same_rows(rescored, result.itertuples(index=False))
    assert VersionedFolder(spark, tmp_path).versions() == versions


@pytest.mark.parametrize(
    "job", [jobs.predict_trial_duration, jobs.find_missed_diabetes_trials]
)
def test_duplicate_rows_do_not_affect_predictions(spark, sample_dir, tmp_path, job):
    duplicated_dir = registries.write(tmp_path, trials=load_trials(sample_dir) * 8)
    baseline, with_duplicates = (
        {row[0]: row[-1] for row in job(spark, data_dir).collect()}
        for data_dir in (sample_dir, duplicated_dir)
    )
    assert with_duplicates == pytest.approx(baseline, rel=1e-4)


def test_non_convergence_logs_warning(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        jobs.find_missed_diabetes_trials(
            spark, awkward_dir, hash_bits=8, max_iterations=1
        )
    assert "had not converged at max_iterations=1" in caplog.text


def test_study_type_imputation_beats_majority_class_baseline(spark, sample_dir, trials):
    result = collect_tuples(jobs.impute_study_type(spark, sample_dir))
    held_out = [t for t in trials if t.study_type in LABELS and t.trial_id % 5 == 0]
    invalid = [t for t in trials if t.study_type not in (*LABELS, "EXPANDED_ACCESS")]
    expected = [(t.trial_id, t.study_type) for t in held_out]
    expected += [(t.trial_id, None) for t in invalid]
    assert_same_rows([row[:2] for row in result], expected)
    error_count = sum(label not in (None, predicted) for _, label, predicted in result)
    assert error_count < 0.6 * sum(t.study_type == "OBSERVATIONAL" for t in held_out)


def test_diabetes_text_classifier_meets_auc_threshold(spark, sample_dir, trials):
    result = jobs.find_missed_diabetes_trials(spark, sample_dir).toPandas()
    expected = [
        (t.trial_id, "diabetes" in (t.conditions or "").lower()) for t in trials
    ]
    assert_same_rows(zip(result.trial_id, result.has_keyword), expected)
    held_out = result[result.trial_id % 5 == 0]
    assert roc_auc(held_out.has_keyword, held_out.score) > 0.85


@pytest.mark.parametrize(
    "job, hidden",
    [
        (jobs.predict_trial_duration, {"completion_date": "2200-01"}),
        (jobs.predict_early_stop, {"study_status": "WITHDRAWN", "enrollment": "0"}),
        (
            jobs.impute_study_type,
            {"study_type": "OBSERVATIONAL", "study_design": "Model: COHORT"},
        ),
        (jobs.find_missed_diabetes_trials, {"conditions": "Diabetes"}),
    ],
)
def test_held_out_outcomes_do_not_affect_predictions(
    spark, awkward_dir, tmp_path, job, hidden
):
    altered = [
        row | hidden if row["trial_id"] % 5 == 0 else row
        for row in load_trials(awkward_dir)
    ]
    allowed_values = registries.generate_edge_case_tables()["allowed_values"]
    altered_dir = registries.write(
        tmp_path, trials=altered, allowed_values=allowed_values
    )
    before, after = (
        {row[0]: row[-1] for row in job(spark, data_dir).collect()}
        for data_dir in (awkward_dir, altered_dir)
    )
    assert before and all(
        value in LABELS or 0 <= value < np.inf for value in before.values()
    )
    for trial_id, value in before.items():
        assert after[trial_id] == (
            value if value in LABELS else pytest.approx(value, rel=1e-4)
        )


def count_completions(trials: set) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for trial in trials:
        if trial.study_status == "COMPLETED":
            for condition in items(trial.conditions):
                counts[condition][trial.year] += 1
    return counts


def test_forecasts_cover_conditions_with_sufficient_history(spark, either_registry):
    data_dir, trials = either_registry
    result = collect_tuples(jobs.forecast_condition_completions(spark, data_dir))
    expected = [
        (condition, year, yearly_counts[year])
        for condition, yearly_counts in count_completions(trials).items()
        if sum(yearly_counts[year] for year in range(2000, 2022)) >= 10
        for year in (2022, 2023, 2024)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert result and all(0 <= forecast < np.inf for *_, forecast in result)


def test_forecasts_beat_naive_last_year_baseline(spark, sample_dir, trials):
    counts = count_completions(trials)
    result = collect_tuples(jobs.forecast_condition_completions(spark, sample_dir))
    error = sum(abs(actual - forecast) for _, _, actual, forecast in result)
    assert error < 0.9 * sum(
        abs(actual - counts[name][2021]) for name, _, actual, _ in result
    )


def test_high_volume_condition_forecasts_track_recent_counts(spark, tmp_path):
    yearly_counts = {"steady": [3000] * 22, "fallen": [3000] * 18 + [1000] * 4}
    studies = [
        {
            "conditions": name,
            "study_status": "COMPLETED",
            "completion_date": f"{year}-06",
        }
        for name, counts in yearly_counts.items()
        for year, count in enumerate(counts, 2000)
        for _ in range(count)
    ]
    rows = [study | {"trial_id": trial_id} for trial_id, study in enumerate(studies)]
    result_df = jobs.forecast_condition_completions(
        spark, registries.write(tmp_path, trials=rows)
    )
    forecasts = dict(
        result_df.where("year = 2022").select("condition", "forecast").collect()
    )
    assert forecasts["steady"] / forecasts["fallen"] == pytest.approx(3, rel=0.05)


def test_forecasts_do_not_leak_future_data(spark, sample_dir, tmp_path):
    history = [
        row
        for row in load_trials(sample_dir)
        if (row["completion_date"] or "") < "2022"
    ]
    with_future, without_future = (
        jobs.forecast_condition_completions(spark, data_dir).drop("actual").collect()
        for data_dir in (sample_dir, registries.write(tmp_path, trials=history))
    )
    assert_same_rows(with_future, without_future)


def test_synonym_discovery_recovers_held_out_synonyms(spark, sample_dir, tmp_path):
    terms = pq.read_table(f"{sample_dir}/condition_terms.parquet").to_pylist()
    term_ids_by_synonym = defaultdict(set)
    for term in terms:
        for synonym in filter(None, term.pop("synonyms") or []):
            term_ids_by_synonym[synonym.lower()].add(term["term_id"])
    data_dir = registries.write(
        tmp_path, trials=load_trials(sample_dir), condition_terms=terms
    )
    result = jobs.discover_condition_synonyms(spark, data_dir).collect()
    true_positives = [
        row for row in result if row.term_id in term_ids_by_synonym[row.condition]
    ]
    assert len(true_positives) >= 10 and len(true_positives) >= 0.75 * len(result)


def test_synonym_discovery_excludes_cooccurring_conditions(spark, tmp_path):
    condition_lists = (
        ["Gout"] * 6 + ["Gout|Sleeplessness"] * 4 + ["Podagra"] * 3 + [None, ""]
    )
    rows = [
        {"trial_id": trial_id, "conditions": text, "interventions": "DRUG: Made-up"}
        for trial_id, text in enumerate(condition_lists)
    ]
    terms = [{"term_id": 1, "term": "Gout"}, {"term_id": 2, "term": "Asthma"}]
    data_dir = registries.write(tmp_path, trials=rows * 2, condition_terms=terms)
    (synonym,) = jobs.discover_condition_synonyms(spark, data_dir).collect()
    assert (synonym.condition, synonym.term, synonym.supporting_trials) == (
        "podagra",
        "Gout",
        3,
    )


def test_clustering_recovers_and_summarizes_synthetic_themes(spark, tmp_path):
    treatments = {"melanoma": "surgery", "arthritis": "exercise", "anemia": "iron"}
    rows = [
        {
            "trial_id": trial_id,
            "study_title": f"Study {trial_id} of {treatment}" if trial_id % 7 else None,
            "conditions": f"{condition}|{'early ' * (trial_id % 2)}{condition}",
            "interventions": treatment,
        }
        for trial_id, (condition, treatment) in enumerate(list(treatments.items()) * 30)
    ]
    data_dir = registries.write(tmp_path / "data", trials=rows + rows[:9])
    themes = jobs.trial_theme_clusters(
        spark, data_dir, tmp_path / "out", theme_count=3
    ).collect()
    assert [theme.trial_count for theme in themes] == [30, 30, 30]
    assert_same_rows(
        [
            (t.keywords.split()[0], t.top_conditions, t.top_interventions)
            for t in themes
        ],
        [
            (name, f"{name}|early {name}", treatment)
            for name, treatment in treatments.items()
        ],
    )
    assert VersionedFolder(spark, tmp_path / "out").read("trial_themes").count() == 90


def test_clustering_finds_rare_themes_in_large_vocabulary(spark, tmp_path):
    common_title = " ".join(f"w{i}" for i in range(4200))
    titles = (
        [common_title] * 20 + ["rare kidney words"] * 7 + ["scarce liver terms"] * 5
    )
    rows = [
        {"trial_id": trial_id, "study_title": title}
        for trial_id, title in enumerate(titles)
    ]
    data_dir = registries.write(tmp_path, trials=rows)
    themes_df = jobs.trial_theme_clusters(spark, data_dir, theme_count=3)
    expected = [(7, "kidney rare words"), (5, "liver scarce terms")]
    assert collect_tuples(themes_df.select("trial_count", "keywords"))[1:] == expected


def test_every_trial_is_assigned_a_theme_even_without_text(
    spark, awkward_dir, tmp_path
):
    data_dir = registries.write(
        tmp_path, trials=[*load_trials(awkward_dir), {"trial_id": -1}]
    )
    themes = jobs.trial_theme_clusters(spark, data_dir).toPandas()
    assert themes.trial_count.sum() == 401 and themes.share.sum() == pytest.approx(1)


@pytest.mark.parametrize("name", get_topic_jobs("models"))
def test_empty_tables_produce_no_predictions(spark, empty_dir, name):
    result_df = get_topic_jobs("models")[name](spark, empty_dir)
    assert result_df.dropna().count() == 0
