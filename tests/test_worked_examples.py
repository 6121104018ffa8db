"""Hand-computed results that catch bugs shared by a job and its reference SQL.

All studies are synthetic test data.
"""

from datetime import date, datetime

import pytest

from tests import registries
from tests.comparison import assert_same_rows, collect_tuples
from trialmill.catalog import get_all_jobs
from trialmill.sources.tables import TRIAL_COLUMNS
from trialmill.storage.versioned import VersionedFolder


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def update(
    update_id: int, trial_id: int, day: str, status: str | None, **values: str
) -> dict:
    """Build an update record dated in 2025. A missing status makes it a delete."""
    posted_at = datetime.fromisoformat(f"2025-{day}")
    values |= {"change_type": "UPSERT" if status else "DELETE", "study_status": status}
    timestamps = {"posted_at": posted_at, "received_at": posted_at}
    return {"update_id": update_id, "trial_id": trial_id} | timestamps | values


def download(file_id: int, day: str, *trials: dict) -> dict:
    text = registries.csv_text(
        [[trial.get(name) for name in TRIAL_COLUMNS] for trial in trials]
    )
    fetched_at = datetime.fromisoformat(f"2025-{day}")
    return {
        "file_id": file_id,
        "file_name": "f.csv",
        "fetched_at": fetched_at,
        "csv_text": text,
    }


TRIALS = [
    base_fields | detail_fields
    for base_fields, detail_fields in zip(
        records(
            "trial_id study_status conditions interventions study_design",
            (1, "COMPLETED", "Gout|Diabetes", "DRUG: A|OTHER: Placebo", "Phase: 1"),
            (2, "RECRUITING", " gout|GOUT", "drug: a", "Phase: 2|Phase: 3"),
            (3, "RECRUITING", "Gout|", "DRUG: A|DRUG: B", "Masking: NONE| Phase: 3 "),
            (4, "COMPLETED", "Prediabetes", None, None),
        ),
        records(
            "study_title sponsor enrollment study_type start_date completion_date",
            ("One", "Lab", "10", "INTERVENTIONAL", "2020-01", "2020-03-31"),
            ("Two", " lab", "20.9", "INTERVENTIONAL", "2020-01-11", "2020-02-10"),
            ("Three", "Clinic", "n/a", "observational", "2020-02-10", "TBD"),
            ("one ", "LAB", "40", None, "2020-01-01", "2018-07"),
        ),
    )
]
UPDATES = [
    update(1, 2, "02-10", "COMPLETED", sponsor="LAB ", completion_date="2025-02"),
    update(2, 2, "02-01", "RECRUITING"),
    update(3, 2, "03-05", "COMPLETED", sponsor="Other", completion_date="2020-02-20"),
    update(4, 1, "02-03", "COMPLETED", sponsor="Lab", completion_date="2019-12-31"),
    update(5, 5, "02-02", "COMPLETED", sponsor="lab", completion_date="2025-02-04"),
    update(6, 5, "03-01", None),
    update(7, 3, "02-20", None),
]
DOWNLOADS = [
    download(
        1,
        "03-05",
        TRIALS[1] | {"study_title": "Two, renamed", "enrollment": "50"},
        TRIALS[2],
    ),
    download(2, "02-01", TRIALS[1] | {"study_title": "Outdated"}),
]

# Job name -> (columns to select, expected rows).
EXAMPLES = {
    "phase_progression": (
        "*",
        [("gout", 1, 1, 1, 10.0, 30.0), ("diabetes", 1, 0, 0, None, None)],
    ),
    "reporting_delay": ("*", [("lab", 2, 3.5, 3.5, 9)]),
    "download_drift": (
        "*",
        [
            ("study_status", 0.0, 0.0, 0.5),
            ("study_type", 0.25, 0.0, 1 / 6),
            ("funder_type", 1.0, 1.0, None),
            ("conditions", 0.0, 0.0, 0.4),
            ("interventions", 0.25, 0.0, 0.2),
            ("enrollment", 0.25, 0.5, 1.0),
            ("start_date", 0.0, 0.0, 0.5),
            ("completion_date", 0.25, 0.5, 1 / 3),
        ],
    ),
    "completion_date_slippage": ("*", [(2020, 2, 1, 1, 1, (10 - 91) / 2)]),
    "status_history": (
        "trial_id period_no state updates",
        [
            (1, 1, "COMPLETED", 1),
            (2, 1, "RECRUITING", 1),
            (2, 2, "COMPLETED", 2),
            (3, 1, "DELETED", 1),
            (5, 1, "COMPLETED", 1),
            (5, 2, "DELETED", 1),
        ],
    ),
    "status_counts_as_of": (
        "*",
        [(date(2025, 2, 1), "COMPLETED", 4), (date(2025, 3, 1), "COMPLETED", 3)],
    ),
    "top_interventions_by_kind": (
        "*",
        [("DRUG", "a", 1, 3), ("DRUG", "b", 2, 1), ("OTHER", "placebo", 1, 1)],
    ),
    "sponsor_portfolio": ("sponsor trial_count", [("lab", 3), ("clinic", 1)]),
    "duplicate_registrations": ("*", [(1, 1, 2), (4, 1, 2)]),
    "misaligned_record_audit": (
        "*",
        [("study_type", "observational", "spelling", 1, 3)],
    ),
    "keyword_trends": ("topic year", [("sugar", 2018), ("sugar", 2020)]),
    "condition_hierarchy_counts": (
        "term total_trials",
        [("Gout", 3), ("Diabetes", 1), ("Disease", 3)],
    ),
    "completed_diabetes_by_year": ("*", [(2020, 2), (2018, 1)]),
    "duration_distribution": ("*", [(18, 1), (2, 2), (0, 1)]),
    "mean_trial_duration": ("*", [(6.0, 5.5, 4)]),
    "study_type_status_shares": (
        "*",
        [
            ("type_status", "INTERVENTIONAL", "COMPLETED", 2, 40.0),
            ("type_status", "INTERVENTIONAL", "RECRUITING", 1, 20.0),
            ("type_status", "observational", "RECRUITING", 1, 20.0),
            ("type_status", None, "COMPLETED", 1, 20.0),
            ("type", "INTERVENTIONAL", None, 3, 60.0),
            ("type", "observational", None, 1, 20.0),
            ("type", None, None, 1, 20.0),
            ("status", None, "COMPLETED", 3, 60.0),
            ("status", None, "RECRUITING", 2, 40.0),
            ("all", None, None, 5, 100.0),
        ],
    ),
    "study_design_frequency": (
        "*",
        [
            *(("INTERVENTIONAL", "Phase", phase, 1, 0.5) for phase in "123"),
            ("observational", "Masking", "NONE", 1, 1.0),
            ("observational", "Phase", "3", 1, 1.0),
        ],
    ),
    "diabetes_trend_growth": (
        "*",
        [
            (2018, 1, None, None, 1.0, False),
            (2019, 0, -1, -1.0, 0.5, False),
            (2020, 2, 2, None, 1.0, True),
        ],
    ),
    "diabetes_start_cohorts": ("*", [(2020, 3, 3, 0, 0, 0.6)]),
    "active_trials_by_month": (
        "*",
        [
            (date(2020, 1, 1), 2, 0, 2),
            (date(2020, 2, 1), 0, 1, 2),
            (date(2020, 3, 1), 0, 1, 1),
        ],
    ),
    "competing_trials": (
        "*",
        [(1, "gout", 1, 0), (1, "diabetes", 0, 0), (2, "gout", 1, 1)],
    ),
    "conversion_losses": (
        "*",
        [("enrollment", "a/a", 1, 1, "n/a"), ("completion_date", "aaa", 1, 1, "TBD")],
    ),
    "trial_rule_violations": ("*", [(4, "reversed_dates")]),
    "condition_rollup": (
        "*",
        [(1, "Gout", 4, 3), (2, "Diabetes", 1, 1), (None, None, 1, 1)],
    ),
    "status_counts_from_view": ("*", [("COMPLETED", 3), ("RECRUITING", 2)]),
    "yearly_enrollment_from_views": ("*", [(2020, 2, 20), (2018, 1, 40)]),
    "trial_row_count": ("*", [(5,)]),
    "conforming_date_shares": (
        "*",
        [("start_date", 5, 5, 100), ("completion_date", 4, 5, 80)],
    ),
    "funder_type_counts": ("*", [(None, 5)]),
    "overall_means": ("*", [(5.5, 20.0)]),
    "top_interventions": (
        "*",
        [("DRUG: A", 3), ("OTHER: Placebo", 2), ("DRUG: B", 1), ("drug: a", 1)],
    ),
}

# Step name -> (column to check, expected value for each trial ID in the output).
STEPS = {
    "rows_with_status": ("study_status", {1: "COMPLETED", 4: "COMPLETED"}),
    "rows_with_keyword": ("conditions", {1: "Gout|Diabetes", 4: "Prediabetes"}),
    "completed_rows_with_date": (
        "completion_date",
        {1: date(2020, 3, 31), 4: date(2018, 7, 1)},
    ),
    "dated_rows": (
        "start_date",
        {1: date(2020, 1, 1), 2: date(2020, 1, 11), 4: date(2020, 1, 1)},
    ),
    "with_integer_enrollment": ("enrollment", {1: 10, 2: 20, 3: None, 4: 40}),
    "enrollment_numbers": ("enrolled", {1: 10, 2: 20, 3: None, 4: 40}),
    "with_duration_and_year": ("duration", {1: 2, 2: 0, 3: None, 4: 18}),
    "date_text_lengths": ("completion_date_length", {1: 10, 2: 10, 3: 3, 4: 7}),
    "assumed_start_days": ("first_day", {1: "2020-01-01"}),
    "start_date_precision": ("read_as", {1: "month", 2: "day", 3: "day", 4: "day"}),
    "exact_start_dates": (
        "exact_date",
        {1: None, 2: date(2020, 1, 11), 3: date(2020, 2, 10), 4: date(2020, 1, 1)},
    ),
    "missing_value_flags": ("no_completion_date", {1: 0, 2: 0, 3: 1, 4: 0}),
    "condition_list_outlines": (
        "last_item",
        {1: "Diabetes", 2: "GOUT", 3: "", 4: "Prediabetes"},
    ),
    "signed_durations": ("signed_months", {1: 2, 2: 0, 4: -18}),
    "absolute_durations": ("duration", {1: 2, 2: 0, 4: 18}),
    "durations_in_years": ("years", {1: 0.0, 2: 0.0, 4: 2.0}),
    "completion_years": ("year", {1: 2020, 2: 2020, 3: None, 4: 2018}),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return registries.write(
        tmp_path_factory.mktemp("worked"),
        trials=TRIALS + TRIALS[:1],
        trial_updates=UPDATES + UPDATES[:1],
        export_files=DOWNLOADS,
        allowed_values=registries.generate_edge_case_tables()["allowed_values"],
        watch_keywords=records(
            "keyword_id topic keyword", (1, "sugar", "DIABETES"), (2, "x", "%")
        ),
        condition_terms=records(
            "term_id term", (1, "Gout"), (2, "Diabetes"), (3, "Disease")
        ),
        term_links=records("term_id broader_id", (1, 3), (2, 3), (3, 3)),
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, data_dir, name):
    columns, expected = EXAMPLES[name]
    assert_same_rows(
        get_all_jobs()[name](spark, data_dir).select(*columns.split()).collect(),
        expected,
    )


@pytest.mark.parametrize("name", STEPS)
def test_step_returns_expected_values(spark, data_dir, name):
    column, expected = STEPS[name]
    actual = get_all_jobs()[name](spark, data_dir).select("trial_id", column).collect()
    assert_same_rows(actual, [*expected.items(), (1, expected[1])])


def test_top_interventions_excludes_conditions_with_too_few_trials(spark, tmp_path):
    trials = records(
        "trial_id conditions interventions",
        (1, "Gout|Flu", "D|C|B|A"),
        (2, "gout|Flu", " d|D"),
        (3, "GOUT |Flu", "d|c"),
        (4, "Gout|Flu", "|"),
        (5, "Gout", None),
    )
    input_dir = registries.write(tmp_path, trials=trials + trials[:1])
    assert_same_rows(
        get_all_jobs()["top_interventions_per_condition"](spark, input_dir).collect(),
        [("gout", "d", 1, 3, 0.6), ("gout", "c", 2, 2, 0.4), ("gout", "a", 3, 1, 0.2)],
    )


def test_fuzzy_match_picks_nearest_term_and_skips_synonyms_and_short_names(
    spark, tmp_path
):
    terms = [(1, "Asthma", ["Asthmas"]), (2, "Anemia", None), (3, "Anomia", None)]
    trial_conditions = [
        (1, "Astma|Asthmas|Athsma|Anamia"),
        (2, "ANAMIA |Anomias|Asthmatic"),
    ]
    input_dir = registries.write(
        tmp_path,
        trials=records("trial_id conditions", *trial_conditions),
        condition_terms=records("term_id term synonyms", *terms),
    )
    assert_same_rows(
        get_all_jobs()["condition_spelling_matches"](spark, input_dir)
        .drop("term")
        .collect(),
        [("athsma", 1, 2, 1), ("anamia", 2, 1, 2), ("anomias", 3, 1, 1)],
    )


def test_consolidate_registry_takes_each_column_from_latest_source(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        metrics = collect_tuples(
            get_all_jobs()["consolidate_registry"](spark, data_dir, tmp_path)
        )
        registry_df = VersionedFolder(spark, tmp_path).read("registry")
        assert tuple(registry_df.columns) == TRIAL_COLUMNS
        assert_same_rows(
            registry_df.select(
                "trial_id", "study_title", "sponsor", "enrollment"
            ).collect(),
            [
                (1, "One", "Lab", None),
                (2, "Two, renamed", "Other", None),
                (3, "Three", "Clinic", None),
                (4, "one ", "LAB", 40),
            ],
        )
    expected = {
        ("rows", "all", 4, 4),
        ("types", None, 1, 3),
        ("diabetes", "2020", 1, None),
    }
    assert expected < set(metrics)
