"""Test the core analysis on twelve records with hand-calculated expected results."""

import pytest
from pyspark.sql.functions import col

from tests import registries
from tests.comparison import collect_tuples
from trialmill.operators.profiling import conformance, count_nulls
from trialmill.plans.analysis import jobs, views
from trialmill.plans.analysis.report import analyse_export
from trialmill.sources.tables import TRIAL_COLUMNS, read_trials

# Synthetic records: type, status, conditions, interventions, enrollment, start and completion dates.
RECORDS = [
    (
        "I",
        "COMPLETED",
        "Type 2 Diabetes|Obesity",
        "A|B",
        "120",
        "2017-01-15",
        "2019-01-15",
    ),
    ("I", "COMPLETED", "Prediabetes", "A", "40", "2018-03", "2019-09"),
    ("O", "COMPLETED", "DIABETES|Type 2 Diabetes", None, "n/a", None, "2020-06-30"),
    ("I", "RECRUITING", "Type 2 Diabetes", "C", "12.7", "2021-05-10", None),
    ("I", "Completed", "Type 2 Diabetes", "C", "15", "2020-01-31", "2020-02-29"),
    ("O", "COMPLETED", "Diabetic Foot", None, None, "2020-06-01", "2020-01-01"),
    (
        "I",
        "COMPLETED",
        "Healthy|Healthy",
        "pump, portable",
        "8",
        "2020-01-15",
        "2020-02-14",
    ),
    ("I", "TERMINATED", "Healthy|", "two\nlines", "0", "2021-02-29", "2022-01"),
    (None, "COMPLETED", None, None, "2147483648", "UNKNOWN", "2021-13"),
    ("France", "COMPLETED", "healthy", '"usual", care', "30", "2021-3-5", "2022-03-05"),
    ("O", "COMPLETED", "Obesity|diabetes", "A", "55", "2015-07-20", "TBD"),
    ("I", "COMPLETED", "Healthy", "D", "200", "2010-01", "2012-05-01"),
]
COLUMN_NAMES = "study_type study_status conditions interventions enrollment start_date completion_date"
TRIALS = [
    dict(zip(COLUMN_NAMES.split(), row), trial_id=number)
    for number, row in enumerate(RECORDS, 1)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return registries.write(tmp_path_factory.mktemp("twelve"), trials=TRIALS)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "studies.csv"
    path.write_text(
        registries.csv_text([list(map(row.get, TRIAL_COLUMNS)) for row in TRIALS])
    )
    sections = {}
    for section, label, value in analyse_export(
        spark, path, view="twelve_trials"
    ).collect():
        sections.setdefault(section, {})[label] = value
    return sections


def test_multiline_record_counts_as_one_row(report):
    assert report["rows"] == {"all": 12}


def test_conformance_checks_format_and_includes_nulls_in_total(report):
    assert report["conformance"] == {"start_date": 75, "completion_date": 83}


def test_failed_casts_count_as_nulls(report):
    assert [report["nulls"][name] for name in COLUMN_NAMES.split()] == [
        1,
        0,
        1,
        3,
        3,
        4,
        3,
    ]


def test_type_counts_include_null_and_invalid_values(report):
    assert report["types"] == {"I": 7, "O": 3, "France": 1, None: 1}


def test_conditions_are_counted_without_normalisation(report):
    rare = dict.fromkeys(
        ["", "DIABETES", "Diabetic Foot", "Prediabetes", "diabetes", "healthy"], 1
    )
    assert (
        report["conditions"]
        == {"Healthy": 4, "Type 2 Diabetes": 4, "Obesity": 2} | rare
    )


def test_durations_include_reversed_dates_and_mean_rounds_half_up(report):
    assert report["durations"] == {"28": 1, "24": 1, "18": 1, "5": 1, "0": 2}
    assert report["mean_duration"] == {"months": 13}


def test_trend_matches_exact_status_and_case_insensitive_keyword(report):
    assert report["diabetes"] == {"2020": 1, "2019": 2}


def test_cleaned_rows_are_registered_as_view(spark, report):
    assert spark.sql("SELECT sum(enrollment) FROM twelve_trials").first()[0] == 480


def test_trend_accepts_custom_keyword_and_status(spark, data_dir):
    trend_df = jobs.yearly_condition_trend(
        spark, data_dir, keyword="HEALTH", status="TERMINATED"
    )
    assert collect_tuples(trend_df) == [(2022, 1)]


def test_republishing_replaces_only_views_with_same_prefix(spark, data_dir):
    raw_df = read_trials(spark, data_dir)
    views.publish_views(raw_df, "kept_")
    views.publish_views(raw_df, "redone_")
    view_names = views.publish_views(raw_df.filter(col("trial_id") == 1), "redone_")
    assert len(view_names) == 9
    assert collect_tuples(spark.sql("SELECT trial_id, year FROM redone_with_year")) == [
        (1, 2019)
    ]
    assert spark.table("kept_with_year").count() == 3


@pytest.mark.parametrize("matching, pct", [(1, 12), (3, 38)])
def test_percentages_round_half_to_even(spark, matching, pct):
    df = spark.createDataFrame(
        [("a",)] * matching + [(None,)] * (8 - matching), ["Odd. `name`"]
    )
    assert conformance(df, df.columns, {"letter": "a"}).first()["pct"] == pct
    assert count_nulls(df).first().asDict() == {"Odd. `name`": 8 - matching}
