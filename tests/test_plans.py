"""Test that physical plans retain the optimizations the jobs need to scale."""

import re

import pytest

from trialmill.catalog import get_all_jobs
from trialmill.operators import profiling
from trialmill.plans.ingest.downloads import parse_and_validate_records
from trialmill.sources.tables import read_table

JOBS = get_all_jobs()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name: str) -> str:
        JOBS[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, columns",
    {
        "study_type_frequency": "study_type",
        "top_conditions": "conditions",
        "date_format_conformance": "start_date completion_date",
        "mean_trial_duration": "start_date completion_date",
        "duration_distribution": "start_date completion_date",
        "completed_diabetes_by_year": "study_status conditions completion_date",
        "mean_duration_sensitivity": "study_status start_date completion_date",
        "sponsor_portfolio": "trial_id study_status conditions sponsor enrollment",
    }.items(),
)
def test_plan_has_single_column_pruned_scan_and_no_python_udfs(plan_of, name, columns):
    plan = plan_of(name)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert "Python" not in plan and "Join" not in plan


def test_status_filter_is_pushed_down(plan_of):
    assert "EqualTo(study_status,COMPLETED)" in plan_of("completed_diabetes_by_year")


@pytest.mark.parametrize("name", ["clean_trials", "load_registry_csv"])
def test_loading_and_cleaning_do_not_shuffle(plan_of, name):
    assert steps(plan_of(name), "Exchange") == 0


def test_csv_records_are_parsed_once(plan_of):
    assert plan_of("load_registry_csv").count("from_csv") == 1


def test_quarantine_splits_and_validates_each_file_once(spark, sample_dir, capsys):
    parse_and_validate_records(read_table(spark, sample_dir, "export_files")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert [plan.count(call) for call in ("regexp_extract_all", "regexp_replace")] == [
        1,
        1,
    ]
    assert plan.count("from_csv") == 1 and steps(plan, "Exchange") == 0


def test_profile_does_not_use_full_text_as_shuffle_key(spark, sample_dir, plan_of):
    profiling._compute_text_stats(
        read_table(spark, sample_dir, "trials"), ["brief_summary"]
    ).explain()
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", plan_of("column_profile"))
    assert shuffle_keys and not any(re.search(r"\bvalue#", key) for key in shuffle_keys)


def test_top_conditions_avoids_global_sort(plan_of):
    plan = plan_of("top_conditions")
    assert steps(plan, "TakeOrderedAndProject") == 1 and steps(plan, "Sort") == 0


@pytest.mark.parametrize(
    "name", ["top_interventions_by_kind", "completion_date_slippage"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "keyword_trends",
        "condition_rollup",
        "condition_spelling_matches",
        "competing_trials",
    ],
)
def test_matching_uses_equi_joins_without_requiring_broadcast(
    plan_of, as_if_large, name
):
    plan = plan_of(name)
    assert "CartesianProduct" not in plan and "Broadcast" not in plan
