"""Test that column-shifted rows are repaired or flagged, using deliberately corrupted synthetic studies."""

from itertools import product

import pytest

from tests import registries
from tests.comparison import collect_tuples
from trialmill.plans.quality.jobs import curated_trials
from trialmill.plans.quality.restoration import restore_shifted_records
from trialmill.sources.tables import (
    TEXT_COLUMNS,
    TRIAL_COLUMNS,
    read_table,
    read_trials,
)

CLEAN_ROW = [
    "Gout, a Pilot, Part Two, North",
    "COMPLETED",
    "We follow adults, young and old, for a year, and note every attack that any one of them has.",
    "Gout, Acute, Adult, Mild|Pain",
    "DRUG: Made-up, oral, daily, 5 mg",
    "North Lab, Inc., Unit 4, East",
    "West Clinic, Ward 1, Wing B, South",
    "120",
    "INDUSTRY",
    "INTERVENTIONAL",
    "Masking: NONE",
    "2019-03",
    "2020-06-30",
]
STUDY_TYPE_INDEX = TEXT_COLUMNS.index("study_type")


def registry(path, malformed_rows: list[list]) -> str:
    rows = [
        dict(zip(TRIAL_COLUMNS, [n, *fields]))
        for n, fields in enumerate([CLEAN_ROW, *malformed_rows])
    ]
    allowed_values = registries.generate_edge_case_tables()["allowed_values"]
    return registries.write(path, trials=rows * 2, allowed_values=allowed_values)


def run_repair(spark, path, malformed_rows: list[list]) -> list[tuple[list, int, bool]]:
    data_dir = registry(path, malformed_rows)
    allowed_values_df = read_table(spark, data_dir, "allowed_values")
    _, *results = sorted(
        restore_shifted_records(
            read_trials(spark, data_dir), allowed_values_df
        ).collect()
    )
    return [
        ([row[name] for name in TEXT_COLUMNS], row.shift, row.unrepaired)
        for row in results
    ]


def make_shifted_row(index: int, max_splits: int) -> list:
    return [
        *CLEAN_ROW[:index],
        *CLEAN_ROW[index].split(",", max_splits),
        *CLEAN_ROW[index + 1 :],
    ]


def test_field_split_on_commas_is_rejoined(spark, tmp_path, as_if_large):
    cases = [
        (index, n)
        for index, field in enumerate(CLEAN_ROW)
        if "," in field
        for n in (1, 2, 3)
    ]
    actual = run_repair(spark, tmp_path, [make_shifted_row(*case) for case in cases])
    assert actual == [
        (CLEAN_ROW[:-shift] + [None] * shift, shift, False) for _, shift in cases
    ]


def test_missing_field_becomes_null_in_correct_column(spark, tmp_path):
    actual = run_repair(
        spark,
        tmp_path,
        [CLEAN_ROW[:i] + CLEAN_ROW[i + 1 :] for i in range(STUDY_TYPE_INDEX)],
    )
    for index, (fields, shift, unrepaired) in enumerate(actual):
        assert (fields, shift) == (
            [*CLEAN_ROW[:index], None, *CLEAN_ROW[index + 1 :]],
            -1,
        )
        assert not unrepaired


@pytest.mark.parametrize("filler", [None, "junk"])
def test_extra_fields_are_removed_or_flagged(spark, tmp_path, filler):
    cases = list(product(range(STUDY_TYPE_INDEX + 1), (1, 2, 3)))
    actual = run_repair(
        spark,
        tmp_path,
        [CLEAN_ROW[:i] + [filler] * n + CLEAN_ROW[i:] for i, n in cases],
    )
    for (_, expected_shift), (fields, shift, unrepaired) in zip(
        cases, actual, strict=True
    ):
        expected = CLEAN_ROW[:-expected_shift] + [None] * expected_shift
        assert (
            shift == expected_shift
            and fields[STUDY_TYPE_INDEX:] == expected[STUDY_TYPE_INDEX:]
        )
        assert unrepaired if filler else fields == expected and not unrepaired


def test_ambiguous_sponsor_or_collaborator_is_flagged(spark, tmp_path):
    ((fields, _, unrepaired),) = run_repair(
        spark, tmp_path, [[*CLEAN_ROW[:5], "Unheard Of", *CLEAN_ROW[7:]]]
    )
    assert unrepaired and fields[5:7] == ["Unheard Of", None]


def test_repaired_row_is_detected_as_duplicate_registration(spark, tmp_path):
    distinct_row = ["Another", " completed", *CLEAN_ROW[2:8], "40", *CLEAN_ROW[9:]]
    curated_df = curated_trials(
        spark,
        registry(
            tmp_path, [make_shifted_row(0, 1), make_shifted_row(5, 1), distinct_row]
        ),
    )
    result_df = curated_df.select(
        "trial_id", "study_status", "funder_type", "enrollment", "registrations"
    )
    expected = [(0, "COMPLETED", "INDUSTRY", 120, 3), (3, "COMPLETED", None, 120, 1)]
    assert sorted(collect_tuples(result_df)) == expected


def test_curation_preserves_total_registration_count(
    spark, awkward_dir, empty_dir, as_if_large
):
    assert (
        sum(row.registrations for row in curated_trials(spark, awkward_dir).collect())
        == 400
    )
    assert curated_trials(spark, empty_dir).count() == 0
