"""Test column expressions on edge cases. The malformed inputs are synthetic."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tests import brute_force
from trialmill.functions import dates, lists, numbers, text
from trialmill.functions.names import snake_case


def assert_maps(spark, column_fn, cases):
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


@pytest.mark.parametrize("ansi", [True, False])
def test_lenient_int_truncates_decimals_and_nulls_invalid_input(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {"\v 42\t\r\n\f": 42, "12.7": 12, "-12.7": -12, "+5.": 5, "-0.9": 0}
    boundaries = {"0" * 30 + "7": 7, "2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
    overflows = dict.fromkeys(["2147483648", "-2147483649"])
    invalid = dict.fromkeys(
        [None, "", ".5", "1e3", "1,200", "n/a", "- 1", "\xa01", "٤٢", "1\n2"]
    )
    assert_maps(spark, numbers.lenient_int, valid | boundaries | overflows | invalid)


def test_identifier_accepts_only_digits(spark):
    invalid = dict.fromkeys([None, "", " 7", "7\n", "-7", "+7", "7.0", "1" * 19])
    assert_maps(spark, numbers.identifier, {"007": 7, "9" * 18: 10**18 - 1} | invalid)


@pytest.mark.parametrize("ansi", [True, False])
def test_partial_date_accepts_only_iso_month_or_date(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "2021-03": date(2021, 3, 1),
        "2020-02-29": date(2020, 2, 29),
        "0001-01": date.min,
    }
    invalid = [
        "2021-02-29",
        "2021-13",
        "2021-00",
        "0000-01-01",
        None,
        "",
        "TBD",
        "15-03-2021",
    ]
    nonstandard = ["2021", "2021-3-5", "12021-03"]
    padded = [" 2021-03", "2021-03\n", "2021-03-15 x", "2021-03-15T00"]
    assert_maps(
        spark, dates.partial_date, valid | dict.fromkeys(invalid + nonstandard + padded)
    )


def assert_month_differences(spark, date_pairs):
    df = spark.createDataFrame(date_pairs, "a date, b date")
    result_df = df.select(
        "*", dates.whole_months("a", "b"), dates.whole_months("b", "a")
    )
    for start, end, forward, backward in result_df.collect():
        assert forward == -backward == brute_force.full_months_between(start, end), (
            start,
            end,
        )


def test_whole_months_handles_month_ends_and_dst_transitions(spark, configure):
    # Midnight on 2017-10-15 did not exist in this time zone because of a DST transition.
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    anchors = [
        date(2017, 10, 15),
        date(2017, 11, 15),
        date(2020, 1, 30),
        date(2020, 2, 29),
    ]
    days = [anchor + timedelta(offset) for anchor in anchors for offset in range(-2, 3)]
    assert_month_differences(spark, [(start, end) for start in days for end in days])


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.dates(), st.dates()), min_size=30, max_size=60))
def test_whole_months_matches_brute_force_for_arbitrary_dates(spark, date_pairs):
    assert_month_differences(spark, date_pairs)


def test_month_number_round_trips_to_month_start(spark):
    def round_trip(value):
        return dates.month_from_number(dates.month_number(value.cast("date")))

    cases = {
        "2020-12-31": date(2020, 12, 1),
        "2021-01-01": date(2021, 1, 1),
        None: None,
    }
    assert_maps(spark, round_trip, cases)


def test_split_list_preserves_items_and_uses_literal_delimiter(spark):
    assert_maps(
        spark, lists.split_list, {"A| a|A|": ["A", " a", "A", ""], "": [""], None: None}
    )
    assert_maps(
        spark, lambda value: lists.split_list(value, ".*"), {"a.b.*c": ["a.b", "c"]}
    )


def test_distinct_items_trims_only_spaces(spark):
    cases = {
        " A |a|| |b  c|\ta": ["a", "b  c", "\ta"],
        "|": [],
        "É\xa0": ["é\xa0"],
        None: None,
    }
    assert_maps(spark, lists.distinct_items, cases)


def test_contains_keyword_is_literal_and_case_insensitive(spark):
    cases = {"PRE50%_X": True, "50ab": False, "50%x": False, None: None}
    assert_maps(spark, lambda value: text.contains_keyword(value, "50%_x"), cases)


def test_words_extracts_alphanumeric_tokens(spark):
    cases = {
        "Grade_3, β-Linked 糖尿病": ["grade", "3", "β", "linked", "糖尿病"],
        "--": [],
        None: None,
    }
    assert_maps(spark, text.words, cases)


def test_shape_masks_ascii_letters_and_digits(spark):
    assert_maps(spark, text.shape, {"May 2021–é": "aaa 9999–é", "": "", None: None})


def test_split_label_value_splits_on_first_colon(spark):
    cases = {" A : b: c ": ["A", "b: c"], "plain": [None, "plain"], ":": ["", ""]}
    assert_maps(spark, lambda value: array(*text.split_label_value(value)), cases)


def test_header_names_become_snake_case():
    assert [snake_case(name) for name in ("Trial Id", " Dose (mg.) ")] == [
        "trial_id",
        "dose_mg",
    ]
