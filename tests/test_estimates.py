"""Test that sketches, samples and confidence intervals stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import registries
from tests.brute_force import items, load_trials
from tests.comparison import assert_same_rows, collect_tuples
from trialmill.operators.frequency import find_heavy_hitters
from trialmill.plans.conditions.jobs import (
    approx_distinct_conditions,
    approx_frequent_conditions,
)
from trialmill.plans.durations import jobs as durations
from trialmill.plans.quality.jobs import stratified_trial_sample
from trialmill.plans.steps.jobs import with_duration_and_year


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def clean_rows(spark, data_dir):
    return with_duration_and_year(spark, data_dir).collect()


def test_approx_quantiles_are_within_one_percent_rank_error(
    spark, data_dir, clean_rows
):
    groups = defaultdict(list)
    for row in clean_rows:
        for measure in ("duration", "enrollment"):
            if row.start_date and row[measure] is not None:
                groups[row.start_date.year, measure].append(row[measure])
    actual = collect_tuples(
        durations.approx_duration_enrollment_quantiles(spark, data_dir)
    )
    expected_counts = [(*key, len(values)) for key, values in groups.items()]
    assert_same_rows([row[:3] for row in actual], expected_counts)
    for year, measure, _, *estimates in actual:
        values = np.array(groups[year, measure])
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                np.mean(values < estimate) <= p + 0.01
                and np.mean(values <= estimate) >= p - 0.01
            )


def test_approx_distinct_conditions_are_within_five_percent(
    spark, data_dir, clean_rows
):
    lists_by_year = defaultdict(list)
    for row in clean_rows:
        if row.start_date and items(row.conditions):
            lists_by_year[row.start_date.year].append(items(row.conditions))
    actual = sorted(collect_tuples(approx_distinct_conditions(spark, data_dir)))
    expected_counts = [(year, len(lists)) for year, lists in lists_by_year.items()]
    assert_same_rows([row[:2] for row in actual], expected_counts)
    seen = set()
    for year, _, yearly, cumulative in actual:
        conditions = set().union(*lists_by_year[year])
        seen |= conditions
        assert (yearly, cumulative) == pytest.approx(
            (len(conditions), len(seen)), rel=0.05, abs=2
        )


def assert_frequency_estimates(actual: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert {item for item, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for item, estimate, total_items in actual:
        assert total_items == total and counts[item] >= 0.001 * total
        assert abs(estimate - counts[item]) <= 0.0002 * total


def test_approx_frequent_conditions_have_no_false_negatives(
    spark, data_dir, clean_rows
):
    texts = [row.conditions for row in clean_rows if row.conditions is not None]
    counts = Counter(item for text in texts for item in text.split("|"))
    assert_frequency_estimates(
        collect_tuples(approx_frequent_conditions(spark, data_dir)), counts
    )


def test_heavy_hitters_are_retained_when_sketch_exceeds_capacity(spark):
    row_id = col("id")
    value = when(row_id % 3 == 0, -1).when(row_id % 1500 < 5, -2).otherwise(row_id)
    df = spark.range(300_000).select(value.cast("string").alias("value"))
    counts = Counter(
        str(-1 if n % 3 == 0 else -2 if n % 1500 < 5 else n) for n in range(300_000)
    )
    assert counts["-2"] == 0.002 * counts.total()
    assert_frequency_estimates(
        collect_tuples(find_heavy_hitters(df, "value", 0.002)), counts
    )


def test_strata_are_sampled_uniformly_and_proportionally(spark, data_dir):
    strata = defaultdict(list)
    samples = defaultdict(list)
    for trial in load_trials(data_dir):
        strata[trial["study_type"]].append(trial["trial_id"])
    for trial_id, stratum, size, weight in stratified_trial_sample(
        spark, data_dir
    ).collect():
        samples[stratum].append(trial_id)
        assert size == len(strata[stratum]) and weight == size / math.ceil(size / 50)
    for stratum, ids in strata.items():
        sample = samples[stratum]
        assert len(sample) == len(set(sample) & set(ids)) == math.ceil(len(ids) / 50)
        mean_rank = np.searchsorted(sorted(ids), sample).mean() / len(ids)
        assert abs(mean_rank - 0.5) <= 1 / math.sqrt(len(sample))


def test_sample_depends_on_seed_not_order_or_partitioning(
    spark, awkward_dir, tmp_path, request
):
    baseline = set(
        collect_tuples(stratified_trial_sample(spark, awkward_dir, one_in=3))
    )
    assert (
        set(
            collect_tuples(
                stratified_trial_sample(spark, awkward_dir, one_in=3, seed=1)
            )
        )
        != baseline
    )
    request.getfixturevalue("as_if_large")
    reordered_dir = registries.write(tmp_path, trials=load_trials(awkward_dir)[::-1])
    assert (
        set(collect_tuples(stratified_trial_sample(spark, reordered_dir, one_in=3)))
        == baseline
    )


def test_confidence_intervals_match_row_level_bootstrap(spark, data_dir, clean_rows):
    groups = defaultdict(list)
    for row in set(clean_rows):
        if row.duration is not None:
            groups[row.study_type].append(row.duration)
    actual = collect_tuples(durations.mean_duration_interval(spark, data_dir))
    expected = [
        (key, len(values), float(np.mean(values)))
        for key, values in groups.items()
        if values[99:]
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    rng = np.random.default_rng(1)
    for study_type, count, _, *interval in actual:
        values = np.sort(groups[study_type])
        means = [rng.choice(values, count).mean() for _ in range(10_000)]
        tolerance = 0.3 * values.std() / math.sqrt(count)
        assert interval == pytest.approx(
            np.quantile(means, [0.025, 0.975]), abs=tolerance
        )


def test_confidence_intervals_are_independent_of_partitioning(
    spark, awkward_dir, request
):
    baseline = collect_tuples(
        durations.mean_duration_interval(spark, awkward_dir, min_trials=5)
    )
    assert None in {row[0] for row in baseline}
    request.getfixturevalue("as_if_large")
    actual = collect_tuples(
        durations.mean_duration_interval(spark, awkward_dir, min_trials=5)
    )
    assert set(actual) == set(baseline)
