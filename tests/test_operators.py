"""Test generic operators against reference computations on data with skewed keys."""

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, repeat, spark_partition_id

from tests import brute_force
from tests.comparison import assert_same_rows, collect_tuples
from trialmill import settings
from trialmill.operators.joins import lookup_join
from trialmill.operators.matching import find_keyword_matches, match_nearest_name
from trialmill.operators.profiling import profile_text_columns
from trialmill.operators.quantiles import compute_exact_quantiles, build_histogram
from trialmill.operators.running import collapse_runs, with_running_total


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("salted", [False, True])
def test_lookup_join_is_null_safe_and_loses_no_rows(spark, request, how, salted):
    if salted:
        request.getfixturevalue("as_if_large")
    rows = list(enumerate(["hot"] * 40 + [None] * 20 + ["cold", "unknown"]))
    lookup = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    joined_df = lookup_join(
        spark.createDataFrame(rows, "id int, key string"),
        spark.createDataFrame(list(lookup.items()), "key string, value int"),
        ["key"],
        how,
    )
    expected = {
        "inner": [(*row, lookup[row[1]]) for row in rows if row[1] in lookup],
        "left": [(*row, lookup.get(row[1])) for row in rows],
        "semi": [row for row in rows if row[1] in lookup],
        "anti": [row for row in rows if row[1] not in lookup],
    }
    assert_same_rows(joined_df.collect(), expected[how])


def test_lookup_join_salts_hot_key_when_broadcast_is_disabled(
    spark, as_if_large, configure
):
    configure(settings.ROWS_PER_TASK.key, 100)
    skewed_df = spark.range(4000).withColumn("key", greatest(col("id") - 3990, lit(0)))
    joined_df = lookup_join(skewed_df, spark.range(10).toDF("key"), ["key"])
    partition_sizes = Counter(collect_tuples(joined_df.select(spark_partition_id())))
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 2000


@pytest.mark.parametrize(
    "rows, width, is_broadcast", [(9, 9, True), (3e6, 0, False), (99, 1e6, False)]
)
def test_lookup_broadcast_depends_on_in_memory_size(
    spark, capsys, rows, width, is_broadcast
):
    constant_cols = [lit(1).alias("id"), repeat(lit("x"), int(width)).alias("text")]
    lookup_join(
        spark.range(5), spark.range(int(rows)).select(*constant_cols), ["id"]
    ).explain(True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_profile_distinguishes_long_values_with_common_prefix(spark):
    prefix = "😀" * 60
    values = [
        prefix + "c",
        prefix + "b",
        prefix + "b",
        prefix + "c",
        prefix + "a",
        None,
        " " * 70,
    ]
    df = spark.createDataFrame([(value,) for value in values], "note string")
    assert collect_tuples(profile_text_columns(df, ["note"])) == [
        ("note", 1, 1, 4, 61, 70, prefix + "b", 2)
    ]


def test_running_totals_carry_across_blocks(spark):
    amounts = [3, -1, 0, 7, 2, 2, 5]
    rows = [
        (key, i // 3, -i % 3, n) for key in ("a", None) for i, n in enumerate(amounts)
    ]
    df = spark.createDataFrame(rows, "key string, block int, place int, amount int")
    result_df = with_running_total(
        df, "so_far", col("amount"), ["key"], "block", ["place"], "all"
    )
    sorted_rows = sorted(row[1:] for row in rows[: len(amounts)])
    totals = list(accumulate(row[-1] for row in sorted_rows))
    expected = [
        (key, *row, n, 18) for key in ("a", None) for row, n in zip(sorted_rows, totals)
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("ranges", [1, 23])
def test_collapse_runs_is_independent_of_partitioning(
    spark, as_if_large, configure, ranges
):
    configure("spark.sql.shuffle.partitions", ranges)
    rng = random.Random(ranges)
    states = {
        1: ["a"],
        2: [None] * 60 + rng.choices(["a", "b", None], k=80) + ["b"] * 60,
        3: ["b"] * 30,
        **{key: rng.choices(["a", None], k=4) for key in range(4, 20)},
    }
    events, expected = [], []
    for key, history in states.items():
        events += [(key, pos // 3, pos, state) for pos, state in enumerate(history)]
        runs = [
            list(run) for _, run in groupby(enumerate(history), lambda event: event[1])
        ]
        run_starts = [(run[0][0] // 3, run[0][1]) for run in runs] + [(None, None)]
        for i, run in enumerate(runs):
            start_time, state = run_starts[i]
            expected.append(
                (key, i + 1, state, start_time, len(run), *run_starts[i + 1])
            )
    rng.shuffle(events)
    events_df = spark.createDataFrame(events, "key int, at int, id int, value string")
    assert_same_rows(
        collapse_runs(events_df, "key", "at", "id", "value").collect(), expected
    )


def test_quantiles_are_exact_over_full_integer_range(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.randrange(-(2**31), 2**31) for _ in range(200)] + [2**31 - 1] * 2,
        None: rng.choices([-1, 0, 65535, 65536], k=50),
        "one": [5],
        "two": [-(2**31), 2**31 - 1],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("none", None)], "k string, v int")
    histogram_df = build_histogram(df, ["k"], "v")
    probs = {"low": 0.0, "quarter": 0.25, "median": 0.5, "tail": 0.99, "high": 1.0}
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            *np.quantile(values, list(probs.values())).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(histogram_df, ["k"], "v", probs).collect(), expected
    )


def random_texts(rng: random.Random, count: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices("abé😀", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_nearest_name_matches_brute_force_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    texts = random_texts(rng, 400, 11)
    names = random_texts(rng, 60, 11)
    result_df = match_nearest_name(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        spark.createDataFrame(list(enumerate(names)), "number int, name string"),
        max_edits,
    )
    nearest = [
        (
            text,
            *min(
                (brute_force.edit_distance(text, name), i)
                for i, name in enumerate(names)
            ),
        )
        for text in texts
    ]
    assert_same_rows(
        result_df.collect(), [row for row in nearest if row[1] <= max_edits]
    )


@pytest.mark.parametrize("shortest", [0, 4])
def test_keywords_are_found_at_any_position(spark, shortest):
    rng = random.Random(shortest)
    texts = random_texts(rng, 200, 20)
    keywords = [word for word in random_texts(rng, 40, 6) if len(word) >= shortest]
    result_df = find_keyword_matches(
        spark.createDataFrame(
            [(text.upper(),) for text in texts] + [(None,)], "text string"
        ),
        "text",
        spark.createDataFrame([(word,) for word in keywords], "keyword string"),
    )
    expected = [
        (text.upper(), word)
        for text in texts
        for word in keywords
        if word and word in text
    ]
    assert_same_rows(result_df.distinct().collect(), expected)
