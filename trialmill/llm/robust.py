"""Robust Mahalanobis distances per group, using minimum covariance determinant (MCD) estimates.

The estimate is the mean and covariance of a group's support set, its most concentrated subset of
rows. It is found by concentration steps (C-steps), each of which refits on the rows nearest to the
previous estimate. C-steps can converge to a local optimum, so several initializations are tried and
only the best is refined (Rousseeuw and Van Driessen, 1999). Each step is one aggregation over all
groups: moments are summed per narrow distance bucket, and the nearest buckets are then combined. No
group is ever sorted or collected, and only built-in Spark expressions are used.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    pmod,
    rint,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from trialmill.operators.joins import prepare_lookup_join
from trialmill.storage.scratch import materialize_with_size

_log = logging.getLogger(__name__)

# Values are quantized to multiples of 1 / _GRID. This bounds the aggregation state of an exact
# median and makes sums exact, so they do not depend on row order.
_GRID = 1024

# Buckets per unit of log(1 + squared distance). The bucket at the support boundary is prorated.
_BANDS = 32

# Number of C-steps run for every initialization before the best is selected.
_TRIAL_STEPS = 2


def with_robust_distance(
    df: DataFrame,
    group_columns: Sequence[str],
    features: Mapping[str, float],
    fit_condition: Column,
    support: float = 0.75,
    min_rows: int = 30,
    starts: int = 8,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Add ``distance``, each row's squared Mahalanobis distance under its group's MCD estimate.

    ``features`` maps non-null columns to a regularizing standard deviation, so that a feature that
    is constant in the support set does not make every other value an outlier. The support set is the
    fraction ``support`` of the group's rows that satisfy ``fit_condition``. Null is a valid group
    key. A group with fewer than ``min_rows`` such rows falls back to the estimate pooled over the
    last of ``group_columns``; if that also has too few rows, the distance is null.

    Of the ``starts`` initializations, one is a ball around the medians and the rest are small
    hash-based samples. Iteration stops when no group's log determinant decreases by more than
    ``tolerance``. A warning is logged if the estimates do not converge within ``max_steps``.
    """
    keys = [*group_columns, "pooled"]
    feature_names = list(features)
    points = df.filter(fit_condition).select(
        *group_columns,
        explode(array(lit(False), lit(True))).alias("pooled"),
        # Lets a salted join distinguish rows with equal features, such as a large set of duplicates.
        xxhash64(*df.columns).alias("origin"),
        *((rint(col(name) * _GRID) / _GRID).alias(name) for name in feature_names),
    )
    points = points.withColumn(
        group_columns[-1], when(~col("pooled"), col(group_columns[-1]))
    )
    distance = _squared_distance(feature_names)

    def refit(
        estimates: DataFrame, size: int, rank_by: Column, support_size: Column
    ) -> tuple[DataFrame, int]:
        scored = prepare_lookup_join(points, keys, size)(estimates).withColumn(
            "distance", rank_by
        )
        refitted = _concentration_step(
            scored, [*keys, "start"], features, support_size, support
        )
        return materialize_with_size(refitted)

    support_size = ceil(col("n") * support)
    is_median_start = col("start") == 0
    sample_rank = pmod(xxhash64("start", *feature_names), "n")
    estimates, size = materialize_with_size(
        _initial_estimates(points, keys, features, min_rows, starts)
    )
    estimates, size = refit(
        estimates,
        size,
        when(is_median_start, distance).otherwise(sample_rank),
        when(is_median_start, support_size).otherwise(
            least(support_size, lit(len(feature_names) + 1))
        ),
    )
    for step in range(1, max_steps + 1):
        estimates, size = refit(estimates, size, distance, support_size)
        if step == min(_TRIAL_STEPS, max_steps):
            rank = row_number().over(
                Window.partitionBy(*keys).orderBy("log_det", "start")
            )
            estimates = (
                estimates.withColumn("place", rank)
                .filter(col("place") == 1)
                .drop("place")
            )
        if step >= _TRIAL_STEPS and estimates.filter(col("gain") > tolerance).isEmpty():
            break
    else:
        _log.warning("Covariance estimates still improved after %d steps", max_steps)

    result = df.withColumn("distance", lit(None).cast("double"))
    for pooled, join_keys in ((False, group_columns), (True, group_columns[:-1])):
        level_estimates = estimates.filter(col("pooled") == pooled).select(
            *join_keys, "centre", "precision"
        )
        result = prepare_lookup_join(result, join_keys, size, "left")(level_estimates)
        result = result.withColumn("distance", coalesce("distance", distance))
        result = result.drop("centre", "precision")
    return result


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, computed by bisection."""
    low, high = 0.0, 10.0 * dof + 200
    for _ in range(60):
        middle = (low + high) / 2
        is_below = _chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(int(x) + 100))
    return sum(
        math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in powers
    )


def _squared_distance(feature_names: list[str]) -> Column:
    deltas = [f"(`{name}` - centre[{i}])" for i, name in enumerate(feature_names)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * len(feature_names) + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in combinations_with_replacement(range(len(feature_names)), 2)
    )
    return expr(" + ".join(terms))


def _initial_estimates(
    points: DataFrame,
    keys: list[str],
    features: Mapping[str, float],
    min_rows: int,
    starts: int,
) -> DataFrame:
    """Return the row count ``n``, medians and a diagonal precision matrix per group and ``start``."""
    precision = [(a == b) / features[a] ** 2 for a in features for b in features]
    centre = array(*map(median, features))
    return (
        points.groupBy(*keys)
        .agg(count("*").alias("n"), centre.alias("centre"))
        .filter(col("n") >= min_rows)
        .withColumns({"precision": lit(precision), "log_det": lit(math.inf)})
        .withColumn("start", explode(sequence(lit(0), lit(starts - 1))))
    )


def _concentration_step(
    scored: DataFrame,
    keys: list[str],
    features: Mapping[str, float],
    support_size: Column,
    support: float,
) -> DataFrame:
    """Refit each group on its ``support_size`` nearest rows.

    The ``gain`` column holds the decrease in log determinant.
    """
    quoted_names = [f"`{name}`" for name in features]
    dims = range(len(features))
    moments = {f"m{i}": quoted_names[i] for i in dims} | {
        f"m{i}_{j}": f"{quoted_names[i]} * {quoted_names[j]}"
        for i, j in combinations_with_replacement(dims, 2)
    }
    group_columns = [*keys, "n", "log_det"]
    buckets = scored.groupBy(
        *group_columns, floor(_BANDS * log1p("distance")).alias("band")
    ).agg(
        count("*").alias("rows"),
        *(expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )
    n_preceding = F.sum("rows").over(Window.partitionBy(*keys).orderBy("band")) - col(
        "rows"
    )
    n_included = greatest(lit(0), least(col("rows"), support_size - n_preceding))
    means = (
        buckets.withColumn("weight", n_included / col("rows") / support_size)
        .groupBy(*group_columns)
        .agg(*(expr(f"sum(weight * {name}) AS {name}") for name in moments))
    )
    # The support set underestimates the covariance of a normal distribution by this factor.
    consistency_factor = support / _chi_square_cdf(
        chi_square_quantile(support, len(dims)), len(dims) + 2
    )
    covariance = ", ".join(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {(i == j) * added_std**2}D"
        for i, added_std in enumerate(features.values())
        for j in dims
    )
    estimates = means.select(
        *group_columns,
        array(*(f"m{i}" for i in dims)).alias("centre"),
        _invert_matrix(expr(f"array({covariance})"), len(dims)).alias("new"),
    )
    gain = col("log_det") - col("new.log_det")
    precision = col("new.cells").alias("precision")
    return estimates.select(
        *keys, "n", "centre", precision, "new.log_det", gain.alias("gain")
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a row-major positive definite matrix by Gauss-Jordan elimination.

    Return a struct of the inverse's ``cells`` and the input matrix's ``log_det``.
    """

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["cells"]
        pivot = cells[k * size + k]

        def update_cell(cell: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            pivot_row_value = (
                when(column == k, 1.0).otherwise(cells[k * size + column]) / pivot
            )
            reduced_value = (
                when(column == k, 0.0).otherwise(cell)
                - cells[row * size + k] * pivot_row_value
            )
            return when(row == k, pivot_row_value).otherwise(reduced_value)

        log_det = state["log_det"] + log(pivot)
        return struct(
            transform(cells, update_cell).alias("cells"), log_det.alias("log_det")
        )

    initial_state = struct(matrix.alias("cells"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, eliminate)
