"""Ordinary least squares regression of trial duration."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    inline,
    lit,
    log1p,
    struct,
    year,
)

from trialmill.functions.numbers import null_if_negative
from trialmill.operators.partitioning import create_single_row_df
from trialmill.plans.trials import duration, deduplicate_trials

_BASE_YEAR = 2000


def fit_duration_regression(trials: DataFrame) -> DataFrame:
    """Regress ln(1 + duration) on start year, enrollment, type and funder of cleaned trials."""
    variables = {
        "start_year": year("start_date") - _BASE_YEAR,
        "log_enrollment": log1p(null_if_negative(col("enrollment"))),
        "interventional": col("study_type").eqNullSafe("INTERVENTIONAL"),
        "industry": col("funder_type").eqNullSafe("INDUSTRY"),
        "log_duration": log1p(duration()),
    }
    numeric_columns = (
        value.cast("double").alias(name) for name, value in variables.items()
    )
    coefficients_df = fit_least_squares(
        deduplicate_trials(trials, *numeric_columns).dropna().drop("trial_id"),
        "log_duration",
    )
    return coefficients_df.withColumnRenamed("row_count", "trial_count")


def fit_least_squares(df: DataFrame, target: str) -> DataFrame:
    """Regress the target on all other columns, returning a row per ``feature`` and the intercept.

    Coefficients are derived from means and covariances computed in a single aggregation. If the
    features are collinear, the minimum-norm solution is returned.
    """
    features = [name for name in df.columns if name != target]
    columns = [*features, target]
    count, means, covariances = df.agg(
        F.count("*"),
        array(*map(avg, columns)),
        array(
            *(
                array(*(covar_pop(feature, name) for name in columns))
                for feature in features
            )
        ),
    ).first()
    coefficients = [None] * len(columns)
    if count:
        cov_matrix = np.array(covariances)
        slopes = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1])[0]
        coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
    terms = (
        struct(
            lit(name).alias("feature"), lit(value).cast("double").alias("coefficient")
        )
        for name, value in zip(["intercept", *features], coefficients)
    )
    row_count = lit(count).cast("bigint").alias("row_count")
    return create_single_row_df(df.sparkSession).select(
        inline(array(*terms)), row_count
    )
