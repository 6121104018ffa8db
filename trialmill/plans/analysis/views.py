"""SQL views of the cleaned table and of every stage of the analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, year

from trialmill.functions.lists import split_list
from trialmill.functions.text import contains_keyword
from trialmill.operators.partitioning import union_all
from trialmill.plans.trials import (
    DATE_COLUMNS,
    DEFAULT_KEYWORD,
    cast_trial_columns,
    duration,
    has_status,
)
from trialmill.sources.views import publish_view


def publish_views(
    raw_df: DataFrame, prefix: str = "", keyword: str = DEFAULT_KEYWORD
) -> dict[str, str]:
    """Create or replace nine temporary views and return a mapping of base names to SQL names.

    The views store no data and do not modify their source. Their lineage is::

        cleaned -+- types
                 +- split_conditions -- exploded_conditions
                 +- dated ------------- with_duration
                 +- completed --------- with_keyword -- with_year
    """
    view_names = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        view_names[name] = prefix + name
        return publish_view(df, view_names[name])

    cleaned_df = publish("cleaned", cast_trial_columns(raw_df))
    publish("types", cleaned_df.select("study_type"))

    conditions_array = split_list("conditions").alias("conditions")
    conditions_df = publish("split_conditions", cleaned_df.select(conditions_array))
    publish(
        "exploded_conditions",
        conditions_df.select(explode("conditions").alias("condition")),
    )

    dated_trials = publish("dated", cleaned_df.dropna(subset=DATE_COLUMNS))
    publish("with_duration", dated_trials.select("*", duration()))

    completed_trials = publish(
        "completed", cleaned_df.filter(has_status()).dropna(subset="completion_date")
    )
    matching_trials = publish(
        "with_keyword", completed_trials.filter(contains_keyword("conditions", keyword))
    )
    publish("with_year", matching_trials.withColumn("year", year("completion_date")))
    return view_names


def count_view_rows(spark: SparkSession, view_names: Mapping[str, str]) -> DataFrame:
    """Count the rows in each view using SQL."""
    query = "SELECT :label AS view_name, count(*) AS row_count FROM IDENTIFIER(:view)"
    row_counts = (
        spark.sql(query, {"label": label, "view": view})
        for label, view in view_names.items()
    )
    return union_all(row_counts)
