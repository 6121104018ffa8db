"""Register DataFrames and SQL queries as temporary views."""

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view from a DataFrame and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def define_view(
    spark: SparkSession, name: str, query: str, **parameters: object
) -> DataFrame:
    """Register a SQL query as a temporary view, binding ``:marker`` placeholders by name."""
    return publish_view(spark.sql(query, args=parameters), name)
