"""Read the input tables with their declared schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  The schema is
given explicitly so no inference pass runs over the files, and the explicit
column order survives partitioned layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.schemas import INPUT_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; columns come back in schema order."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.names)


def fetch_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetch_runs")


def catalogue_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalogue_snapshots")


def weather_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_responses")


def country_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "country_dimension")


def daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_weather")
