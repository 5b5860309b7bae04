"""Loading the project's tables from a root folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.sources.tables import read_table, read_table_or_none


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reports")


def votes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "votes")


def weather_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_responses")


def weather_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_observations")


def weather_observations_or_none(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored observations, or None when the table does not exist yet."""
    return read_table_or_none(spark, root, "weather_observations")
