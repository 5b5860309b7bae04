"""Streaming jobs run over a table root: the table's Parquet files are the feed.

Each call uses a fresh output folder and checkpoint, processes everything
available, and returns the state table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.plans import inputs
from placepulse.session import scratch_dir
from placepulse.sources.tables import read_table
from placepulse.streaming import jobs


def feed_path(root: str, name: str) -> str:
    """Glob that matches table ``name`` under ``root`` whether it is one file or a folder."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def congestion_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "congestion_stream")
    jobs.congestion_summary_stream(
        spark, feed_path(root, "reports"), inputs.locations(spark, root),
        inputs.weather_observations_or_none(spark, root), f"{work}/out", f"{work}/checkpoint")
    return read_table(spark, f"{work}/out", "congestion_hourly_summary")


def trust_scores_stream(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "trust_stream")
    jobs.trust_scores_stream(
        spark, feed_path(root, "votes"), inputs.reports(spark, root), inputs.users(spark, root),
        f"{work}/out", f"{work}/checkpoint")
    return read_table(spark, f"{work}/out", "trust_scores", schema=None)


def weather_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "weather_stream")
    initial = inputs.weather_observations(spark, root)
    jobs.weather_stream_ingest(spark, feed_path(root, "weather_responses"), initial,
                               f"{work}/out", f"{work}/checkpoint")
    return jobs.current_observations(spark, f"{work}/out", initial)


def live_place_status(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "live_place_status")
    jobs.live_place_status(spark, feed_path(root, "reports"), feed_path(root, "votes"),
                           inputs.locations(spark, root), f"{work}/out", f"{work}/checkpoint")
    return read_table(spark, f"{work}/out", "live_place_status")
