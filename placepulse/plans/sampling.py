"""Sampling and imputation jobs over the stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.operators import sampling as sm
from placepulse.plans import inputs
from placepulse.session import scratch_dir
from placepulse.sources.tables import read_table, write_table

DEFAULT_SEED = 42


def weighted_assignment(spark: SparkSession, root: str) -> DataFrame:
    return sm.weighted_assignment(inputs.reports(spark, root), DEFAULT_SEED)


def ordinal_noise(spark: SparkSession, root: str) -> DataFrame:
    return sm.ordinal_noise(inputs.reports(spark, root), DEFAULT_SEED)


def reviewer_assignment(spark: SparkSession, root: str) -> DataFrame:
    return sm.reviewer_assignment(inputs.reports(spark, root), inputs.users(spark, root),
                                  DEFAULT_SEED)


def bootstrap_replicates(spark: SparkSession, root: str) -> DataFrame:
    return sm.bootstrap_replicates(inputs.reports(spark, root))


def backfill_reports(spark: SparkSession, source_root: str, target_root: str,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Backfill missing positions and weekdays and store the reports under ``target_root``.

    Source and target may be the same folder; a rerun on the output changes nothing.
    """
    filled = sm.backfill_coordinates(inputs.reports(spark, source_root),
                                     inputs.locations(spark, source_root), seed)
    write_table(filled, target_root, "reports")
    return read_table(spark, target_root, "reports")


def report_coordinate_backfill(spark: SparkSession, root: str) -> DataFrame:
    return backfill_reports(spark, root, scratch_dir(spark, "coordinate_backfill"))
