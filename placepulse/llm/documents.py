"""The corpus tables: where they lie under a root folder and how they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """Table ``name`` of the corpus under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int):
    """True for rows whose ``crc32`` of ``key`` as text leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
