"""Tables registered in the session's catalog.

A registered table points to a folder of Parquet files.  To replace its rows, a complete new
folder is written first and the table is then pointed to it, so that a failed write leaves
the earlier rows readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from placepulse import schemas


def _quoted(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def _full_name(spark: SparkSession, name: str, database: str | None) -> str:
    # The database is always named, since a temporary view of the same name would come first.
    return f"{_quoted(database or spark.catalog.currentDatabase())}.{_quoted(name)}"


def register(df: DataFrame, name: str, folder: str, database: str | None = None) -> DataFrame:
    """Store ``df`` under ``folder`` with its declared types as table ``name``; return the table."""
    spark = df.sparkSession
    schema = schemas.INPUT_TABLES.get(name) or schemas.OUTPUT_TABLES.get(name)
    if schema is not None:
        df = schemas.conform(df, schema)
    path = f"{folder.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = _full_name(spark, name, database)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return registered(spark, name, database)


def registered(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read table ``name`` from the catalog."""
    return spark.table(_full_name(spark, name, database))
