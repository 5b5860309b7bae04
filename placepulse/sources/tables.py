"""Reading and writing the project's tables as Parquet, CSV export and checks.

A delivered table lives at ``<root>/<name>.parquet`` or ``<root>/<name>``, a file or a
folder of part files.  These jobs never change it: each write adds a version next to it
(see ``placepulse.sources.versions``), of the whole table or of the parts that changed.  A
failed write so leaves the table as it was, and a job may replace a table it reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placepulse import schemas
from placepulse.sources import versions


MOST_CHANGES = 20


def _try_read(spark: SparkSession, path: str, schema: T.StructType | None):
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_table_or_none(spark: SparkSession, root: str, name: str,
                       schema: T.StructType | None = None) -> DataFrame | None:
    """Read table ``name`` under ``root`` with its declared schema, or None if absent."""
    if schema is None:
        schema = schemas.INPUT_TABLES.get(name) or schemas.OUTPUT_TABLES.get(name)
    return read_state(spark, root, name, versions.current(spark, root, name), schema)


def read_state(spark: SparkSession, root: str, name: str, state: versions.State,
               schema: T.StructType | None = None) -> DataFrame | None:
    """Read table ``name`` as ``state`` has it."""
    root, base = root.rstrip("/"), None
    for path in [state.base] if state.base else [f"{root}/{name}.parquet", f"{root}/{name}"]:
        base = _try_read(spark, path, schema)
        if base is not None:
            break
    reader = spark.read if schema is None else spark.read.schema(schema)
    if state.rows:
        return _with_newest_rows(base, [reader.parquet(path) for path in state.rows], state.key)
    if not state.parts:
        return base
    parts = reader.parquet(*sorted(state.parts.values()))
    if base is None:
        return parts
    replaced = F.col(state.by).cast("string").isin(*state.parts)
    return base.filter(~F.coalesce(replaced, F.lit(False))).unionByName(parts)


def _with_newest_rows(base: DataFrame | None, changes: list[DataFrame], key: str) -> DataFrame:
    newest = changes[0]
    if len(changes) > 1:
        row = F.struct(*newest.columns)
        every = reduce(DataFrame.unionByName, [c.withColumn("_turn", F.lit(n)) for n, c in enumerate(changes)])
        newest = every.groupBy(F.col(key).alias("_key")).agg(F.max_by(row, "_turn").alias("_row")).select("_row.*")
    return newest if base is None else base.join(newest.select(key), key, "left_anti").select(*newest.columns).unionByName(newest)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema; fail if absent."""
    df = read_table_or_none(spark, root, name, schema)
    if df is None:
        raise FileNotFoundError(f"table {name!r} not found under {root}")
    return df


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when table ``name`` can be read under ``root``."""
    return read_table_or_none(spark, root, name) is not None


def write_table(df: DataFrame, root: str, name: str,
                schema: T.StructType | None = None, partition_by=None) -> str:
    """Cast ``df`` to the declared schema and replace table ``name`` under ``root``.

    Readers see the new rows once all of them are written.  Returns the path written.
    """
    if schema is None:
        schema = schemas.INPUT_TABLES.get(name) or schemas.OUTPUT_TABLES.get(name)
    if schema is not None:
        df = schemas.conform(df, schema)
    path = versions.new_path(df.sparkSession, root, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_parts(df: DataFrame, root: str, name: str, by: str) -> str:
    """Put the rows of ``df`` in place of all rows of table ``name`` that share a value of ``by`` with them.

    All other rows, and the files that hold them, stay as they are.  ``by`` must not be null.
    A table is divided by one column until it is next written whole.
    """
    spark = df.sparkSession
    state = versions.current(spark, root, name)
    if (state.by or state.key or by) != by:
        raise ValueError(f"table {name!r} is divided by {state.by or state.key}, not by {by}")
    schema = schemas.INPUT_TABLES.get(name) or schemas.OUTPUT_TABLES.get(name)
    if schema is not None:
        df = schemas.conform(df, schema)
    path = versions.new_path(spark, root, name, f"-{by}")
    value = F.coalesce(F.col(by).cast("string"), F.raise_error(F.lit(f"{by} is null")))
    marked = df.withColumn("part", F.concat(F.lit("v"), value))
    marked.hint("rebalance", "part").write.partitionBy("part").parquet(path)
    return path


def replace_rows(df: DataFrame, root: str, name: str, key: str, most: int = MOST_CHANGES) -> str:
    """Put the rows of ``df`` in place of those of table ``name`` with the same ``key``, or add them.

    Only these rows are written.  ``key`` is unique and never null.  After ``most`` such changes
    the table is written whole, so that readers have few to bring together.
    """
    spark = df.sparkSession
    state = versions.current(spark, root, name)
    if (state.key or state.by or key) != key:
        raise ValueError(f"rows of table {name!r} are replaced by {state.key or state.by}, not by {key}")
    if len(state.rows) >= most:
        schema = schemas.INPUT_TABLES.get(name) or schemas.OUTPUT_TABLES.get(name)
        return write_table(_with_newest_rows(read_state(spark, root, name, state, schema), [df], key), root, name)
    path = versions.new_path(spark, root, name, f"+{key}")
    df.write.parquet(path)
    return path


def flatten_points(df: DataFrame) -> DataFrame:
    """Replace each ``struct<lon, lat>`` column by ``<column>_lon`` and ``<column>_lat``."""
    cols = []
    for field in df.schema.fields:
        dt = field.dataType
        if isinstance(dt, T.StructType) and [f.name for f in dt.fields] == ["lon", "lat"]:
            cols.append(F.col(field.name)["lon"].alias(f"{field.name}_lon"))
            cols.append(F.col(field.name)["lat"].alias(f"{field.name}_lat"))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


# Empty text is written quoted ("") and NULL as an empty field, so the two stay
# apart; values keep their spaces, and quotes are doubled as in RFC 4180.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Reading back: only an unquoted empty field is NULL (the marker below never
# occurs in text), while a quoted "" is the empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of headed CSV part files."""
    flatten_points(df).write.options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with the flattened ``schema``."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def flat_schema(schema: T.StructType) -> T.StructType:
    """The schema ``flatten_points`` produces from ``schema``."""
    fields = []
    for f in schema.fields:
        dt = f.dataType
        if isinstance(dt, T.StructType) and [x.name for x in dt.fields] == ["lon", "lat"]:
            fields.append(T.StructField(f"{f.name}_lon", T.DoubleType()))
            fields.append(T.StructField(f"{f.name}_lat", T.DoubleType()))
        else:
            fields.append(T.StructField(f.name, dt))
    return T.StructType(fields)
