"""Reading a table of a relational database in parallel, split by ranges of an integer key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_ranges(key: str, low: int | None, high: int | None, parts: int) -> list[str]:
    """Conditions of which every row meets exactly one, whatever its key.

    The range from ``low`` to ``high`` is cut evenly.  The first condition also takes smaller keys
    and null, the last one larger keys: rows may have been added since the bounds were read.
    """
    if low is None or high is None or parts < 2:
        return [f"({key} IS NULL OR {key} IS NOT NULL)"]
    cuts = sorted({low + (high - low + 1) * k // parts for k in range(1, parts)} - {low})
    if not cuts:
        return key_ranges(key, None, None, 1)
    inner = [f"({key} >= {a} AND {key} < {b})" for a, b in zip(cuts, cuts[1:], strict=False)]
    return [f"({key} < {cuts[0]} OR {key} IS NULL)", *inner, f"({key} >= {cuts[-1]})"]


def read_database_table(spark: SparkSession, url: str, table: str, key: str, parts: int,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC with one query for each range of ``key``; filters and columns reach the database."""
    bounds = spark.read.jdbc(url, table, properties=properties).agg(F.min(key), F.max(key)).first()
    return spark.read.jdbc(url, table, predicates=key_ranges(key, *bounds, parts), properties=properties)
