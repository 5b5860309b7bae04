"""Dense 0-based row indexes without a single-task global sort.

Rows are ranked by a hash of their key.  The leading bits of the hash divide them into
buckets that are ranked on their own and shifted by the sizes of the buckets before, so
the index is the same for any number of buckets.  The table of bucket sizes has one row
for each bucket and is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order_cols: list[str], index_col: str = "idx",
                bucket_bits: int = 12, salt: str = "dense") -> DataFrame:
    """Add ``index_col``: a distinct integer 0..n-1 per row, fixed by the values of ``order_cols``.

    Rows with equal ``order_cols`` values must not repeat, or their order among themselves
    is arbitrary.  Choose ``bucket_bits`` so that a bucket's rows fit a task.
    """
    keys = [F.col(c) for c in order_cols]
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(salt), *keys))
    hashed = hashed.withColumn("_bucket", F.shiftright("_hash", 64 - bucket_bits))
    ranked = hashed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", *keys)) - 1)
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn(index_col, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_hash", "_bucket", "_rank", "_offset"))
