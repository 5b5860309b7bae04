"""Connected components of a stored edge table, and runs of equal keys in sorted partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.session import stored


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``): the smallest node it can reach.

    Alternates two steps until nothing changes: link the larger neighbours of a node
    to its smallest one, then its smaller neighbours.  Rows never outnumber the edges.
    """
    def pull(pairs: DataFrame, larger: bool) -> DataFrame:
        low = pairs.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
        joined = pairs.join(low, "a")
        moved = joined.filter("b > a") if larger else joined
        return moved.select(F.greatest("b", "_low").alias("a"), F.least("b", "_low").alias("b"))

    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "components")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = pull(both, True).filter("a > b").distinct()
        # Every node also keeps a link to the root of its smaller neighbours.
        low = large.groupBy("a").agg(F.min("b").alias("_low"))
        small = large.join(low, "a")
        pairs = stored(small.select("a", F.col("_low").alias("b")).union(
            small.filter("b > _low").select(F.col("b").alias("a"), F.col("_low").alias("b"))).distinct(), "components")
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return pairs.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node").union(
                pairs.select("b", "b").distinct())
        before = state


def runs(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows of equal ``column`` from batches sorted by it, one table at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(column)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def whole_runs(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Batches sorted by an integer ``column``, cut anew so that no table ends within a run of equal values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(column).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
