"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed random point, the hash of its id.  A source that needs
two and a third times its own words takes every document twice and, once more,
those whose point lies under a threshold.  The threshold comes from a histogram of
words by source and leading hash bits; only the bucket in which the budget runs
out is divided further.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placepulse.llm import documents
from placepulse.session import stored

POINT_BITS, LEVEL_BITS = 60, 10


@dataclass
class Mix:
    """``sizes``: one row per document; ``sources``: one row per source with its threshold."""

    sizes: DataFrame
    sources: DataFrame


def _keyed(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """Adds the words, point and sortable source key of each document, under reserved names."""
    return docs.withColumns({
        "_source": F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1")),
        "_point": F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - POINT_BITS),
        "_size": F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(documents.WORD)).cast("long"),
    })


def _with_weights(totals: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the repeating ``weights``."""
    ordered = stored(totals.orderBy("_source").select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row")), "source-order")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    turn = (F.col("_offset") + F.col("_row")) % len(weights)
    return ordered.join(parts, "_part").select(
        "_source", "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("_weight"))


def _with_targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Share the words by weight; what a source cannot take goes to the others by weight."""
    total, weight = sources.agg(F.sum("source_size"), F.sum("_weight")).first()
    total = share * (total or 0)
    level, full = total / weight if weight else 0.0, -1
    cap = most * F.col("source_size")
    while weight:
        above = cap <= F.col("_weight") * level
        n, fixed, free = sources.agg(
            F.count_if(above), F.sum(F.when(above, cap).otherwise(0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("_weight")))).first()
        if n == full or not free:
            break
        level, full = (total - fixed) / free, n
    target = F.least(cap.cast("double"), F.col("_weight") * F.lit(float(level)))
    rounds = F.when(F.col("source_size") > 0,
                    F.least(F.lit(most), F.floor(target / F.col("source_size")))).otherwise(0)
    return sources.select("_source", "source_size", target.alias("target"), rounds.cast("long").alias("_rounds"))


def _with_thresholds(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the point under which each source's documents fill what whole rounds leave open."""
    rest = F.col("target") - F.col("_rounds") * F.col("source_size")
    edges = sources.select("_source", rest.alias("_left"), F.lit(0).cast("long").alias("_prefix"))
    inside = sizes.filter("_size > 0")
    for shift in range(POINT_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        bucket = F.shiftright("_point", shift)
        counts = inside.groupBy("_source", bucket.alias("_bucket")).agg(
            F.sum("_size").alias("_sum"), F.count("*").alias("_n"))
        upto = Window.partitionBy("_source").orderBy("_bucket")
        crossed = (counts.join(edges, "_source")
                   .filter(F.shiftright("_bucket", LEVEL_BITS) == F.col("_prefix"))
                   .withColumn("_upto", F.sum("_sum").over(upto))
                   .filter("_upto > _left")
                   .groupBy("_source").agg(F.min(F.struct(
                       "_bucket", (F.col("_left") - F.col("_upto") + F.col("_sum")).alias("_left"), "_sum", "_n")).alias("_edge")))
        edges = stored(crossed.select("_source", F.col("_edge._bucket").alias("_prefix"),
                                      F.col("_edge._left").alias("_left"), "_edge._sum", "_edge._n"), "mix-edges")
        if not shift or (edges.agg(F.max("_n")).first()[0] or 0) <= 1:
            break
        parents = edges.select("_source", F.col("_prefix").alias("_parent"))
        inside = sizes.filter("_size > 0").join(parents, "_source").filter(bucket == F.col("_parent")).drop("_parent")
        edges = edges.select("_source", "_left", "_prefix")
    nearer = F.when(2 * F.col("_left") >= F.col("_sum"), 1).otherwise(0)
    cuts = edges.select("_source", F.shiftleft(F.col("_prefix") + nearer, shift).alias("_cut"))
    return stored(sources.join(cuts, "_source", "left").fillna(0, ["_cut"]), "mix-sources")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, most: int = 3,
             key: str = "doc_id", text: str = "text", source: str = "source") -> Mix:
    """Decide how often each document enters a mix of ``share`` of all words.

    A document's size is its number of words; null and empty texts have size 0 and
    take nothing.  Null is a source of its own, the last one.  No document enters
    more than ``most`` times.  Repeated rows with one id share their fate.  An
    empty table gives an empty mix.
    """
    sizes = stored(_keyed(docs.select(key, text, source), key, text, source)
                   .select(F.col(key), "_source", "_point", "_size"), "mix-sizes")
    totals = sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    sources = stored(_with_targets(_with_weights(totals, weights), share, most), "mix-targets")
    return Mix(sizes, _with_thresholds(sizes, sources))


def _times():
    return F.col("_rounds") + F.when(F.col("_point") < F.col("_cut"), 1).otherwise(0)


def apply_mix(docs: DataFrame, plan: Mix, key: str = "doc_id", text: str = "text",
              source: str = "source") -> DataFrame:
    """The documents of the mix, each as often as it was taken; columns as in ``docs``."""
    # Packed as one value, the documents' own columns meet no others of the same name.
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), key, text, source)
    taken = _keyed(packed, key, text, source).join(plan.sources, "_source").withColumn(
        "_times", F.when(F.col("_size") > 0, _times()).otherwise(0).cast("int"))
    return taken.filter("_times > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_doc.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the corpus mix takes, and its source's target."""
    plan = plan_mix(documents.read(spark, root))
    return plan.sizes.join(plan.sources, "_source").select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("_size") * _times()).alias("taken"))
