"""Exact de-duplication as a stateful stream.

The stream keeps one entry per text digest, without expiry, in a disk-backed state
store: the identifier of the row to keep, the file that holds it and the number of
copies.  Later feeds continue from the same state.  Documents whose digest was met
more than once are then compared by their full bytes, so a digest collision never
joins two different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import documents
from placepulse.session import scratch_dir, stored

_STATE = "spark.sql.streaming.stateStore"
# State on disk.  Many small stores would otherwise each set aside megabytes for their logs
# and buffers; the stores of an executor share one memory instead.
SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.allowFAllocate": "false",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.maxMemoryUsageMB": "200",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def follow_digests(spark: SparkSession, feed: str, groups: str, checkpoint: str) -> None:
    """Read new rows of the ``feed`` folder and append changed groups to ``groups``.

    Feed rows hold ``_digest``, ``_id`` and ``_file``.  Run it again after more rows
    have landed: state and progress lie in ``checkpoint``.
    """
    rows = spark.readStream.schema(spark.read.parquet(feed).schema).parquet(feed)
    changed = rows.groupBy("_digest").agg(
        F.max(F.struct("_id", "_file")).alias("_keep"), F.count("*").alias("_copies"))
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (changed.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda df, n: df.write.mode("overwrite").parquet(f"{groups}/batch={n}"))
                 .start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``_id``, ``_digest``, ``_keep`` and ``_copies``.

    Texts are copies when their bytes are equal; null counts as empty.  The largest
    id of a group stays.  Repeated rows with one id count as copies and name the same
    id to keep.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("_id"), whole.alias("_text"), F.input_file_name().alias("_file"))
    rows = rows.withColumn("_digest", digest(F.col("_text")))
    folder = scratch_dir(spark, "digests")
    rows.select("_digest", "_id", "_file").write.parquet(f"{folder}/feed")
    feed = spark.read.parquet(f"{folder}/feed")
    if feed.isEmpty():
        return feed.select("_id", "_digest", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_copies"))
    follow_digests(spark, f"{folder}/feed", f"{folder}/groups", f"{folder}/state")
    groups = spark.read.parquet(f"{folder}/groups").groupBy("_digest").agg(F.max("_copies").alias("_met"))
    met = stored(feed.select("_id", "_digest").join(groups, "_digest"), "digest-groups")
    hits = met.filter("_met > 1").select("_id", F.col("_digest").alias("_hit")).distinct()
    same = F.col("_id").eqNullSafe(F.col("_hit_id")) & (F.col("_digest") == F.col("_hit"))
    texts = stored(rows.select("_id", "_text", "_digest").join(
        hits.withColumnRenamed("_id", "_hit_id").hint("shuffle_hash"), same).select("_id", "_text", "_digest"), "digest-hits")
    equal = texts.groupBy("_digest", "_text").agg(F.max("_id").alias("_keep"), F.count("*").alias("_copies"))
    checked = texts.join(equal, ["_digest", "_text"]).select(
        F.col("_id").alias("_hit_id"), F.col("_digest").alias("_hit"), "_keep", "_copies").distinct()
    return met.join(checked, same, "left").select(
        "_id", "_digest", F.when(F.col("_hit").isNull(), F.col("_id")).otherwise(F.col("_keep")).alias("_keep"),
        F.coalesce("_copies", F.lit(1)).cast("long").alias("_copies"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with the columns of ``docs``; rows repeated with one id stay together."""
    gone = find_copies(docs, key, text).filter(~F.col("_id").eqNullSafe(F.col("_keep"))).select(
        F.col("_id").alias("_gone")).distinct()
    return docs.join(gone.hint("shuffle_hash"), docs[key].eqNullSafe(gone["_gone"]), "left_anti")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the copy that stays, the size of its group and its digest."""
    return find_copies(documents.read(spark, root)).select(
        F.col("_id").alias("doc_id"), F.col("_keep").alias("keep_id"), F.col("_copies").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"), F.col("_digest").alias("text_sha256"))
