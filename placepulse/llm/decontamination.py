"""Find passages of benchmark items in documents, by a set join on rare words.

An item is looked for in windows of SIZE words.  A document holds a window only if it holds
every word of it, so one word of the window is enough to find it: the one that is rarest in
all documents.  Where a document has that word, the window's length and the word's place in
it tell where the window would have to lie, and only that place is compared.

Everything runs as DataFrame expressions; windows are joined in blocks of bounded size.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import documents
from placepulse.session import stored

SIZE = 10
OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK = 200_000  # windows broadcast at once: rows of fixed width, about 30 MB


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    whole = F.coalesce(text, F.lit(""))
    # `lower` also changes letters beyond ASCII, but is faster where there are none.
    lower = F.when(F.octet_length(whole) == F.length(whole), F.lower(whole)).otherwise(
        F.translate(whole, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, OTHER), "")


def _digest(found: Column) -> Column:
    return F.unhex(F.sha2(F.array_join(found, " "), 256))


def _occurrences(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all documents, by the word's hash."""
    return docs.select(F.explode("_words").alias("word")).groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("n"))


def windows(docs: DataFrame, items: DataFrame, size: int, item: str, text: str) -> DataFrame:
    """Windows of all items, each with its rarest word, that word's place and a digest.

    ``docs`` has the column ``_words``.  Windows with a word that no document has are left out.
    """
    cut = items.select(F.col(item).alias("item"), words(F.col(text)).alias("_all")).filter(F.size("_all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("_all") - size, F.lit(0)))
    cut = cut.select("item", "_all", F.explode(starts).alias("_at")).select("item", F.slice("_all", F.col("_at") + 1, size).alias("_window"))
    cut = stored(cut.distinct(), "benchmark-windows")
    each = cut.select("item", "_window", F.posexplode("_window").alias("place", "word")).withColumn("word", F.xxhash64("word"))
    counts = _occurrences(docs).join(each.select("word").distinct(), "word")
    rarest = each.join(counts, "word", "left").groupBy("item", "_window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("_rare"))
    return rarest.filter("_rare.n > 0").select(
        "item", "_rare.word", "_rare.place", F.size("_window").alias("length"),
        _digest(F.col("_window")).alias("digest"))


def matches(docs: DataFrame, items: DataFrame, size: int = SIZE, key: str = "doc_id", text: str = "text",
            item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where documents hold windows of items: ``key``, ``text_hash``, ``item``, ``start`` and ``length`` in words.

    An item of fewer than ``size`` words is one window.  Texts without words, null among
    them, hold nothing and are not looked for.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("_words"))
    known = stored(windows(rows, items, size, item, item_text), "rare-words")
    blocks = -(-known.count() // BLOCK) or 1
    each = rows.select("key", "text_hash", "_words", F.posexplode("_words").alias("_at", "_word"))
    start = F.col("_at") - F.col("place")
    found = None
    for block in range(blocks):
        # With many blocks, hashes of the digests deal the windows out evenly.
        part = known.filter(F.pmod(F.xxhash64("digest", "item"), F.lit(blocks)) == block)
        part = each.join(F.broadcast(part), F.xxhash64("_word") == F.col("word")).filter(
            (start >= 0) & (start + F.col("length") <= F.size("_words"))).filter(
            _digest(F.slice("_words", start + 1, F.col("length"))) == F.col("digest"))
        part = part.select("key", "text_hash", "item", start.alias("start"), "length")
        found = part if found is None else found.unionAll(part)
    return found


def contamination(docs: DataFrame, items: DataFrame, size: int = SIZE, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` words inside windows of items, and the ``items`` found, sorted as text.

    Null and empty texts have no words.  Repeated rows give repeated rows; rows that share an
    id but not their text are judged apart.  Items repeated under one id count once.  Without
    items nothing is hit, and an empty table gives an empty result.
    """
    found = matches(docs, items, size, key, text, item, item_text)
    covered = F.flatten(F.transform("_spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    found = found.groupBy("key", "text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("_spans"),
        F.array_sort(F.collect_set(F.coalesce(F.col("item").cast("string"), F.lit("")))).alias("items")).select(
        F.col("key").alias("_key"), F.col("text_hash").alias("_hash"), F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items")
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("_own"), F.size(words(F.col(text))).cast("long").alias("n_words"))
    return rows.join(found, F.col("key").eqNullSafe(F.col("_key")) & (F.col("_own") == F.col("_hash")), "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each."""
    found = contamination(documents.read(spark, root), documents.read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
