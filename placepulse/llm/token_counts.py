"""Token counts from a stored cache.

Counts are kept by the digest of the text and the digest of the tokenizer file.  A run
looks up its documents, encodes one copy of each text the cache lacks, and appends the
new counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import documents, tokenizers
from placepulse.llm.bytearrays import slices
from placepulse.session import scratch_dir, stored

CACHE = "tokenizer string, digest binary, n_tokens long"
# A space after any other character begins a new piece for byte-level tokenizers.
_PIECE = re.compile(r"(?<!\s) ")


class Counter:
    """Counts tokens of texts piece by piece, as the tokenizer does for the whole text."""

    def __init__(self, definition: str):
        encoder = tokenizers.PieceEncoder(definition)
        self.pieces = tokenizers.Memo(lambda new: [len(ids) for ids in encoder(new)], 2 * tokenizers.MEMORY)

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; null has none."""
        divided = [_PIECE.split(t or "") for t in texts]
        known = self.pieces.learn([f" {p}" for p in set().union(*[d[1:] for d in divided])] + [d[0] for d in divided])
        return [known[d[0]] + sum([known[f" {p}"] for p in d[1:]]) for d in divided]


def _count(texts: DataFrame, definition: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = tokenizers.once(Counter, shared.value)
        for batch, _ in slices(batches):
            counts = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(work, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, definition: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``n_bytes`` and ``n_tokens``.

    ``definition`` is the content of a byte-level tokenizer's JSON file, ``cache`` a folder
    that keeps counts between runs; it is made when missing.  Null counts as empty text,
    which has no tokens.  Repeated rows give repeated rows.  A run that stops before its
    counts are appended leaves the cache as it was.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("_id"), whole.alias("text"), F.unhex(F.sha2(whole, 256)).alias("digest"))
    wanted = stored(rows.select("_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "token-digests")
    try:
        known = spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == version).select("digest", "n_tokens")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], "digest binary, n_tokens long")
    # One row of each missing text: the id and digest name it, repeated rows are taken once.
    missing = wanted.groupBy("digest").agg(F.min("_id").alias("_first")).join(known, "digest", "left_anti")
    chosen = missing.withColumnRenamed("digest", "_digest").hint("shuffle_hash")
    texts = rows.join(chosen, F.col("_id").eqNullSafe(F.col("_first")) & (F.col("digest") == F.col("_digest")), "left_semi")
    _count(texts, definition).select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    counts = (spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return wanted.join(counts, "digest").select(F.col("_id").alias(key), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = f"{tokenizers.folder()}/byte_bpe_50k.json"
    counts = count_tokens(documents.read(spark, root), tokenizers.definition(path), scratch_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
