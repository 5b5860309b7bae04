"""Prepare a training corpus: from raw documents to token ids, one stage after the other.

    spark-submit corpus_pipeline.py INPUT_ROOT OUTPUT_FOLDER

Each stage works on all documents that the stage before it kept, and hands them on as
Parquet, so that a failed stage can start again from its input.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from placepulse.llm import (
    bpe_encoding,
    exact_dedup,
    jaccard_join,
    language_id,
    source_mixing,
    tokenizers,
)
from placepulse.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language is recognised; those without a letter go."""
    return language_id.keep_recognised(docs, language_id.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree by four fifths or more."""
    return jaccard_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as the weight of its source asks for, up to three times."""
    return source_mixing.apply_mix(docs, source_mixing.plan_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token count and token ids of every document, with digests of ids and decoded text."""
    definition = tokenizers.definition(f"{tokenizers.folder()}/word_bpe_49k.json")
    return bpe_encoding.encode(docs, definition).drop("decoded")


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", drop_copies),
    ("similar documents", drop_similar),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
