"""License notices in documents, found by MinHash over text windows and checked exactly.

Texts and notices are compared as runs of five words.  Windows as long as a notice and
half of it again overlap so that every occurrence lies in one whole.  A window and a
notice it holds share at least a quarter of their runs even when a fifth of the notice
is changed, so one of 32 independent minima agrees in all but one case of ten thousand.
Notices retrieved that way are then looked for exactly.  Licenses quote one another and
differ in a version number, so of several found at one place the best match counts.
"""

from __future__ import annotations

import csv
import math
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import documents

SIZE, LEAST, MINIMA = 5, 0.8, 32


def notices(spark: SparkSession) -> DataFrame:
    """The notices and full license texts that come with the library: ``license`` and ``notice``."""
    with Path(__file__).with_name("license_notices.csv").open(encoding="utf-8", newline="") as file:
        rows = [(r["license"], r["notice"]) for r in csv.DictReader(file, delimiter="|", quoting=csv.QUOTE_NONE)]
    texts = sorted(Path(__file__).with_name("license_texts").glob("*.txt"))
    rows += [(t.stem, t.read_text(encoding="utf-8")) for t in texts]
    return spark.createDataFrame(rows, "license string, notice string")


def runs_of_words(text: Column) -> Column:
    """Hashes of all runs of SIZE words, in text order; letters and digits count, in lower case."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def hashed(found: Column) -> Column:
        starts = F.when(F.size(found) >= SIZE, F.sequence(F.lit(0), F.size(found) - SIZE)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(SIZE)]))

    # Bound to a lambda's variable, the words are extracted once and not for every run.
    return F.get(F.transform(F.array(words), hashed), 0)


def minima(runs: Column) -> Column:
    """The least value of ``runs`` under each of MINIMA hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(MINIMA)),
                       lambda k: F.array_min(F.transform(runs, lambda run: F.xxhash64(run, k))))


def _longs(values: set[int]) -> Column:
    """A constant array, put into the plan as one string: there may be thousands of values."""
    if not values:
        return F.array().cast("array<long>")
    return F.split(F.lit(",".join(map(str, sorted(values)))), ",").cast("array<long>")


def _telling(runs: list[int]) -> list[int]:
    """So many runs of a notice that no text with a share of LEAST can lack them all."""
    return sorted(runs)[:len(runs) - math.ceil(LEAST * len(runs) - 1e-9) + 1]


def matches(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per window and notice found in it.

    ``share`` and ``held`` tell how many runs of the notice the window holds, ``start`` is the
    word at which the window starts, ``first`` and ``last`` are those of the runs held.
    """
    spark = docs.sparkSession
    known = templates.select("license", F.array_distinct(runs_of_words(F.col("notice"))).alias("runs")).distinct().collect()
    # Notices of similar length share their windows: the next power of two above their runs.
    known = [(r.license, r.runs, 1 << (len(r.runs) - 1).bit_length()) for r in known if r.runs]
    telling: dict[int, set[int]] = {}
    for _, runs, length in known:
        telling.setdefault(length, set()).update(_telling(runs))
    wanted = spark.createDataFrame(known, "license string, _runs array<long>, _length int").withColumn(
        "_minima", minima(F.col("_runs"))).select("license", "_runs", "_length", F.posexplode("_minima").alias("_which", "_least"))
    # Most documents hold no telling run of any notice and need no windows.
    rows = docs.select(F.col(key).alias("key"), runs_of_words(F.col(text)).alias("_text_runs")).filter(
        F.arrays_overlap("_text_runs", _longs(set().union(*telling.values()))))

    def windows(length: int) -> Column:
        step = max(1, length // 2)
        cut = F.transform(F.sequence(F.lit(0), F.size("_text_runs") - 1, F.lit(step)), lambda start: F.struct(
            F.lit(length).alias("_length"), start.alias("start"),
            F.slice("_text_runs", start + 1, F.lit(length + step - 1)).alias("_window")))
        return F.when(F.arrays_overlap("_text_runs", _longs(telling[length])), cut)

    if not known:
        return rows.select("key", F.lit("").alias("license"), F.lit(0.0).alias("share"),
                           *[F.lit(0).alias(n) for n in ("held", "start", "first", "last")])
    every = F.flatten(F.filter(F.array(*[windows(n) for n in sorted(telling)]), lambda w: w.isNotNull()))
    cut = rows.select("key", F.explode(every).alias("_w")).select("key", "_w.*")
    probes = cut.select("key", "_length", "start", "_window", F.posexplode(minima(F.col("_window"))).alias("_which", "_least"))
    retrieved = probes.join(F.broadcast(wanted), ["_length", "_which", "_least"])
    both = retrieved.withColumn("_both", F.array_intersect("_window", "_runs"))

    def place(run: Column) -> Column:
        return (F.col("start") + F.array_position("_window", run) - 1).cast("int")

    return both.withColumn("share", F.size("_both") / F.size("_runs")).filter(F.col("share") >= LEAST).select(
        "key", "license", "share", F.size("_both").alias("held"), "start",
        place(F.get("_both", F.lit(0))).alias("first"), place(F.element_at("_both", -1)).alias("last"))


def _by_license(found: DataFrame, key: str) -> DataFrame:
    return found.groupBy(F.col("key").alias(key), "license").agg(
        F.max("share").alias("containment"), F.min("start").alias("first_run"))


def scan(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and license found: ``containment`` and ``first_run``.

    ``templates`` is a small table of ``license`` and ``notice``; its runs of words are put
    into the plan.  A notice is found where a window holds at least LEAST of its runs;
    ``containment`` is the largest share, ``first_run`` the word at which the first such
    window starts.  Null, empty and shorter texts hold no runs, nor do notices under
    SIZE words.  Repeated rows with one key are reported once.
    """
    return _by_license(matches(docs, templates, key, text), key)


def best(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``scan``, but of different licenses found at one place only the best match.

    Two matches are at one place if half of the shorter one or more lies in the other.  The
    better one holds more runs of its notice, or as many and a larger share.
    """
    found = matches(docs, templates, key, text).groupBy("key").agg(
        F.collect_set(F.struct("held", "share", "license", "start", "first", "last")).alias("_all"))

    def beaten(one: Column) -> Column:
        def by(other: Column) -> Column:
            common = F.least(one["last"], other["last"]) - F.greatest(one["first"], other["first"]) + 1
            shorter = F.least(one["last"] - one["first"], other["last"] - other["first"]) + 1
            better = F.struct(other["held"], other["share"]) > F.struct(one["held"], one["share"])
            return (other["license"] != one["license"]) & better & (2 * common >= shorter)
        return F.exists("_all", by)

    kept = found.select("key", F.explode(F.filter("_all", lambda one: ~beaten(one))).alias("_m")).select("key", "_m.*")
    return _by_license(kept, key)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that all documents name or quote."""
    return best(documents.read(spark, root), notices(spark))
