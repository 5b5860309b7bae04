"""Quality rules: fixed checks on document statistics, then gradient-boosted trees.

The statistics of all documents are computed in one pass over the texts and stored.
A bounded sample of labelled documents trains boosted trees whose score can only fall
as symbols, repeated lines or repeated phrases grow.  The trees are flattened into
arrays, so that scoring follows all documents of a batch down a tree level at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import documents
from placepulse.llm.bytearrays import Texts, mix, per_document, repeats, shingles, slices, span_hashes, words
from placepulse.session import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_digits", "n_capitals")
# Features by name, with the direction in which they may move the score: -1 only lowers it.
FEATURES = {"symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1, "distinct_words": 0,
            "word_length": 0, "words_per_line": 0, "digits_per_word": 0, "capitals_per_word": 0, "words": 0}
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Counts of each document of a slice, by the names in COUNTS."""
    data, bounds, n = texts.data, texts.bounds, len(texts)
    found = words(texts)
    seed = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    owner = found.owners()
    hashes = span_hashes(data, found.starts, found.ends)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    phrases, at = shingles(hashes, found.first, 3)
    again, _ = repeats(mix(phrases ^ seed[owner[at]]))
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[at[again] + k] = True
    breaks = np.zeros(len(data) + 1, bool)
    breaks[bounds] = True
    breaks[np.flatnonzero(data == 10) + 1] = True
    starts = np.flatnonzero(breaks[:-1])
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    ends = np.where(data[ends - 1] == 10, ends - 1, ends) if len(starts) else ends
    holds = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[holds], ends[holds]
    line_owner = np.searchsorted(bounds, starts, side="right") - 1
    _, later = repeats(mix(span_hashes(data, starts, ends) ^ seed[line_owner]))
    _, seen = repeats(mix(hashes ^ seed[owner]))
    return {
        "n_words": np.diff(found.first),
        "word_chars": np.bincount(owner, chars[found.ends] - chars[found.starts], n).astype(np.int64),
        "n_symbols": per_document(_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_owner[later], minlength=n),
        "n_repeat_words": per_document(covered, found.first),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_distinct_words": per_document(~seen, found.first),
        "n_digits": per_document((data >= 48) & (data <= 57), bounds),
        "n_capitals": per_document((data >= 65) & (data <= 90), bounds),
    }


def document_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its key and COUNTS; null and empty texts have zeros."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            counts = statistics(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *[pa.array(counts[c], pa.int64()) for c in COUNTS]], ["key", *COUNTS])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.selectExpr(f"`{key}` as key", f"`{text}` as text").mapInArrow(work, schema).withColumnRenamed("key", key)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The columns named in FEATURES from the counts of documents."""
    c = {k: np.asarray(v, np.float64) for k, v in counts.items()}
    n, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    return np.stack([
        c["n_symbols"] / n, c["n_dup_lines"] / lines, c["n_repeat_words"] / n, c["n_distinct_words"] / n,
        c["word_chars"] / n, n / lines, c["n_digits"] / n, c["n_capitals"] / n, c["n_words"]], 1)


@dataclass
class Trees:
    """Complete trees of one depth: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total


def _grow(codes, edges, gradient, hessian, depth, directions, rate, weight=5.0):
    """One tree on binned features; child values keep to each constrained feature's direction."""
    inner = (1 << depth) - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(len(codes), np.int64)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)

    def worth(g, h):
        return -g / (h + weight)

    for i in range(inner):
        rows = np.flatnonzero(node == i)
        best = 1e-6
        for f, direction in enumerate(directions):
            bins = len(edges[f]) + 1
            g = np.bincount(codes[rows, f], gradient[rows], bins).cumsum()
            h = np.bincount(codes[rows, f], hessian[rows], bins).cumsum()
            left = np.clip(worth(g[:-1], h[:-1]), low[i], high[i])
            right = np.clip(worth(g[-1] - g[:-1], h[-1] - h[:-1]), low[i], high[i])
            gain = g[:-1] ** 2 / (h[:-1] + weight) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + weight) - g[-1] ** 2 / (h[-1] + weight)
            gain[(direction * (right - left) < 0) | (h[:-1] < 1) | (h[-1] - h[:-1] < 1)] = 0
            if len(gain) and gain.max() > best:
                at = int(gain.argmax())
                best, feature[i], threshold[i] = gain[at], f, edges[f][at]
                middle = (left[at] + right[at]) / 2
                bound = middle if direction else None
                order = direction
        a, b = 2 * i + 1, 2 * i + 2
        low[[a, b]], high[[a, b]] = low[i], high[i]
        if threshold[i] < np.inf:
            if bound is not None:
                upper, lower_ = (a, b) if order < 0 else (b, a)
                low[upper], high[lower_] = max(low[i], bound), min(high[i], bound)
            right_side = codes[rows, feature[i]] > np.searchsorted(edges[feature[i]], threshold[i])
            node[rows] = np.where(right_side, b, a)
        else:
            node[rows] = a
    leaves = node - inner
    g, h = np.bincount(leaves, gradient, inner + 1), np.bincount(leaves, hessian, inner + 1)
    return feature, threshold, rate * np.clip(worth(g, h), low[inner:], high[inner:]), leaves


def fit(x: np.ndarray, good: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.15,
        keep: float = 0.995) -> Trees:
    """Boost ``trees`` trees on logistic loss; the cut keeps the share ``keep`` of good documents."""
    inner = (1 << depth) - 1
    if not len(x) or good.all() or not good.any():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), 0.0, -np.inf)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 33)[:-1])) for f in range(x.shape[1])]
    codes = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1)
    start = float(np.log(good.mean() / (1 - good.mean())))
    total, grown = np.full(len(x), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        *tree, leaves = _grow(codes, edges, p - good, p * (1 - p), depth, list(FEATURES.values()), rate)
        total += tree[2][leaves]
        grown.append(tree)
    model = Trees(*[np.stack(part) for part in zip(*grown, strict=True)], start, 0.0)
    model.cut = float(min(0.0, np.quantile(model.score(x)[good.astype(bool)], 1 - keep)))
    return model


def train(counts: DataFrame, labels: DataFrame, sample: int = 20000, key: str = "doc_id", label: str = "quality") -> Trees:
    """Fit on the statistics of about ``sample`` labelled documents, drawn by a hash of ``key``."""
    labels = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    share = min(1.0, sample / max(labels.count(), 1))
    drawn = labels.filter(F.pmod(F.xxhash64(F.col(key), F.lit(2)), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = counts.join(drawn.select(key, F.col(label).alias("_good")), key).orderBy(key, *COUNTS, "_good").toPandas()
    return fit(features({c: rows[c] for c in COUNTS}), rows["_good"].to_numpy(np.float64))


def judge(counts: DataFrame, model: Trees) -> DataFrame:
    """Adds ``base_failed``, ``quality_score`` and ``kept`` to document statistics."""
    shared = counts.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            c = {name: batch.column(name).to_numpy() for name in COUNTS}
            failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
            score = m.score(features(c))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(failed), pa.array(score), pa.array(~failed & (score >= m.cut))],
                [*batch.schema.names, "base_failed", "quality_score", "kept"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema)
    return counts.mapInArrow(work, f"{kinds}, base_failed boolean, quality_score double, kept boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document, learned from the labelled ones."""
    counts = stored(document_statistics(documents.read(spark, root)), "document-statistics")
    return judge(counts, train(counts, documents.read(spark, root, "labels"))).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "quality_score")
