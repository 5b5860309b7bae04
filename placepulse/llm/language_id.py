"""Language identification by averaged hashed subword embeddings and a linear softmax.

A document is the mean embedding of its hashed three- and four-byte pieces; a softmax
over that mean gives the language.  Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled documents.  The scores are
calibrated on part of the sample that training has not seen, and so is the score under
which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import documents
from placepulse.llm.bytearrays import Texts, lower, mix, slices

BUCKETS = 1 << 14
PIECES = (3, 4)
UNKNOWN = "und"
SLICE = 1 << 19  # bytes looked at together; every byte takes a row of scores


@dataclass
class LanguageModel:
    """``scores[b]``: what a piece of bucket ``b`` adds to each language, before averaging."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    reject_below: float


def piece_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the pieces of each size at every byte, and which of them lie in one document."""
    data = lower(texts.data).astype(np.uint64)
    room = np.repeat(texts.bounds[1:], np.diff(texts.bounds)) - np.arange(len(data))
    buckets, whole = [], []
    for size in PIECES:
        h = np.full(len(data), size, np.uint64)
        for k in range(size):
            h[:len(data) - k] = (h[:len(data) - k] << np.uint64(8)) | data[k:]
        buckets.append((mix(h) & np.uint64(BUCKETS - 1)).astype(np.int32))
        whole.append(room >= size)
    return np.stack(buckets, 1), np.stack(whole, 1)


def _has_letter(data: np.ndarray) -> bool:
    return any(c.isalpha() for c in data.tobytes().decode("utf-8", "ignore"))


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The piece buckets of each labelled text with their counts: at most BUCKETS of them."""
    for batch, texts in slices(batches, limit=SLICE):
        buckets, whole = piece_buckets(texts)
        rows = []
        for a, b in zip(texts.bounds, texts.bounds[1:], strict=False):
            counts = np.bincount(buckets[a:b][whole[a:b]], minlength=BUCKETS)
            at = np.flatnonzero(counts)
            rows.append((at.astype(np.int16).tobytes(), counts[at].astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
            ["lang", "buckets", "counts"])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dimensions: int = 16,
        steps: int = 600, rate: float = 0.3, accept: float = 0.999, seed: int = 7) -> LanguageModel:
    """Train on bucket counts; ``accept`` of the right calibration answers pass the rejection."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    order = rng.permutation(len(labels))
    held = order[:len(order) // 5]
    train = order[len(order) // 5:]
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.log((np.bincount(target, minlength=len(languages)) + 1) / (len(labels) + len(languages)))

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for i, r in enumerate(rows):
            at, n = features[r]
            x[i, at] = n / max(n.sum(), 1)
        return x

    # Each parameter's step shrinks with the gradients it has had, so that rare pieces learn too.
    seen = [np.full(p.shape, 1e-10, np.float32) for p in (embeddings, weights)]
    for step in range(steps):
        rows = rng.choice(train, min(64, len(train)), replace=False)
        x = dense(rows)
        mean = x @ embeddings
        error = _softmax(mean @ weights + bias)
        error[np.arange(len(rows)), target[rows]] -= 1
        error = (error / len(rows)).astype(np.float32)
        slopes = x.T @ (error @ weights.T), mean.T @ error
        for parameter, slope, total in zip((embeddings, weights), slopes, seen, strict=True):
            total += slope * slope
            parameter -= rate * (1 - step / steps) * slope / np.sqrt(total)
    scores = embeddings @ weights
    sharpness, reject_below = 1.0, 0.0
    if len(held):
        logits = np.concatenate([dense(held[i:i + 64]) @ scores for i in range(0, len(held), 64)]) + bias
        rows = np.arange(len(held))
        fits = {s: -np.log(_softmax(s * logits)[rows, target[held]] + 1e-9).mean() for s in 2.0 ** np.arange(-3, 4.5, 0.5)}
        sharpness = float(min(fits, key=fits.get))
        sure = _softmax(sharpness * logits)
        right = sure.argmax(1) == target[held]
        if right.any():
            # Half is the most a threshold may ask for: above it one language has the majority.
            reject_below = min(0.5, float(np.quantile(sure.max(1)[right], 1 - accept)))
    return LanguageModel(languages, scores.astype(np.float32), bias, sharpness, reject_below)


def train(docs: DataFrame, sample: int = 4000, key: str = "doc_id", text: str = "text",
          language: str = "lang", **options) -> LanguageModel:
    """Fit a model on about ``sample`` labelled documents, drawn by a hash of ``key``.

    The texts are counted where they lie; the driver receives at most BUCKETS counts a document.
    """
    labelled = docs.filter(F.col(language).isNotNull())
    share = sample / max(labelled.count(), 1)
    drawn = labelled.filter(F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    rows = (drawn.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text"))
            .mapInArrow(_histograms, "lang string, buckets binary, counts binary").collect())
    rows.sort(key=lambda r: (r.lang, bytes(r.buckets), bytes(r.counts)))
    return fit([(np.frombuffer(r.buckets, np.int16), np.frombuffer(r.counts, np.float32)) for r in rows],
               [r.lang for r in rows], **options)


def classify(model: LanguageModel, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each document, or -1 without a letter, and its probability."""
    n, k = len(texts), len(model.languages)
    if not k:
        return np.full(n, -1), np.zeros(n)
    table = np.vstack([model.scores, np.zeros((1, k), np.float32)])
    buckets, whole = piece_buckets(texts)
    points = table[np.where(whole, buckets, BUCKETS)].sum(1, dtype=np.float64)
    sums = np.zeros((len(points) + 1, k))
    np.cumsum(points, axis=0, out=sums[1:])
    lengths = np.diff(texts.bounds)
    pieces = sum(np.maximum(lengths - s + 1, 0) for s in PIECES)
    logits = (sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]) / np.maximum(pieces, 1)[:, None] + model.bias
    sure = _softmax(model.sharpness * logits)
    best = sure.argmax(1)
    plain = lower(texts.data)
    letters = np.zeros(len(plain) + 1, np.int64)
    np.cumsum((plain >= 97) & (plain <= 122), out=letters[1:])
    for i in np.flatnonzero(letters[texts.bounds[1:]] == letters[texts.bounds[:-1]]):
        if not _has_letter(texts.data[texts.bounds[i]:texts.bounds[i + 1]]):
            best[i] = -1
    return best, np.where(best < 0, 0.0, sure.max(1))


def _predicted(docs: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """The documents, with columns named by position, and ``_language``, ``_score`` and ``_rejected``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    at = names.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        labels = np.array([*m.languages, UNKNOWN], object)
        for batch, texts in slices(batches, f"c{at}", SLICE):
            best, score = classify(m, texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(labels[best], pa.string()), pa.array(score),
                 pa.array((best < 0) | (score < m.reject_below))],
                [*batch.schema.names, "_language", "_score", "_rejected"])

    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    kinds = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema))
    return plain.mapInArrow(predict, f"{kinds}, _language string, _score double, _rejected boolean")


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``_language``, ``_score`` and ``_rejected`` to the documents.

    Texts that are null, empty or without a letter, and all texts under a model that
    has learned no language, get ``und`` with score 0 and are rejected.  Predictions
    depend on the text alone, so repeated rows get the same; an empty table stays empty.
    """
    return _predicted(docs, model, text).toDF(*docs.columns, "_language", "_score", "_rejected")


def keep_recognised(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents that ``identify`` does not reject, with their own columns, whatever those are called."""
    return _predicted(docs, model, text).filter("not _rejected").drop("_language", "_score", "_rejected").toDF(*docs.columns)


def held_out() -> Column:
    return documents.in_fold("doc_id", 4, 2)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = documents.read(spark, root)
    model = train(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).select(
        "doc_id", "held_out", F.col("_language").alias("lang_pred"), F.col("_score").alias("score"),
        F.col("_rejected").alias("rejected"))
