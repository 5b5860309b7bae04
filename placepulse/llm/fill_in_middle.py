"""Rearrange documents so that a language model learns to fill in a missing middle part.

A document is cut between lines into prefix, middle and suffix, and the middle goes to the
end, with a mark before each part.  All documents of a slice are moved at once: the parts'
distances to their new places are written as differences at the cuts, their running sum is
the distance of every byte, and one scatter puts all bytes there.  Restoring reads the cuts
from the marks and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import documents
from placepulse.llm.bytearrays import Texts, per_document, slices

PREFIX, MIDDLE, SUFFIX = 0, 1, 2
# Order of the parts in each form.  The marks of prefix, middle and suffix are as long as one another.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
MARKS = np.frombuffer(b"<P><M><S>", np.uint8).reshape(3, -1)
MARK = MARKS.shape[1]


def _marks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where marks begin in a slice, and the part that each one names."""
    data = texts.data
    which = np.full(len(data), -1, np.int8)
    if len(data) >= MARK:
        whole = np.ones(len(data) - MARK + 1, bool)
        for edge in texts.bounds[1:-1]:
            whole[max(edge - MARK + 1, 0):edge] = False
        for part, mark in enumerate(MARKS):
            found = whole.copy()
            for k, letter in enumerate(mark):
                found &= data[k:len(data) - MARK + 1 + k] == letter
            which[:len(found)][found] = part
    at = np.flatnonzero(which >= 0)
    return at, which[at]


def _distances(starts: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """The distance of every byte, from those of consecutive parts (some may be empty)."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(distances, prepend=0))
    return np.cumsum(steps[:-1])


def _lay_out(sizes: np.ndarray, forms: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each document's parts and their marks begin in the output; plain ones have no marks."""
    parts = np.zeros((len(sizes), 3), np.int64)
    parts[:] = begin[:, None] + np.cumsum(sizes, 1) - sizes
    marks = np.full((len(sizes), 3), -1)
    for form, order in ORDERS.items():
        rows = np.flatnonzero(forms == form)
        at = begin[rows]
        for part in order:
            marks[rows, part], parts[rows, part] = at, at + MARK
            at = at + MARK + sizes[rows, part]
    return parts, marks


def cut(texts: Texts, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of lines of each document, and where its prefix, middle and suffix begin and end.

    ``draws`` holds two numbers for each document; their remainders are the lines before the cuts.
    """
    breaks = np.flatnonzero(texts.data == 10)
    first = np.searchsorted(breaks, texts.bounds)
    size = np.diff(texts.bounds)
    closed = np.zeros(len(texts), bool)
    closed[size > 0] = texts.data[texts.bounds[1:][size > 0] - 1] == 10
    lines = np.diff(first) + (size > 0) - closed
    places = np.sort(draws % (lines + 1)[:, None], axis=1)
    edges = np.repeat(texts.bounds[:-1, None], 4, axis=1)
    edges[:, 3] = texts.bounds[1:]
    for k in (0, 1):
        after = first[:-1] + places[:, k]
        inside = (places[:, k] > 0) & (after <= first[1:])
        edges[inside, k + 1] = breaks[after[inside] - 1] + 1
        ends = (places[:, k] > 0) & ~inside
        edges[ends, k + 1] = texts.bounds[1:][ends]
    return lines, edges


def scatter(texts: Texts, edges: np.ndarray, forms: np.ndarray) -> Texts:
    """The documents of a slice in their new order, with marks."""
    sizes = np.diff(edges, axis=1)
    moved = np.isin(forms, list(ORDERS))
    bounds = np.concatenate([[0], np.cumsum(np.diff(texts.bounds) + 3 * MARK * moved)])
    parts, marks = _lay_out(sizes, forms, bounds[:-1])
    out = np.zeros(bounds[-1], np.uint8)
    distance = _distances(edges[:, :3].ravel(), (parts - edges[:, :3]).ravel(), len(texts.data))
    out[np.arange(len(texts.data)) + distance] = texts.data
    for part in range(3):
        out[marks[moved, part][:, None] + np.arange(MARK)] = MARKS[part]
    return Texts(out, bounds)


def gather(texts: Texts, forms: np.ndarray) -> Texts:
    """The original documents, from outputs and their forms alone."""
    at, which = _marks(texts)
    first = np.searchsorted(at, texts.bounds)
    moved = np.zeros(len(texts), bool)
    sizes, source = np.zeros((len(texts), 3), np.int64), np.zeros((len(texts), 3), np.int64)
    source[:] = texts.bounds[:-1, None]
    sizes[:, PREFIX] = np.diff(texts.bounds)
    for form, order in ORDERS.items():
        rows = np.flatnonzero((forms == form) & (np.diff(first) == 3))
        mark = first[rows][:, None] + np.arange(3)
        sound = (which[mark] == order).all(1) & (at[mark[:, 0]] == texts.bounds[rows])
        rows, mark = rows[sound], mark[sound]
        moved[rows] = True
        ends = np.column_stack([at[mark[:, 1:]], texts.bounds[rows + 1]])
        for k, part in enumerate(order):
            source[rows, part] = at[mark[:, k]] + MARK
            sizes[rows, part] = ends[:, k] - source[rows, part]
    bounds = np.concatenate([[0], np.cumsum(sizes.sum(1))])
    begin = bounds[:-1, None] + np.cumsum(sizes, 1) - sizes
    distance = _distances(begin.ravel(), (source - begin).ravel(), bounds[-1])
    return Texts(texts.data[np.arange(bounds[-1]) + distance], bounds)


def _strings(texts: Texts) -> pa.Array:
    """The documents of a slice as an Arrow column, without copying their bytes."""
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(texts.bounds.astype(np.int64)), pa.py_buffer(texts.data)).cast(pa.string())


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers under 2**32 that depend on ``seed`` and the decimal ``key`` only."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def rearrange(docs: DataFrame, share: int = 100, suffix_first: int = 50, seed: int = 7,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``share`` percent of the documents are rearranged, ``suffix_first`` percent of those in
    the form ``spm`` (suffix, prefix, middle), the others as ``psm``.  The rest stay ``plain``,
    as do null and empty texts (output: empty) and texts that hold a mark themselves.  Draws
    depend on the id alone, so repeated rows come out alike; null ids share one draw.  An
    empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.array(*draws(F.col(key), seed)).alias("draws"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            drawn = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            lines, edges = cut(texts, drawn[:, :2])
            own, _ = _marks(texts)
            held = np.diff(np.searchsorted(own, texts.bounds)) > 0
            plain = (lines == 0) | held | (drawn[:, 2] % 100 >= share)
            forms = np.where(plain, "plain", np.where(drawn[:, 3] % 100 < suffix_first, "spm", "psm"))
            letters = (texts.data & 0xC0) != 0x80
            chars = [per_document(letters, edges[:, k:k + 2].ravel())[::2] for k in (PREFIX, MIDDLE)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(lines), pa.array(forms), *[pa.array(c, mask=plain) for c in chars],
                 _strings(scatter(texts, edges, forms))], ["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(work, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
                           ).withColumnRenamed("key", key)


def restore(outputs: DataFrame, form: str = "form", output: str = "output", restored: str = "restored") -> DataFrame:
    """``outputs`` with the column ``restored``: the text as it was, from output and form alone.

    Outputs that do not have the marks of their form are taken as they are; null counts as empty.
    """
    schema = outputs.withColumn(restored, F.lit("")).schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, output):
            forms = np.array(batch.column(form).to_pylist(), object)
            columns = {n: batch.column(n) for n in batch.schema.names} | {restored: _strings(gather(texts, forms))}
            yield pa.RecordBatch.from_arrays([columns[n] for n in schema.names], schema.names)

    return outputs.mapInArrow(work, schema)


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of what it restores to."""
    return restore(rearrange(documents.read(spark, root))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
