"""A gated recurrent language model over words that scores complete documents.

Words are counted over the whole training corpus.  The most frequent ones have a vector
of their own; all others belong to classes by their ending.  The network predicts the
class of the next word and, among frequent words, the word; a rare word's share of its
class follows from its count.  Documents are read in windows with the state carried
from one to the next, so that a score covers the whole text.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import documents
from placepulse.llm.bytearrays import slices
from placepulse.session import stored

END = b""  # ends every document; no word is empty
OWN, CLASSES, ENDINGS = 2048, 64, 32  # words with a vector, and more for each doubling beyond OWN_BITS
OWN_BITS, LANES = 24, 128
LEXICON, LONGEST = 1 << 18, 64
UNITS, WINDOW = 16, 32
LARGEST = 4.0
PIECES = 64
BLOCK = 512
READ_BYTES = 8 << 20  # of text dealt to lanes at once: the longest document sets how many lanes it fills


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def _ending(word: Column) -> Column:
    return (F.crc32(F.when(F.length(word) < 2, word).otherwise(F.substring(word, -2, 2))) % ENDINGS).cast("int")


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all ``texts`` with A-Z in lower case, each text closed by the end; and how many each text has."""
    # With a space behind it, every text ends in an empty word.  White space before the first word leaves one too.
    closed = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(closed))
    found, lengths = lists.flatten().cast(pa.binary()), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    blank = pc.equal(pc.binary_length(found.take(pa.array(first))), 0).to_numpy(zero_copy_only=False)
    real = np.ones(len(found), bool)
    real[first[blank]] = False
    return found.filter(pa.array(real)), lengths - blank


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _ in slices(batches, limit=READ_BYTES):
        found = tokens(batch.column("text"))[0].value_counts()
        yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word, and the end, occurs in all ``docs``: ``word`` (bytes) and ``n``."""
    return (docs.select(F.col(text).alias("text")).mapInArrow(_counts, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """The frequent words by falling count, with what scoring needs to know of each.

    The first ``own`` have vectors; ``edges`` bounds their classes.  ``total`` and ``distinct``
    count the training tokens; ``class_total`` and ``class_distinct`` those of each ending.
    """

    words: list[bytes]
    counts: np.ndarray
    own: int
    edges: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray
    least: int
    end: int = 0
    lookup: pa.Array | None = None

    def prepare(self) -> None:
        """Lookup tables, built once in each process."""
        if self.lookup is not None:
            return
        endings = np.array([ending(w) for w in self.words[self.own:]], np.int64)
        self.symbols = np.concatenate([np.arange(self.own), self.own + endings, self.own + np.arange(ENDINGS)]).astype(np.int64)
        self.classes = np.concatenate([np.searchsorted(self.edges, np.arange(self.own), side="right") - 1,
                                       len(self.edges) - 1 + np.arange(ENDINGS)])
        self.base = np.log10((self.counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))
        share = np.log10((self.counts[self.own:] + 0.5) / (self.class_total + 0.5 * (self.class_distinct + 1))[endings])
        self.share = np.concatenate([np.zeros(self.own), share])
        self.end = self.words.index(END) if END in self.words[:self.own] else 0
        self.lookup = pa.array(self.words, pa.binary())


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect at most LEXICON frequent words of up to LONGEST bytes; rarer ones stay where they are."""
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    least = 1
    room = LEXICON
    levels = counts.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).agg(F.count("*").alias("words"))
    for level, words in sorted(((r.n, r.words) for r in levels.collect()), reverse=True):
        room -= words
        if room < 0:
            least = level + 1
            break
    frequent = counts.filter((F.col("n") >= least) & (F.length("word") <= LONGEST)).toArrow()
    rows = sorted(zip(frequent["n"].to_pylist(), frequent["word"].to_pylist(), strict=True), key=lambda r: (-r[0], r[1]))
    own = min(OWN * max(1, int(total or 0).bit_length() - OWN_BITS), len(rows))
    head = np.array([n for n, _ in rows[:own]], np.float64)
    places = np.searchsorted(head.cumsum(), head.sum() * np.arange(1, CLASSES) / CLASSES) + 1
    edges = np.unique(np.concatenate([[0], places, [own]])) if own else np.array([0])
    by_ending = counts.groupBy(_ending(F.col("word")).alias("ending")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    class_total, class_distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in by_ending:
        class_total[r.ending], class_distinct[r.ending] = r.n, r.words
    for n, word in rows[:own]:
        class_total[ending(word)] -= n
        class_distinct[ending(word)] -= 1
    return Vocabulary([w for _, w in rows], np.array([n for n, _ in rows], np.int64), own, edges, total or 0, distinct,
                      class_total, class_distinct, least)


class Network:
    """Weights of the recurrent layer and of the class and word outputs."""

    def __init__(self, vocab: Vocabulary, seed: int = 1):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        head = vocab.counts[:vocab.own].astype(np.float64)
        mass = np.concatenate([np.add.reduceat(head, vocab.edges[:-1]) if vocab.own else [], vocab.class_total]) + 1
        self.edges = vocab.edges
        self.weights = [normal(vocab.own + ENDINGS, 3 * UNITS), normal(UNITS, 3 * UNITS), normal(UNITS, len(mass)),
                        np.log(mass / mass.sum()).astype(np.float32), normal(vocab.own, UNITS), np.log((head + 1) / (head.sum() + 1)).astype(np.float32)]

    def copy(self) -> Network:
        other = copy(self)
        other.weights = [w.copy() for w in self.weights]
        return other

    def fill(self, values: np.ndarray) -> None:
        """Take all weights from ``values``, laid end to end."""
        ends = np.cumsum([w.size for w in self.weights])
        self.weights = [v.reshape(w.shape).copy() for v, w in zip(np.split(values, ends[:-1]), self.weights, strict=True)]

    def steps(self, state: np.ndarray, before: np.ndarray, opens: np.ndarray):
        """Read the symbols ``before`` (steps by lanes) from ``state`` on (units by lanes).

        Returns the state after each step, and for each step what led to it: the state before,
        the gates, the new content and its recurrent part.  Where ``opens`` is set the state starts anew.
        """
        scale = np.repeat(np.array([0.5, 0.5, 1], self.weights[0].dtype), UNITS)  # sigmoid(x) is (1 + tanh(x / 2)) / 2
        enter = np.multiply(self.weights[0][before].transpose(0, 2, 1), scale[:, None], order="C")
        to_all, (n, lanes) = np.ascontiguousarray((self.weights[1] * scale).T), before.shape
        inner = np.empty((n, 3 * UNITS, lanes), enter.dtype)
        prior, new, states = (np.empty((n, UNITS, lanes), enter.dtype) for _ in range(3))
        gates = np.empty((n, 2 * UNITS, lanes), enter.dtype)
        for t, opening in enumerate(opens.any(1).tolist()):
            np.multiply(state, ~opens[t] if opening else 1, out=prior[t])
            state, again, gate, fresh = prior[t], inner[t], gates[t], new[t]
            np.matmul(to_all, state, out=again)
            np.add(enter[t, :2 * UNITS], again[:2 * UNITS], out=gate)
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            np.multiply(gate[UNITS:], again[2 * UNITS:], out=fresh)
            fresh += enter[t, 2 * UNITS:]
            np.tanh(fresh, out=fresh)
            after = np.subtract(state, fresh, out=states[t])
            after *= gate[:UNITS]
            after += fresh
            state = after
        return states, (prior, gates[:, :UNITS], gates[:, UNITS:], new, inner[:, 2 * UNITS:])

    def output(self, states: np.ndarray, classes: np.ndarray, symbols: np.ndarray, slopes: list | None = None):
        """Natural log probability of each next symbol; with ``slopes``, also what to change."""
        _, _, to_class, bias, to_word, word_bias = self.weights
        order = np.argsort(classes.astype(np.int16), kind="stable")
        classes, symbols = classes[order], symbols[order]
        states = np.column_stack([states[order], np.ones(len(order), states.dtype)])  # the last one meets the bias
        rows, result, back = np.arange(BLOCK), np.empty(len(order), states.dtype), None
        if slopes is not None:
            back = np.empty((len(order), UNITS), states.dtype)
            slope = np.zeros((len(to_word), UNITS + 1), states.dtype)
        biased, to_state, ones = np.vstack([to_class, bias]), to_class.T.copy(), np.ones(max(to_class.shape[1], len(to_word)), states.dtype)
        for first in range(0, len(order), BLOCK):  # so small that all of it stays in the processor's cache
            part = slice(first, first + BLOCK)
            own, wanted = states[part], classes[part]
            e = own @ biased
            chosen = e[rows[:len(own)], wanted]
            np.exp(e, out=e)  # states and weights are bounded, so this cannot overflow
            total = e @ ones[:e.shape[1]]
            np.subtract(chosen, np.log(total), out=result[part])
            if slopes is not None:
                e[rows[:len(own)], wanted] -= total
                total = total[:, None]
                np.divide(e @ to_state, total, out=back[part])
                change = (own / total).T @ e
                slopes[2] += change[:-1]
                slopes[3] += change[-1]
        words, sums, rows = np.column_stack([to_word, word_bias]), np.zeros_like(result), np.arange(len(order))
        ends, edges = np.searchsorted(classes, np.arange(len(self.edges))).tolist(), self.edges.tolist()
        for first, last, a, b in zip(ends, ends[1:], edges, edges[1:], strict=False):
            if b - a > 1 and last > first:
                own = states[first:last]
                e = own @ words[a:b].T
                np.exp(e, out=e)
                total = np.matmul(e, ones[:b - a], out=sums[first:last])
                if slopes is not None:
                    e[rows[:last - first], symbols[first:last] - a] -= total
                    total = total[:, None]
                    back[first:last] += (e @ to_word[a:b]) / total
                    np.matmul(e.T, own / total, out=slope[a:b])
        at = np.flatnonzero(sums)
        result[at] += np.einsum("ij,ij->i", states[at], words[symbols[at]]) - np.log(sums[at])
        if slopes is not None:
            slopes[4:] = slope[:, :-1], slope[:, -1]
            back[order] = back.copy()
        result[order] = result.copy()
        return result, back


class Lanes:
    """Documents dealt to lanes of nearly equal length, to be read side by side."""

    def __init__(self, lengths: np.ndarray, most: int):
        longest = int(lengths.max())
        n = max(1, min(most, len(lengths), -(-int(lengths.sum()) // longest)))
        heap = [(0, lane) for lane in range(n)]
        self.lane, self.start = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for i in np.argsort(-lengths, kind="stable").tolist():
            at, lane = heap[0]
            self.lane[i], self.start[i] = lane, at
            heapq.heapreplace(heap, (at + int(lengths[i]), lane))
        self.steps = max(heap)[0]
        self.cells = np.repeat(self.lane + n * (self.start - (np.cumsum(lengths) - lengths)), lengths) + n * np.arange(lengths.sum())
        self.shape = self.steps, n

    def spread(self, values: np.ndarray, empty: int) -> np.ndarray:
        """One row of ``values`` for each step, with a column for each lane."""
        out = np.full(self.shape[0] * self.shape[1], empty, values.dtype)
        out[self.cells] = values
        return out.reshape(self.shape)


def read(network: Network, vocab: Vocabulary, symbols: np.ndarray, lengths: np.ndarray, lanes: int,
         learn=None) -> np.ndarray:
    """Natural log probability of every symbol given all before it in its document.

    ``learn`` gets the slope of every weight after each window, then the symbols read in it, and the number of tokens.
    """
    layout = Lanes(lengths, lanes)
    target = layout.spread(symbols, -1)
    first = np.zeros(len(symbols), bool)
    first[np.cumsum(lengths) - lengths] = True
    opens = layout.spread(first, False)
    end = vocab.end
    before = np.full_like(target, end)
    before[1:] = np.where(opens[1:] | (target[:-1] < 0), end, target[:-1])
    result = np.zeros(target.shape, np.float32)
    state = np.zeros((UNITS, target.shape[1]), np.float32)
    window = WINDOW if learn else 4 * WINDOW  # without learning, windows change nothing but the speed
    for a in range(0, layout.steps, window):
        b = min(a + window, layout.steps)
        states, held = network.steps(state, before[a:b], opens[a:b])
        state, wanted = states[-1], target[a:b]
        real = wanted >= 0
        slopes = [np.zeros_like(w) for w in network.weights[:4]] + [None] * 2 if learn else None
        found = states.transpose(0, 2, 1)[real]
        result[a:b][real], back = network.output(found, vocab.classes[wanted[real]], wanted[real], slopes)
        if learn:
            later = np.zeros_like(states)
            later.transpose(0, 2, 1)[real] = back
            _through_time(network, before[a:b], opens[a:b], later, held, slopes)
            learn([*slopes, np.flatnonzero(np.bincount(before[a:b].ravel()))], len(found))
    return result.ravel()[layout.cells]


def _through_time(network, before, opens, back, held, slopes) -> None:
    """Carry the slopes of a window's outputs back to its first step."""
    prior, keep, reset, new, inner = held
    to_keep, to_new, to_reset = (prior - new) * keep * (1 - keep), (1 - keep) * (1 - new * new), inner * reset * (1 - reset)
    again, carried = network.weights[1], np.zeros_like(back[0])
    entered = np.empty((len(back), 3 * UNITS, back.shape[2]), back.dtype)
    recurrent = np.empty_like(entered)
    opening = opens.any(1).tolist()
    for t in reversed(range(len(back))):
        d, slope = back[t], recurrent[t]
        d += carried
        candidate = np.multiply(d, to_new[t], out=entered[t, 2 * UNITS:])
        np.multiply(d, to_keep[t], out=slope[:UNITS])
        np.multiply(candidate, to_reset[t], out=slope[UNITS:2 * UNITS])
        np.multiply(candidate, reset[t], out=slope[2 * UNITS:])
        carried = again @ slope
        d *= keep[t]
        carried += d
        if opening[t]:
            carried *= ~opens[t]
    entered[:, :2 * UNITS] = recurrent[:, :2 * UNITS]
    slopes[1] += (prior @ recurrent.transpose(0, 2, 1)).sum(0)
    cells = before[:, None] * (3 * UNITS) + np.arange(3 * UNITS)[:, None]
    np.add.at(slopes[0].reshape(-1), cells.ravel(), entered.ravel())


class Learner:
    """Gradient steps that shrink for a weight with the slopes it has had."""

    def __init__(self, network: Network, rate: float = 0.1):
        self.network, self.rate = network, rate
        self.seen = [np.full_like(w, 1e-6) for w in network.weights]

    def __call__(self, slopes: list[np.ndarray], n: int) -> None:
        *slopes, words = slopes
        for k, (weight, slope, seen) in enumerate(zip(self.network.weights, slopes, self.seen, strict=True)):
            at = slice(None) if k else words  # what has no slope stays as it is
            slope = slope[at] / np.float32(max(n, 1))
            squares = slope * slope
            squares += seen[at]
            seen[at] = squares
            slope *= self.rate
            slope /= np.sqrt(squares, out=squares)
            changed = np.subtract(weight[at], slope, out=slope)
            weight[at] = np.clip(changed, -LARGEST, LARGEST, out=changed) if weight.ndim > 1 else changed


def _symbols(vocab: Vocabulary, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Entries of the vocabulary, with rare words by ending after its last, and tokens of each text; places and words of the rare."""
    found, lengths = tokens(texts)
    ids = pc.fill_null(pc.index_in(found, value_set=vocab.lookup), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    places = np.flatnonzero(ids < 0)
    rare = found.take(pa.array(places))
    ids[places] = [len(vocab.words) + ending(w) for w in rare.to_pylist()]
    return ids, lengths, places, rare


def _pieces(part: int, n: int, weights: list[np.ndarray]) -> pa.RecordBatch:
    """The weights of a learner that read ``n`` tokens, cut up to be averaged side by side."""
    cut = np.array_split(np.concatenate([w.ravel() for w in weights]), PIECES)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(PIECES, dtype=np.int32)), pa.array([part] * PIECES, pa.int32()), pa.array([n] * PIECES, pa.int64()),
         pa.array([c.tobytes() for c in cut], pa.binary())], ["piece", "part", "n", "weights"])


def _averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by piece: the mean of each piece, in which every token counts the same."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([(total / n).astype(np.float32).tobytes()])], ["piece", "weights"])

    piece, total, n = None, 0.0, 0
    for batch in batches:
        for own, read_, blob in zip(*(batch.column(c).to_pylist() for c in ("piece", "n", "weights")), strict=True):
            if own != piece:
                if piece is not None:
                    yield row()
                piece, total, n = own, 0.0, 0
            total, n = total + np.frombuffer(blob, np.float32).astype(np.float64) * read_, n + read_
    if piece is not None:
        yield row()


def train(docs: DataFrame, vocab: Vocabulary, key: str, text: str, rounds: int = 3, each: int = 1_000_000) -> Network:
    """Train on all ``docs`` in every round.

    Every learner trains a copy of the network on its part of the documents, about ``each``
    tokens, so a larger corpus has more learners.  The copies are averaged after every round.
    """
    spark, network = docs.sparkSession, Network(vocab)
    parts = max(1, vocab.total // each)
    dealt = docs.select(F.col(text).alias("text"), F.xxhash64(F.col(key), F.lit(4)).alias("_at")).repartition(parts, "_at")
    dealt = stored(dealt.sortWithinPartitions("_at", F.xxhash64("text")).select("text", F.spark_partition_id().alias("part")),
                   "language-model-parts")
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast((vocab, network))

        def work(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            vocab, start = shared.value
            vocab.prepare()
            part, n = None, 0
            for batch in batches:
                # A file holds one part; a task may read several files.
                for own in pc.unique(batch.column("part")).to_pylist():
                    if own != part:
                        if part is not None:
                            yield _pieces(part, n, learner.network.weights)
                        learner, part, n = Learner(start.copy(), 0.1 / (1 + turn)), own, 0
                    for some, _ in slices([batch.filter(pc.equal(batch.column("part"), own))], limit=READ_BYTES):
                        ids, lengths, _, _ = _symbols(vocab, some.column("text"))
                        read(learner.network, vocab, vocab.symbols[ids], lengths, LANES, learner)
                        n += len(ids)
            if part is not None:
                yield _pieces(part, n, learner.network.weights)

        trained = (dealt.mapInArrow(work, "piece int, part int, n long, weights binary")
                   .repartition("piece").sortWithinPartitions("piece", "part")
                   .mapInArrow(_averages, "piece int, weights binary").collect())
        if trained:
            network.fill(np.frombuffer(b"".join(r.weights for r in sorted(trained, key=lambda r: r.piece)), np.float32))
        shared.unpersist()
    return network


def score(docs: DataFrame, counts: DataFrame, vocab: Vocabulary, network: Network, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text and its end; null counts as empty text.
    ``base_score`` is that of words drawn by their counts alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocab, network))
    denominator = vocab.total + 0.5 * (vocab.distinct + 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, network = shared.value
        vocab.prepare()
        known = len(vocab.words)
        base = np.concatenate([vocab.base, np.zeros(ENDINGS)])
        share = np.concatenate([vocab.share, np.zeros(ENDINGS)])
        for batch, _ in slices(batches, limit=READ_BYTES):
            ids, lengths, places, words = _symbols(vocab, batch.column("text"))
            rows = batch.column("_row").to_numpy(zero_copy_only=False)
            rare = pa.table({"row": np.repeat(rows, lengths)[places], "word": words}).group_by(
                ["row", "word"], use_threads=False).aggregate([("word", "count")]).combine_chunks()
            more = len(rare)
            chance = read(network, vocab, vocab.symbols[ids], lengths, 256) / np.log(10) + share[ids]
            first = np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(v.astype(np.float64), first) for v in (ids < known, base[ids], chance)]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([batch.column("key"), pa.nulls(more, batch.column("key").type)]),
                 pa.array(np.concatenate([rows, rare["row"].to_numpy()])),
                 pa.concat_arrays([pa.nulls(len(rows), pa.binary()), *rare["word"].chunks]),
                 pa.array(np.concatenate([lengths, rare["word_count"].to_numpy()])),
                 *[pa.array(np.concatenate([s, np.zeros(more)])) for s in sums]],
                ["key", "_row", "word", "n", "known", "base", "chance"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("_row"), F.col(text).alias("text"))
    read_ = stored(rows.mapInArrow(
        work, f"key {kind}, _row long, word binary, n long, known double, base double, chance double"), "language-model-scores")
    # Words outside the vocabulary get their counts by a join.
    rest = counts.filter((F.col("n") < vocab.least) | (F.length("word") > LONGEST)).select("word", F.col("n").alias("_count"))
    ends = F.array(*[F.lit(float(t + 0.5 * (d + 1))) for t, d in zip(vocab.class_total, vocab.class_distinct, strict=True)])
    count, times = F.coalesce("_count", F.lit(0)), F.col("n")
    rare = read_.filter("word is not null").join(rest, "word", "left").groupBy("_row").agg(
        F.sum(F.when(count > 0, times).otherwise(0)).alias("_known"),
        F.sum(times * F.log10((count + 0.5) / F.lit(float(denominator)))).alias("_base"),
        F.sum(times * F.log10((count + 0.5) / F.get(ends, _ending(F.col("word"))))).alias("_chance"))

    def whole(name: str) -> Column:
        return F.col(name) + F.coalesce(f"_{name}", F.lit(0))

    return read_.filter("word is null").join(rare, "_row", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_tokens"), whole("known").cast("long").alias("n_known"),
        whole("base").alias("base_score"), whole("chance").alias("score"))


def held_out() -> Column:
    return documents.in_fold("doc_id", 5, 1)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a fifth of them is held out of all counts and training."""
    docs = documents.read(spark, root)
    known = docs.filter(~held_out())
    counts = stored(count_words(known), "word-counts")
    vocab = vocabulary(counts)
    network = train(known, vocab, "doc_id", "text", rounds=1)
    return score(docs, counts, vocab, network).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(vocab.total).cast("long").alias("train_tokens"),
        "base_score", "score")
