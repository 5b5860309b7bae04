"""Removal of passages that an earlier document also holds, by suffix arrays.

A passage is any string of LENGTH bytes.  The text of all documents would be too much to
sort, so passages are first divided by their anchor, the smallest hash of a run of
PIECE bytes in them: equal passages have equal anchors.  Stretches of text whose anchor
occurs in two documents are first compared whole, by their hashes.  Only where one anchor has
different stretches, the text of one of each is sent on.  These texts are dealt out by anchor
and read in shards.  Each shard gets a suffix array, refined by doubling the compared length,
and the common prefixes of its neighbours; shards with the same anchor are merged by binary
search for their passages in the sorted passages of those before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm import documents
from placepulse.llm.bytearrays import Texts, mix, slices, span_hashes
from placepulse.session import stored

LENGTH, PIECE = 50, 24
STRETCH = 256  # passages in a stretch at most
SHARD = 40_000  # stretches in a shard
GROUPS = 256
FINE_BITS, FILTER_BITS = 34, 28
SLICE = 8 << 20  # where equal stretches of a slice are brought together; smaller slices are faster otherwise


def _sliding(values: np.ndarray, width: int, join) -> np.ndarray:
    """Combine each value with the ``width - 1`` after it, by doubling."""
    done, size, step, length = None, 0, values, 1
    while width:
        if width & 1:
            done, size = (step, length) if done is None else (join(done, step, size, length), size + length)
        width >>= 1
        if width:
            step, length = join(step, step, length, length), 2 * length
    return done


def stretches(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one anchor: anchor, row of the slice, first byte, number of passages."""
    n = len(texts.data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none.astype(np.uint64), none, none, none

    def hashed(a, b, size, length):
        m = min(len(a), len(b) - size)
        return a[:m] * np.uint64(pow(0x9E3779B97F4A7C15, length, 1 << 64)) + b[size:size + m]

    def least(a, b, size, length):
        m = min(len(a), len(b) - size)
        return np.minimum(a[:m], b[size:size + m])

    pieces = mix(_sliding(texts.data.astype(np.uint64) + np.uint64(1), PIECE, hashed))
    anchors = _sliding(pieces, LENGTH - PIECE + 1, least)
    sizes = np.maximum(np.diff(texts.bounds) - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - texts.bounds[:-1], sizes)
    anchors = anchors[at]
    opens = np.ones(len(at), bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(opens)
    long = np.diff(np.append(first, len(at)))
    if len(long) and long.max() > STRETCH:
        parts = -(-long // STRETCH)
        first = np.repeat(first, parts) + STRETCH * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        long = np.diff(np.append(first, len(at)))
    return anchors[first], owner[first], at[first], long


def _by_part(values: np.ndarray) -> pa.RecordBatch:
    """Sorted values as a row for each run of leading bits."""
    ends = np.searchsorted(values >> np.uint64(56), np.arange(GROUPS + 1))
    short = ((values >> np.uint64(64 - FINE_BITS)) & np.uint64((1 << (FINE_BITS - 8)) - 1)).astype(np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(GROUPS, dtype=np.int32)), pa.array([short[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())],
        ["part", "anchors"])


def _anchor_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each slice, twice if in two documents."""
    for _, texts in slices(batches):
        anchors, owner, _, _ = stretches(texts)
        order = np.lexsort((owner, anchors))
        anchors, owner = anchors[order], owner[order]
        fresh = np.ones(len(anchors), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
        anchors = anchors[fresh]
        third = np.zeros(len(anchors), bool)
        third[2:] = anchors[2:] == anchors[:-2]
        yield _by_part(anchors[~third])


def _place(doc: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of a stretch's document and first byte."""
    return mix(mix(doc.astype(np.uint64)) ^ first.astype(np.uint64))


def _place_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of stretches, each twice, so that they count as shared."""
    for batch in batches:
        yield _by_part(np.sort(np.repeat(_place(batch.column("doc").to_numpy(), batch.column("first").to_numpy()), 2)))


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by part: a bitmap of the values met twice or more."""
    part, seen = None, None

    def row() -> pa.RecordBatch:
        bits = (seen == 2).reshape(-1, 1 << (FINE_BITS - FILTER_BITS)).any(1)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["part", "bits"])

    for batch in batches:
        for own, blob in zip(batch.column("part").to_pylist(), batch.column("anchors").to_pylist(), strict=True):
            if own != part:
                if part is not None:
                    yield row()
                part, seen = own, np.zeros(1 << (FINE_BITS - 8), np.uint8)
            values = np.frombuffer(blob, np.uint32)
            again = values[seen[values] > 0]
            twice = values[1:][values[1:] == values[:-1]]
            seen[values] = 1
            seen[again] = 2
            seen[twice] = 2
    if part is not None:
        yield row()


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of ``data`` ordered by what follows them up to their end; equal ones by position.

    ``ends`` holds the end of each position's stretch.  Starts from seven bytes, as numbers from
    1 so that an end comes before any byte; then only suffixes that still tie are sorted again,
    by the rank of the suffix behind the equal part.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64) + np.uint64(1)
    left = ends - np.arange(n)
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = (key << np.uint64(9)) | np.where(left > k, padded[k:k + n], np.uint64(0))
    order = np.argsort(key, kind="stable")
    fresh = np.ones(n, bool)
    fresh[1:] = key[order][1:] != key[order][:-1]
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1] + 1
    reach = 7
    while reach < left.max(initial=0):
        alone = fresh & np.append(fresh[1:], True)
        places = np.flatnonzero(~alone)
        if not len(places):
            break
        tied = order[places]
        behind = np.where(left[tied] > reach, rank[np.minimum(tied + reach, n)], 0)
        again = np.lexsort((behind, rank[tied]))
        tied, behind = tied[again], behind[again]
        order[places] = tied
        old = rank[tied]
        fresh[places[1:]] = (old[1:] != old[:-1]) | (behind[1:] != behind[:-1])
        rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1] + 1
        reach *= 2
    return order


def common_prefixes(data: np.ndarray, firsts: np.ndarray, ends: np.ndarray, order: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, up to ``depth``.

    All stretches are walked side by side.  The next suffix of a stretch shares at least
    one byte less than the last one did, so comparison goes on from there.
    """
    n = len(data)
    rank = np.zeros(n, np.int64)
    rank[order] = np.arange(n)
    stops = ends[firsts]
    result, shared, at = np.zeros(n, np.int64), np.zeros(len(firsts), np.int64), firsts.copy()
    while len(at):
        shared = np.maximum(shared - 1, 0)
        previous = order[np.maximum(rank[at] - 1, 0)]
        going = np.flatnonzero(rank[at] > 0)
        shared[rank[at] == 0] = 0
        while len(going):
            a, b, k = at[going], previous[going], shared[going]
            going = going[(k < depth) & (a + k < stops[going]) & (b + k < ends[b])]
            a, b, k = at[going], previous[going], shared[going]
            going = going[data[a + k] == data[b + k]]
            shared[going] += 1
        result[rank[at]] = shared
        at = at + 1
        more = at < stops
        at, stops, shared = at[more], stops[more], shared[more]
    return result


def _flat(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.cast(pa.large_binary())
    _, ends, data = rows.buffers()
    ends = np.frombuffer(ends, np.int64)[rows.offset:rows.offset + len(rows) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8), ends - ends[0]


class Merger:
    """Reads shards in order of anchor and document; finds passages that an earlier document holds."""

    def __init__(self):
        self.anchor, self.passages, self.docs = None, np.zeros(0, f"S{LENGTH}"), np.zeros(0, np.int64)

    def shard(self, anchor: np.ndarray, doc: np.ndarray, start: np.ndarray, text: pa.Array) -> Iterator[tuple]:
        """Yields documents with first and last byte of what they repeat."""
        data, bounds = _flat(text)
        hashes = mix(span_hashes(data, bounds[:-1], bounds[1:]) ^ anchor)
        # Whole stretches that an earlier document has are settled at once.
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        settled = doc > doc[first[which]]
        yield doc[settled], start[settled], start[settled] + np.diff(bounds)[settled]
        distinct = np.zeros(len(anchor), bool)
        distinct[first] = True
        _, group = np.unique(anchor, return_inverse=True)
        several = np.bincount(group, distinct) > 1
        carried = np.full(len(anchor), False) if self.anchor is None else anchor == self.anchor
        rows = np.flatnonzero(~settled & (several[group] | carried | (anchor == anchor[-1])))
        yield self._compare(anchor, doc, start, data, bounds, rows, carried)

    def _compare(self, anchor, doc, start, data, bounds, rows, carried) -> tuple:
        lengths = np.diff(bounds)[rows]
        firsts = np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(rows)), lengths)
        inside = np.arange(len(owner)) - firsts[owner]
        data = data[bounds[rows][owner] + inside]
        ends = (firsts + lengths)[owner]
        order = suffix_array(data, ends)
        shared = common_prefixes(data, firsts, ends, order)
        group = np.cumsum(shared < LENGTH) - 1
        docs = doc[rows][owner[order]]
        whole = ends[order] - order >= LENGTH
        least = np.full(group[-1] + 1 if len(group) else 0, np.iinfo(np.int64).max)
        np.minimum.at(least, group[whole], docs[whole])
        found = np.zeros(len(data), bool)
        found[order] = whole & (docs > least[group])
        # Passages of the last anchor may go on in the next shard, those of the first may have begun before.
        met = np.flatnonzero((ends - np.arange(len(data)) >= LENGTH) & carried[rows][owner])
        if len(met) and len(self.passages):
            wanted = self._passages(data, met)
            place = np.minimum(np.searchsorted(self.passages, wanted), len(self.passages) - 1)
            found[met] |= (self.passages[place] == wanted) & (self.docs[place] < doc[rows][owner[met]])
        last = np.flatnonzero((ends - np.arange(len(data)) >= LENGTH) & (anchor[rows][owner] == anchor[-1]))
        passages, holders = self._passages(data, last), doc[rows][owner[last]]
        if self.anchor == anchor[-1]:
            passages, holders = np.concatenate([self.passages, passages]), np.concatenate([self.docs, holders])
        by = np.lexsort((holders, passages))
        self.passages, at = np.unique(passages[by], return_index=True)
        self.anchor, self.docs = anchor[-1], holders[by][at]
        hits = np.flatnonzero(found)
        new = np.ones(len(hits), bool)
        new[1:] = (hits[1:] != hits[:-1] + 1) | (owner[hits[1:]] != owner[hits[:-1]])
        a = hits[new]
        b = hits[np.append(np.flatnonzero(new)[1:] - 1, len(hits) - 1)] if len(hits) else hits
        return doc[rows][owner[a]], start[rows][owner[a]] + inside[a], start[rows][owner[a]] + inside[b] + LENGTH

    @staticmethod
    def _passages(data: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(data[at[:, None] + np.arange(LENGTH)]).view(f"S{LENGTH}").ravel()


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merger = Merger()
    for batch in batches:
        for a in range(0, len(batch), SHARD):
            part = batch.slice(a, SHARD)
            anchor, doc, first = (part.column(c).to_numpy() for c in ("anchor", "doc", "first"))
            found = list(merger.shard(anchor.view(np.uint64), doc, first, part.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["doc", "first", "last"])


def _in_table(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values >> np.uint64(64 - FILTER_BITS)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & 1 > 0


def _table(values: DataFrame, name: str) -> Broadcast:
    """Broadcast bitmap of the values met twice or more; it has one size for any corpus."""
    bits = stored(values.repartition("part").sortWithinPartitions("part").mapInArrow(_shared_anchors, "part int, bits binary"), name).collect()
    table = np.zeros(1 << FILTER_BITS - 3, np.uint8).reshape(GROUPS, -1)
    for r in bits:
        table[r.part] = np.frombuffer(r.bits, np.uint8)
    return values.sparkSession.sparkContext.broadcast(table.ravel())


def _stretch_hashes(shared: Broadcast):
    """Hashes of all stretches with a shared anchor.

    Of equal stretches in a slice only that of the smallest id takes part; the others repeat it
    and are passed on as ``settled``, joined where they touch.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in slices(batches, limit=SLICE):
            found, row = [], 0
            for _, texts in slices([batch]):  # arrays as long as the text take many times its memory
                anchor, owner, at, count = stretches(texts)
                kept = _in_table(shared.value, anchor)
                anchor, owner, at, end = anchor[kept], owner[kept], at[kept], (at + count + LENGTH - 1)[kept]
                start = texts.bounds[owner]
                found.append((anchor, owner + row, at - start, end - start, mix(span_hashes(texts.data, at, end) ^ anchor)))
                row += len(texts)
            anchor, owner, first, last, hashes = (np.concatenate(c) for c in zip(*found, strict=True))
            doc = batch.column("doc").to_numpy()[owner]
            order = np.lexsort((doc, hashes))
            opens = np.ones(len(order), bool)
            opens[1:] = hashes[order][1:] != hashes[order][:-1]
            least = np.zeros(len(order), np.int64)
            least[order] = doc[order][np.flatnonzero(opens)[np.cumsum(opens) - 1]]
            done = np.flatnonzero(doc > least)
            fresh = np.ones(len(done), bool)
            fresh[1:] = (owner[done[1:]] != owner[done[:-1]]) | (first[done[1:]] > last[done[:-1]])
            ends = np.append(np.flatnonzero(fresh)[1:] - 1, len(done) - 1) if len(done) else done
            rest, runs = np.flatnonzero(doc <= least), done[fresh]
            rows = np.concatenate([rest, runs])
            settled = np.arange(len(rows)) >= len(rest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(settled, _place(doc[rows], first[rows]), anchor[rows]).view(np.int64)), pa.array(hashes[rows].view(np.int64)),
                 pa.array(doc[rows]), pa.array(first[rows]), pa.array(np.concatenate([last[rest], last[done[ends]]])), pa.array(settled)],
                ["anchor", "hash", "doc", "first", "last", "settled"])
    return work


def _compare_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, hash and document: stretches that an earlier document has.

    Those of the first document of each hash are passed on as ``open`` if the anchor also has other hashes.
    """
    names = ["anchor", "hash", "doc", "first", "last"]
    held = np.zeros((0, 5), np.int64)  # the first document's stretches of the last hash, not yet decided on
    joined = False  # whether the hash before had the same anchor

    def rows(table: np.ndarray, open_: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*[pa.array(table[:, k]) for k in (2, 3, 4)], pa.array(open_)], ["doc", "first", "last", "open"])

    for batch in batches:
        settled = batch.column("settled").to_numpy(zero_copy_only=False)
        table = np.column_stack([batch.column(n).to_numpy() for n in names])
        done, table = table[settled], np.concatenate([held, table[~settled]])
        if not len(table):
            yield rows(done, np.zeros(len(done), bool))
            continue
        opens = np.ones(len(table), bool)
        opens[1:] = (table[1:, :2] != table[:-1, :2]).any(1)
        heads = table[opens]
        group = np.cumsum(opens) - 1
        again = table[:, 2] > heads[group, 2]
        same = np.append(joined, heads[1:, 0] == heads[:-1, 0])
        last = group == len(heads) - 1
        several = table[~again & ~last & (same | np.append(same[1:], False))[group]]
        held, joined = table[~again & last], bool(same[-1])
        done = np.concatenate([done, table[again]])
        yield rows(np.concatenate([done, several]), np.arange(len(done) + len(several)) >= len(done))
    if joined:
        yield rows(held, np.ones(len(held), bool))


def _open_texts(wanted: Broadcast):
    """The text of stretches that have to be compared byte by byte."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            anchor, owner, at, count = stretches(texts)
            doc, first = batch.column("doc").to_numpy()[owner], at - texts.bounds[owner]
            kept = np.flatnonzero(_in_table(wanted.value, _place(doc, first)))
            data, end = texts.data.tobytes(), at + count + LENGTH - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[kept].view(np.int64)), pa.array(doc[kept]), pa.array(first[kept]),
                 pa.array([data[a:b] for a, b in zip(at[kept].tolist(), end[kept].tolist(), strict=True)], pa.binary())],
                ["anchor", "doc", "first", "text"])
    return work


def repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Parts of documents (``doc``, ``first`` and ``last`` byte, last excluded) that a smaller id also holds.

    ``key`` is an integer column; rows without an id are neither searched nor compared.
    """
    rows = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    shared = _table(rows.mapInArrow(_anchor_values, "part int, anchors binary"), "shared-anchors")
    whole = stored(rows.mapInArrow(_stretch_hashes(shared), "anchor long, hash long, doc long, first long, last long, settled boolean")
                   .repartition("anchor").sortWithinPartitions("anchor", "hash", "doc")
                   .mapInArrow(_compare_whole, "doc long, first long, last long, open boolean"), "equal-stretches")
    wanted = _table(whole.filter("open").select("doc", "first").mapInArrow(_place_values, "part int, anchors binary"), "open-stretches")
    merged = (rows.mapInArrow(_open_texts(wanted), "anchor long, doc long, first long, text binary")
              .repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(_merge, "doc long, first long, last long"))
    return whole.filter("not open").select("doc", "first", "last").union(merged)


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", details: bool = True) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``; with ``details`` also ``kept``.

    Every byte covered by LENGTH bytes that also stand in a document of smaller id goes.
    Null counts as empty text.  Repeated rows with one id give repeated rows; an empty table
    gives an empty result.  ``kept`` is binary, because a cut may fall within a character.
    """
    parts = stored(repeated_bytes(docs, key, text), "repeated-bytes").groupBy("doc").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        parts.hint("shuffle_hash"), F.col("key") == F.col("doc"), "left").drop("doc")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            out = []
            for i, (firsts, lasts) in enumerate(zip(batch.column("firsts"), batch.column("lasts"), strict=True)):
                data = texts.data[texts.bounds[i]:texts.bounds[i + 1]]
                edges = np.zeros(len(data) + 1, np.int64)
                if firsts.is_valid:
                    np.add.at(edges, firsts.values.to_numpy(), 1)
                    np.add.at(edges, lasts.values.to_numpy(), -1)
                gone = edges.cumsum()[:-1] > 0
                kept = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), *((kept,) if details else ())))
            yield pa.RecordBatch.from_arrays([batch.column("key"), *[pa.array(c) for c in zip(*out, strict=True)]], names)

    names = ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if details else [])]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * details
    return rows.mapInArrow(work, schema).withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    return remove_repeated(documents.read(spark, root), details=False)
