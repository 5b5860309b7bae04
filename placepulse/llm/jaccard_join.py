"""Exact Jaccard similarity join on word shingles, by pivots and the triangle inequality.

Jaccard distance is a metric, so documents can be assigned to the nearest of a few
pivots, and two similar documents of different regions can only lie near the border
between them.  Those near a border are copied to the other region, and regions are
joined on their own, recursively.

Pivots tell nothing about documents that share no words with them: all lie at distance
one.  The first division is therefore made by rare shingles.  Two similar sets differ in so
few shingles that the rarest ones of each, a little more than the sets may differ in, have
one in common.  In a large corpus most documents share a rare shingle with some other, so
two of them only meet if the parities of their sets, a short summary, also leave room for
similarity.  Documents that meet, directly or through others, form one region.

A large region is thinned out before it goes to one task.  All its documents are compared
with a few pivots, wherever they are.  Those similar to a pivot are linked to it; and when all
that can be similar to a document are linked to the same pivot, it needs no other comparison.  What
is then still too large for one task is cut into blocks, and every two blocks are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placepulse.llm import documents, frequency
from placepulse.llm.bytearrays import Texts, lower, mix, repeats, shingles, slices, span_hashes, words
from placepulse.llm.components import components, runs, whole_runs
from placepulse.session import stored

FILTER_BITS = 27
LARGE, PIVOTS = 1000, 8
PARITIES = 1024
BLOCK_BYTES = 8 << 20  # of text


@dataclass(frozen=True)
class Similar:
    """Sets are similar if ``of * |intersection| >= least * |union|``, on shingles of ``size`` words."""

    size: int = 5
    least: int = 80
    of: int = 100

    def rarest(self, counts: np.ndarray) -> np.ndarray:
        """How many shingles of a set, rarest first, are sure to hold one of any similar set."""
        return np.where(counts > 0, counts - (counts * self.least + self.of - 1) // self.of + 1, 0)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all documents of a slice, in document order, and their number in each.

    A document with fewer words than ``size`` has its whole sequence as one shingle.
    """
    found = words(texts)
    hashes = span_hashes(lower(texts.data), found.starts, found.ends)
    owner, count = found.owners(), np.diff(found.first)
    out, at = shingles(hashes, found.first, size)
    values, owners = [out], [owner[at]]
    for shorter in range(1, size):
        out, at = shingles(hashes, found.first, shorter)
        whole = count[owner[at]] == shorter
        values.append(out[whole])
        owners.append(owner[at[whole]])
    values, owners = np.concatenate(values), np.concatenate(owners)
    _, later = repeats(mix(values ^ mix(owners.astype(np.uint64) + np.uint64(1))))
    values, owners = values[~later], owners[~later]
    order = np.argsort(owners, kind="stable")
    return values[order], np.bincount(owners, minlength=len(texts))


def signatures(values: np.ndarray, counts: np.ndarray, common: np.ndarray, rule: Similar) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of which two similar sets share at least one, and how many each set has.

    ``common`` ranks shingles from rare to frequent, alike in all sets; 0 is a shingle that
    no other set has, which is left out.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((values, common, owner))
    place = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    used = (place < rule.rarest(counts)[owner]) & (common[order] > 0)
    return values[order[used]], np.bincount(owner[used], minlength=len(counts))


def parities(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of PARITIES bits for each set: is the number of its shingles that fall on a bit odd?

    Two sets differ in at least as many shingles as bits.
    """
    owner, place = np.repeat(np.arange(len(counts)), counts), mix(values + np.uint64(23)) % np.uint64(PARITIES)
    bits = np.zeros((len(counts), PARITIES // 8), np.uint8)
    np.bitwise_xor.at(bits, (owner, (place >> np.uint64(3)).astype(np.int64)), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
    return bits


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                    pa.array(values.view(np.int64)))


def _shingle_hashes(rule: Similar):
    """The shingles of all documents, to be counted."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches):
            yield frequency.by_part(shingle_sets(texts, rule.size)[0])
    return work


def _sketch(rule: Similar, maps: Broadcast):
    """Per document: the size, digest and parities of its shingle set, and its signatures."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            values, counts = shingle_sets(texts, rule.size)
            digests = []
            owner = np.repeat(np.arange(len(counts)), counts)
            for salt in (21, 22):
                sums = np.zeros(len(counts), np.uint64)
                np.add.at(sums, owner, mix(values + np.uint64(salt)))
                digests.append(pa.array(sums.view(np.int64)))
            signs = signatures(values, counts, frequency.levels(maps.value, values), rule)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), *digests, _lists(*signs),
                 pa.array([row.tobytes() for row in parities(values, counts)], pa.binary())],
                ["id", "n_shingles", "digest_a", "digest_b", "signatures", "parities"])
    return work


def _may_be_similar(rule: Similar, sizes: np.ndarray, bits: np.ndarray, a, b) -> np.ndarray:
    """False where sizes or parities of the sets ``a`` and ``b`` rule out that they are similar."""
    both, apart = sizes[a] + sizes[b], np.bitwise_count(bits[a] ^ bits[b]).sum(-1, dtype=np.int64)
    return ((rule.of * np.minimum(sizes[a], sizes[b]) >= rule.least * np.maximum(sizes[a], sizes[b]))
            & (apart * (rule.of + rule.least) <= both * (rule.of - rule.least)))


def _close_links(rule: Similar):
    """From rows sorted by signature: links that connect all documents with one signature that may be similar."""
    few = 4

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "signature"):
            key, ids, sizes = (table.column(c).to_numpy() for c in ("signature", "id", "n_shingles"))
            bits = np.frombuffer(b"".join(table.column("parities").to_pylist()), np.uint64).reshape(len(key), -1)
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            count = np.diff(np.append(first, len(key)))
            small, links = np.repeat(count <= few, count), []
            for k in range(1, few):
                a = np.flatnonzero((key[k:] == key[:-k]) & small[k:])
                a = a[_may_be_similar(rule, sizes, bits, a, a + k)]
                links.append(np.stack([ids[a], ids[a + k]], 1))
            for start, n in zip(first[count > few], count[count > few], strict=True):
                rest = np.arange(start, start + n)
                while len(rest):
                    stack, rest = [rest[0]], rest[1:]
                    while stack and len(rest):
                        one = stack.pop()
                        near = _may_be_similar(rule, sizes, bits, one, rest)
                        links.append(np.stack([np.full(near.sum(), ids[one]), ids[rest[near]]], 1))
                        stack += rest[near].tolist()
                        rest = rest[~near]
            found = np.unique(np.concatenate(links), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
    return work


class Region:
    """Shingle sets that may be similar, with the classes found among them so far."""

    LEAF, PIVOTS = 48, 8

    def __init__(self, sets: list[np.ndarray], rule: Similar):
        self.rule = rule
        self.counts = np.array([len(s) for s in sets])
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        values = np.concatenate(sets)
        universe, self.codes = np.unique(values, return_inverse=True)
        held = np.bincount(self.codes)[self.codes]
        signs, n = signatures(self.codes, self.counts, np.where(held > 1, held, 0), rule)
        owner, signs = np.repeat(np.arange(len(sets)), n), np.unique(signs, return_inverse=True)[1]
        self.signs, self.signs_first = signs, np.searchsorted(owner, np.arange(len(sets) + 1))
        self.holders = owner[np.argsort(signs, kind="stable")]
        self.holders_first = np.concatenate([[0], np.cumsum(np.bincount(signs))]).astype(np.int64)
        self.open = np.zeros(len(sets), bool)
        self.marks = np.zeros(len(universe), bool)
        self.parent = np.arange(len(sets))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def overlaps(self, one: int, rows: np.ndarray) -> np.ndarray:
        """Size of the intersection of ``one`` with each of ``rows``."""
        own = self.codes[self.first[one]:self.first[one + 1]]
        self.marks[own] = True
        counts = self.counts[rows]
        starts = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(starts[-1]) + np.repeat(self.first[rows] - starts[:-1], counts)
        hits = np.add.reduceat(self.marks[self.codes[at]], starts[:-1], dtype=np.int64)
        self.marks[own] = False
        return hits

    def distances(self, one: int, rows: np.ndarray) -> np.ndarray:
        both = self.overlaps(one, rows)
        return 1 - both / (self.counts[one] + self.counts[rows] - both)

    def partners(self, one: int) -> np.ndarray:
        """The open documents that share a signature with ``one``; all similar ones are among them."""
        signs = self.signs[self.signs_first[one]:self.signs_first[one + 1]]
        starts, counts = self.holders_first[signs], np.diff(self.holders_first)[signs]
        at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        found = self.holders[at]
        return np.unique(found[self.open[found]])

    def visit(self, rows: np.ndarray) -> None:
        """Join ``rows`` with one another; a document found similar is not looked for again."""
        self.open[rows] = True
        for row in rows:
            stack = [row] if self.open[row] else []
            self.open[row] = False
            while stack:
                one = stack.pop()
                others = self.partners(one)
                if len(others):
                    both = self.overlaps(one, others)
                    near = others[self.rule.of * both >= self.rule.least * (self.counts[one] + self.counts[others] - both)]
                    for other in near:
                        a, b = self.root(one), self.root(other)
                        self.parent[max(a, b)] = min(a, b)
                    self.open[near] = False
                    stack += near.tolist()

    def join(self, rows: np.ndarray) -> None:
        """Divide ``rows`` among pivots, with those near a border in both regions, and join each."""
        if len(rows) <= self.LEAF:
            return self.visit(rows)
        table = [self.distances(rows[0], rows)]
        while len(table) < self.PIVOTS:
            table.append(self.distances(rows[np.min(table, 0).argmax()], rows))
        table = np.array(table)
        border = 2 * (1 - self.rule.least / self.rule.of) + 1e-9
        inside = table <= table.min(0) + border
        if inside.sum(1).max() > len(rows) / 2 or inside.sum() > 1.5 * len(rows):
            return self.visit(rows)  # the pivots do not tell these apart
        for region in inside:
            self.join(rows[region])
        return None


def _exact_links(rule: Similar):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "region"):
            ids = table.column("id").to_numpy()
            region = Region([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], rule)
            region.join(np.arange(len(ids)))
            roots = np.array([region.root(i) for i in range(len(ids))])
            least = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(least, roots, ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least[roots])], ["_rep", "_least"])
    return work


def _sets(rule: Similar):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            values, counts = shingle_sets(texts, rule.size)
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("region"), batch.column("id"),
                 pa.array([values[e - n:e].tobytes() for n, e in zip(counts, ends, strict=True)], pa.binary())],
                ["region", "id", "shingles"])
    return work


def _to_pivots(rule: Similar, pivots: Broadcast):
    """Distance of each document to the pivots of its region, and whether they are similar."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            values, counts = shingle_sets(texts, rule.size)
            far, near = [], []
            for region, own in zip(batch.column("region").to_pylist(), np.split(values, np.cumsum(counts)[:-1]), strict=True):
                both = np.array([np.isin(own, pivot, assume_unique=True).sum() for _, pivot in pivots.value[region]])
                either = np.array([len(own) + len(pivot) for _, pivot in pivots.value[region]]) - both
                far.append(1 - both / either)
                near.append(rule.of * both >= rule.least * either)
            ids = [[i for i, _ in pivots.value[r]] for r in batch.column("region").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("region"), batch.column("id"), pa.array(ids, pa.list_(pa.int64())),
                 pa.array([f.tolist() for f in far], pa.list_(pa.float64())), pa.array([n.tolist() for n in near], pa.list_(pa.bool_()))],
                ["region", "id", "pivots", "far", "near"])
    return work


def _thin_out(texts: DataFrame, compared: DataFrame, rule: Similar) -> tuple[DataFrame, DataFrame | None]:
    """Members of regions that are still to be compared, and the links (``a``, ``b``) found on the way.

    ``texts`` holds ``region``, ``id`` and ``text`` of all members.
    """
    spark, links, before = texts.sparkSession, None, None
    while True:
        drawn = [F.min(F.struct(F.xxhash64("_rep", F.lit(k)), "_rep"))["_rep"] for k in range(PIVOTS)]
        large = compared.groupBy("region").agg(F.count("*").alias("n"), F.array_distinct(F.array(*drawn)).alias("pivots")).filter(
            F.col("n") > LARGE).collect()
        size = sum(r.n for r in large)
        if not large or (before is not None and size > 0.9 * before):
            return compared, links
        before = size
        chosen = spark.createDataFrame([(r.region, i) for r in large for i in r.pivots], "region long, _pivot long")
        sets: dict[int, list] = {}
        for r in texts.join(F.broadcast(chosen.withColumnRenamed("_pivot", "id")), ["region", "id"]).select("region", "id", "text").mapInArrow(
                _sets(rule), "region long, id long, shingles binary").collect():
            sets.setdefault(r.region, []).append((r.id, np.frombuffer(r.shingles, np.uint64)))
        members = texts.join(F.broadcast(chosen.select("region").distinct()), "region")
        if links is not None:
            members = members.join(compared.select(F.col("_rep").alias("id")), "id", "left_semi").select("region", "id", "text")
        table = stored(members.mapInArrow(_to_pivots(rule, spark.sparkContext.broadcast(sets)),
                                          "region long, id long, pivots array<long>, far array<double>, near array<boolean>"), "pivot-distances")
        each = table.select("region", "id", F.explode(F.arrays_zip("pivots", "far", "near")).alias("_p")).select("region", "id", "_p.*")
        # The nearest document that is not similar to a pivot; none is nearer to it.
        outside = each.groupBy("region", "pivots").agg(F.min(F.when(~F.col("near"), F.col("far"))).alias("_outside"))
        reach = 1 - rule.least / rule.of + 1e-9
        done = each.filter("near").join(F.broadcast(outside), ["region", "pivots"]).filter(
            F.col("_outside").isNull() | (F.col("far") + reach < F.col("_outside"))).select(F.col("id").alias("_rep")).distinct()
        found = each.filter("near").select(F.col("id").alias("a"), F.col("pivots").alias("b"))
        links = found if links is None else links.union(found)
        compared = stored(compared.join(done, "_rep", "left_anti").select("region", "_rep"), "regions")


def _meetings(sketches: DataFrame, rule: Similar) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents which share a signature and may be similar."""
    shared = (sketches.select("id", F.explode("signatures").alias("signature"))
              .withColumn("_n", F.count("*").over(Window.partitionBy("signature"))).filter("_n > 1").drop("_n"))
    return (shared.join(sketches.select("id", "n_shingles", "parities"), "id")
            .select("signature", "id", "n_shingles", "parities")
            .repartition("signature").sortWithinPartitions("signature").mapInArrow(_close_links(rule), "a long, b long"))


def _in_blocks(texts: DataFrame, sets: DataFrame) -> tuple[DataFrame, bool]:
    """Shingle sets by the region they are joined in, and whether a region was cut.

    A region with more than BLOCK_BYTES of text becomes one region for every two of its blocks.
    """
    blocks = F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES).cast("int")
    large = stored(texts.groupBy("region").agg(blocks.alias("_blocks")).filter("_blocks > 1"), "large-regions")
    if large.isEmpty():
        return sets, False
    pairs = F.expr("transform(sequence(0, _blocks - 1), k -> xxhash64(region, least(k, _own), greatest(k, _own)))")
    cut = (sets.join(F.broadcast(large), "region").withColumn("_own", F.expr("cast(pmod(xxhash64(id), _blocks) as int)"))
           .select(F.explode(pairs).alias("region"), "id", "shingles"))
    return sets.join(F.broadcast(large), "region", "left_anti").unionByName(cut), True


def similar_groups(docs: DataFrame, rule: Similar = Similar(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``group``, the smallest id reachable by links.

    ``key`` is an integer column.  Words are compared with A-Z in lower case.  Null texts and
    texts without words have no shingles and are linked with nothing, and neither are rows
    without an id.  Documents with equal sets are one class and are compared once.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    counted = rows.select("text").mapInArrow(_shingle_hashes(rule), "part int, hashes binary")
    maps = docs.sparkSession.sparkContext.broadcast(frequency.bitmaps(counted, FILTER_BITS))  # of one size for any corpus
    sketches = stored(rows.mapInArrow(
        _sketch(rule, maps), "id long, n_shingles long, digest_a long, digest_b long, signatures array<long>, parities binary"), "shingle-sketches")
    digest = ["n_shingles", "digest_a", "digest_b"]
    known = sketches.filter("n_shingles > 0 and id is not null")
    classes = known.groupBy(*digest).agg(F.min("id").alias("_rep"))
    # Regions hold one document of each class; a class that meets no other needs no comparison.
    members = stored(components(_meetings(known.join(classes, known.id == classes["_rep"], "left_semi"), rule)).select(
        F.col("root").alias("region"), F.col("node").alias("_rep")), "regions")
    # All later steps read the texts of members only.  Of rows with one id, any may stand for it.
    texts = stored(rows.join(members.hint("shuffle_hash"), rows.id == F.col("_rep")).select("region", "id", "text"), "region-texts")
    compared, links = _thin_out(texts, members, rule)
    rest = texts if links is None else texts.join(compared.select(F.col("_rep").alias("id")), "id", "left_semi").select("region", "id", "text")
    sets, cut = _in_blocks(rest, rest.mapInArrow(_sets(rule), "region long, id long, shingles binary"))
    found = (sets.repartition("region").sortWithinPartitions("region", "id")
             .mapInArrow(_exact_links(rule), "_rep long, _least long"))
    if links is None and not cut:
        found = found.groupBy("_rep").agg(F.min("_least").alias("_least"))
    else:
        found = found.toDF("a", "b")
        found = components(found if links is None else links.union(found)).select(F.col("node").alias("_rep"), F.col("root").alias("_least"))
    group = F.when(F.col("n_shingles") > 0, F.coalesce("_least", "_rep", "id")).otherwise(F.col("id"))
    return sketches.select("id", *digest).join(classes, digest, "left").join(found, "_rep", "left").select(
        "id", "n_shingles", group.alias("group"))


def drop_similar(docs: DataFrame, rule: Similar = Similar(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of similar ones, that with the smallest id; columns of ``docs``."""
    gone = similar_groups(docs, rule, key, text).filter("group < id").select(F.col("id").alias("_gone")).distinct()
    return docs.join(gone.hint("shuffle_hash"), docs[key] == gone["_gone"], "left_anti")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by nine tenths or more."""
    return similar_groups(documents.read(spark, root), Similar(size=3, least=90)).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"))
