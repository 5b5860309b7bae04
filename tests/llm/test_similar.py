import random
import re

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD_TEXTS, documents, look_alikes, prose

from placepulse.llm import frequency, jaccard_join
from placepulse.llm.components import components
from placepulse.llm.jaccard_join import Region, Similar


def shingle_set(text, size):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(sets, least):
    """Smallest reachable index by comparing all pairs."""
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= least * (len(sets[i]) + len(sets[j]) - both):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def edited(text, rng, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size,least,large", [(3, 90, 1000), (5, 80, 1000), (3, 90, 4), (5, 80, 4)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, least, large):
    monkeypatch.setattr(jaccard_join, "LARGE", large, raising=False)
    rng = random.Random(size)
    texts = [*ODD_TEXTS, *look_alikes(), "one two", "One  two", "two one"]
    for n in (4, 9, 12, 20, 33, 60, 150, 400):
        for k in range(6):
            base = prose(rng.random(), n)
            texts += [base, base.upper(), *[edited(base, rng, rng.randint(0, 1 + n // 25)) for _ in range(5)], base + " more"]
    rng.shuffle(texts)
    sets = [shingle_set(t, size) for t in texts]
    rows = jaccard_join.similar_groups(documents(spark, texts, group=[1] * len(texts)), Similar(size, least)).collect()
    assert len(rows) == len(texts)
    expected = groups(sets, least)
    assert len(set(expected)) < len(texts) - 100
    for r in rows:
        assert (r.n_shingles, r.group) == (len(sets[r.id]), expected[r.id])


def test_similar_sets_share_a_rare_shingle():
    rng = np.random.default_rng(2)
    rule = Similar(3, 90)
    for n in [*range(1, 40), 100, 271, 1000]:
        for _ in range(10):
            a = rng.integers(1, 1 << 62, n).astype(np.uint64)
            b = np.concatenate([a[int(rng.integers(0, n // 18 + 1)):], rng.integers(1, 1 << 62, int(rng.integers(0, n // 18 + 1))).astype(np.uint64)])
            both = len(np.intersect1d(a, b))
            if 100 * both < 90 * (len(a) + len(b) - both):
                continue
            values = np.concatenate([a, b])
            common = np.where(np.isin(values, np.intersect1d(a, b)), 1 + values % np.uint64(3), values % np.uint64(2))
            made, counts = jaccard_join.signatures(values, np.array([len(a), len(b)]), common, rule)
            assert np.intersect1d(made[:counts[0]], made[counts[0]:]).size


def test_frequencies_are_never_too_low(spark):
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 1 << 63, 500).astype(np.uint64) * np.uint64(2)
    held = np.repeat([1, 2, 7, 8, 100], 100)
    parts = np.array_split(rng.permutation(np.repeat(hashes, held)), 3)
    rows = [(r["part"], r["hashes"]) for p in parts for r in frequency.by_part(p).to_pylist()]
    maps = frequency.bitmaps(spark.createDataFrame(rows, "part int, hashes binary"), 24)
    found = frequency.levels(maps, hashes)
    expected = np.repeat([0, 1, 1, 2, 3], 100)
    assert (found >= expected).all() and (found == expected).mean() > 0.99


def test_regions_lose_no_link():
    rng = np.random.default_rng(4)
    rule = Similar(3, 80)
    for spread in (5, 30, 200):
        cores = [rng.choice(5000, 60, replace=False) for _ in range(8)]
        sets = []
        for i in range(400):
            keep = rng.permutation(cores[i % 8])[:60 - int(rng.integers(0, 12))]
            sets.append(np.unique(np.concatenate([keep, rng.integers(5000, 5000 + spread, int(rng.integers(0, 10)))])).astype(np.uint64))
        region = Region(sets, rule)
        region.join(np.arange(len(sets)))
        expected = groups([set(s.tolist()) for s in sets], 80)
        found = [region.root(i) for i in range(len(sets))]
        assert len({*zip(found, expected, strict=True)}) == len(set(found)) == len(set(expected))


def test_a_large_group_of_near_copies_is_not_left_to_one_task(spark):
    rng = random.Random(5)
    base = prose(6, 300)
    docs = documents(spark, [edited(base, rng, 2) for _ in range(1500)] + [prose(7, 300), edited(prose(7, 300), rng, 1)])
    texts = docs.selectExpr("if(doc_id < 1500, 0L, 1500L) region", "doc_id id", "text")
    left, links = jaccard_join._thin_out(texts, texts.selectExpr("region", "id _rep"), Similar())
    assert sorted(r["_rep"] for r in left.collect()) == [1500, 1501]
    assert {r.root for r in components(links).collect()} == {0}


def test_documents_that_share_only_rare_shingles_stay_apart(spark, monkeypatch):
    # A chain: each document quotes a rare line of the one before, and none is similar to another.
    lines = [prose(1000 + k, 8, 1 << 40) for k in range(300)]
    texts = [f"{lines[k - 1]} {prose(k, 80, 1 << 40)} {lines[k]}" for k in range(1, 300)]
    regions = []
    thin_out = jaccard_join._thin_out
    monkeypatch.setattr(jaccard_join, "_thin_out", lambda t, c, r: regions.append(c.count()) or thin_out(t, c, r))
    rows = jaccard_join.similar_groups(documents(spark, [*texts, texts[9] + " end"])).collect()
    assert regions == [2]
    assert {r.id: r.group for r in rows if r.group != r.id} == {299: 9}


def test_blocks_of_a_large_region_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 4000)
    rng = random.Random(11)
    base = prose(12, 100)
    texts = [edited(base, rng, rng.randint(1, 9)) for _ in range(60)]
    expected = groups([shingle_set(t, 3) for t in texts], 80)
    assert 1 < len(set(expected)) < 60
    rows = jaccard_join.similar_groups(documents(spark, texts), Similar(3, 80)).collect()
    assert [r.group for r in sorted(rows)] == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299), (299, 301)]
    frame = spark.createDataFrame(edges, "a long, b long")
    found = {r.node: r.root for r in components(frame).collect()}
    assert all(found[i] == 0 for i in range(41)) and all(found[i] == 100 for i in range(100, 160))
    assert found[301] == found[300] == 299
    assert components(frame.limit(0)).count() == 0


def test_dropping_similar_documents(spark):
    base = prose(9, 200)
    docs = documents(spark, [base, base + " end", None, "", prose(10)], source=["s"] * 5)
    kept = jaccard_join.drop_similar(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert jaccard_join.drop_similar(docs.limit(0)).count() == 0


def test_hashes_to_count_travel_in_small_rows():
    # Made-up words; Spark hands on 10,000 rows at once, so the size of a row sets the memory of a task.
    texts = [" ".join(f"w{i * 7919 + n}" for n in range(8000)) for i in range(64)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    sizes = [len(h) for rows in jaccard_join._shingle_hashes(jaccard_join.Similar())(iter([batch])) for h in rows["hashes"].to_pylist()]
    assert 10_000 * sum(sizes) / len(sizes) < 24 << 20
