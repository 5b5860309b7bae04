import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD_TEXTS, documents, prose

from placepulse.llm import passage_dedup


def expected(texts, length=50):
    """(kept bytes, removed, spans) by looking up every passage; ids are positions."""
    first, out = {}, []
    for i, text in enumerate(t.encode() if t else b"" for t in texts):
        for k in range(len(text) - length + 1):
            first.setdefault(text[k:k + length], i)
    for i, text in enumerate(t.encode() if t else b"" for t in texts):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if first[text[k:k + length]] < i:
                gone[k:k + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((bytes(np.frombuffer(text, np.uint8)[~gone]), int(gone.sum()), spans))
    return out


@pytest.mark.parametrize("shard,sliced", [(40_000, 8 << 20), (7, 3000)])
def test_result_equals_a_plain_search(spark, monkeypatch, shard, sliced):
    rng = random.Random(shard)
    passages = [prose(i, rng.randint(8, 60)) for i in range(12)]
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for i in range(150):
        parts = [prose(1000 + i, rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 2)
            parts += [p[a:rng.randint(a, len(p))], prose(rng.random(), rng.randint(0, 9))]
        texts.append(" ".join(parts))
    # Zero bytes inside passages and at their ends.
    texts += ["\0" * 55, "\0" * 60, "ab\0\0" * 20, "b\0\0ab" * 14 + "\0" * 9, *["q" * n + "\0" * (70 - n) for n in (3, 9, 52)]]
    texts += [p[:60] + "\0" * k for k, p in enumerate(passages)] + [p[:60] + "\0" * 5 + "x" for p in passages]
    texts += [texts[60], texts[61] + "x", "ab" * 400, "ba" * 90, "y" * 49, "y" * 50, "z" + "y" * 50]
    rng.shuffle(texts)
    docs = documents(spark, texts, n_bytes=[0] * len(texts))
    wanted = expected(texts)
    if sliced < 8 << 20:  # small shards, in this process, so that passages go on from one to the next
        monkeypatch.setattr(passage_dedup, "SHARD", shard)
        merger, rows = passage_dedup.Merger(), []
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        for _, part in passage_dedup.slices([batch], limit=1 << 30):
            for a, o, at, n in zip(*passage_dedup.stretches(part), strict=True):
                rows.append((int(a), int(o), int(at - part.bounds[o]), part.data[at:at + n + 49].tobytes()))
        rows.sort(key=lambda r: r[:2])
        gone = [np.zeros(len((t or "").encode()), bool) for t in texts]
        for k in range(0, len(rows), shard):
            anchor, doc, first, text = zip(*rows[k:k + shard], strict=True)
            for found in merger.shard(np.array(anchor, np.uint64), np.array(doc), np.array(first), pa.array(text, pa.binary())):
                for d, a, b in zip(*found, strict=True):
                    gone[d][a:b] = True
        assert [int(g.sum()) for g in gone] == [w[1] for w in wanted]
        return
    rows = passage_dedup.remove_repeated(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (bytes(r.kept), r.n_removed, r.n_spans) == wanted[r.doc_id], texts[r.doc_id]
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())
    assert passage_dedup.remove_repeated(docs.limit(0)).count() == 0


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 4):
        parts = [bytes(rng.integers(97, 97 + letters, int(rng.integers(1, 90))).tolist()) for _ in range(30)]
        data = np.frombuffer(b"".join(parts), np.uint8)
        lengths = np.array([len(p) for p in parts])
        firsts = np.cumsum(lengths) - lengths
        ends = np.repeat(firsts + lengths, lengths)
        suffix = [data[i:min(e, i + 64)].tobytes() for i, e in enumerate(ends)]
        order = passage_dedup.suffix_array(data, ends)
        found = [suffix[i][:50] for i in order]
        assert found == sorted(found)
        shared = passage_dedup.common_prefixes(data, firsts, ends, order)
        for k in range(1, len(order)):
            a, b = suffix[order[k - 1]][:50], suffix[order[k]][:50]
            same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert shared[k] == same


def test_hashing_stretches_takes_memory_for_a_part_of_the_slice():
    rng = np.random.default_rng(5)
    texts = [bytes(t) for t in rng.integers(97, 123, (2000, 4000), np.uint8)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts, pa.binary())], ["doc", "text"])
    every = SimpleNamespace(value=np.full(1 << passage_dedup.FILTER_BITS - 3, 255, np.uint8))
    tracemalloc.start()
    try:
        rows = sum(len(b) for b in passage_dedup._stretch_hashes(every)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > 100_000 and peak < 250 << 20, (rows, peak)
