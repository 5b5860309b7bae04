import random
import re

import pytest
from corpus import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from placepulse.llm import decontamination


def cut(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(texts, items, size):
    """(words, words hit, items) of each text, by comparing every window with every place."""
    out = []
    for text in map(cut, texts):
        hit, held = set(), set()
        for key, item in items:
            item = cut(item)
            length = min(size, len(item))
            windows = {tuple(item[k:k + length]) for k in range(len(item) - length + 1)} if item else set()
            for k in range(len(text) - length + 1):
                if tuple(text[k:k + length]) in windows:
                    hit.update(range(k, k + length))
                    held.add("" if key is None else str(key))
        out.append((len(text), len(hit), sorted(held)))
    return out


@pytest.mark.parametrize("size,block", [(10, 200_000), (4, 50)])
def test_result_equals_comparing_every_place(spark, monkeypatch, size, block):
    monkeypatch.setattr(decontamination, "BLOCK", block)
    rng = random.Random(size)
    items = [(i, prose(i, rng.randint(1, 40), 60)) for i in range(30)]
    items += [(10, "short Item"), (2, None), (31, ""), (32, "..."), (33, "ÉTÉ w1 w2"), (None, prose(5, 30, 60)), items[3], (3, "again w5 w5 w5 w5")]
    texts = [*ODD_TEXTS, "été w1 w2", "Été W1, w2", "a short. ITEM here; short item", "w5 " * 3000 + "again " + "w5-" * 5000]
    for i in range(120):
        parts = [prose(500 + i, rng.randint(0, 30), 60)]
        for _ in range(rng.randint(0, 3)):
            words = (rng.choice(items)[1] or "").split()
            a = rng.randint(0, len(words))
            parts += [" - ".join(words[a:a + rng.randint(1, 30)]).upper(), prose(rng.random(), rng.randint(0, 5), 60)]
        texts.append(" ".join(parts))
    docs = documents(spark, texts, word=[0] * len(texts), item=[1] * len(texts))
    # Repeated rows, and one id with two texts.
    docs = docs.union(docs.filter("doc_id in (30, 31)")).union(docs.filter("doc_id = 32").withColumn("doc_id", F.lit(33).cast("long")))
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("key", F.lit("clash"))
    rows = decontamination.contamination(docs, bench, size).collect()
    wanted = expected(texts, items, size)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == sorted(
        [(i, *w) for i, w in enumerate(wanted)] + [(30, *wanted[30]), (31, *wanted[31]), (33, *wanted[32])])


def test_empty_tables_and_missing_ids(spark):
    docs = documents(spark, ["one two three", None])
    bench = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert decontamination.contamination(docs.limit(0), bench).count() == 0
    assert [r.n_hit for r in decontamination.contamination(docs, bench.limit(0)).collect()] == [0, 0]
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.n_hit for r in decontamination.contamination(nameless, bench).collect()) == [0, 2]
