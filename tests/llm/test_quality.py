import re
from collections import Counter

import numpy as np
import pyarrow as pa
from corpus import ODD_TEXTS, documents, look_alikes, prose

from placepulse.llm import quality_rules
from placepulse.llm.bytearrays import slices


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark):
    texts = [*ODD_TEXTS, prose(1, 300, 8), prose(2), "a b c a b c\na b c\n a b c\na b c", "\n".join(look_alikes())]
    rows = quality_rules.document_statistics(documents(spark, texts, n_words=[0] * len(texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[c] for c in quality_rules.COUNTS[:5]) == counted(texts[r.doc_id]), texts[r.doc_id]


def test_statistics_do_not_depend_on_slices():
    batch = pa.RecordBatch.from_arrays([pa.array(ODD_TEXTS, pa.string())], ["text"])
    for limit in (1, 100, 1 << 20):
        parts = [quality_rules.statistics(t) for _, t in slices([batch], limit=limit)]
        for i, name in enumerate(quality_rules.COUNTS[:5]):
            assert np.concatenate([p[name] for p in parts]).tolist() == [counted(t)[i] for t in ODD_TEXTS]


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, len(quality_rules.FEATURES)))
    good = ((x[:, 0] < 0.3) | (x[:, 3] > 0.8)).astype(float)
    noisy = np.where(rng.random(4000) < 0.05, 1 - good, good)
    model = quality_rules.fit(x[:3000], noisy[:3000])
    assert ((model.score(x[3000:]) > 0) == good[3000:]).mean() > 0.93
    for f in range(3):
        grid = np.repeat(x[:50], 40, 0)
        grid[:, f] = np.tile(np.linspace(0, 1, 40), 50)
        assert (np.diff(model.score(grid).reshape(50, 40)) <= 1e-12).all()


def test_verdict_without_usable_labels(spark):
    counts = quality_rules.document_statistics(documents(spark, [prose(1), "short", None]))
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality long")
    rows = {r.doc_id: r for r in quality_rules.judge(counts, quality_rules.train(counts, labels)).collect()}
    assert rows[0].kept and not rows[0].base_failed
    assert rows[1].base_failed and rows[2].base_failed and not rows[2].kept
