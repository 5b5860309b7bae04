import random
from collections import defaultdict

import pytest
from corpus import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from placepulse.llm import exact_dedup, language_id, source_mixing


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: F.length(t).cast("string")])
def test_copies_are_found_by_bytes_even_if_digests_collide(spark, digest):
    texts = [*ODD_TEXTS, *ODD_TEXTS[3:9], "aa", "ab", "ab", "ba", *["same"] * 30]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    rows = exact_dedup.find_copies(documents(spark, texts), digest=digest).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[texts[r["_id"]] or ""]
        assert (r["_keep"], r["_copies"]) == (max(group), len(group))


def test_dropping_copies_keeps_columns_and_one_row_a_text(spark):
    docs = documents(spark, ["a", "b", "a", None, "", "a"], source=["_id"] * 6, n_chars=[1] * 6)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_state_continues_over_later_feeds(spark, workdir):
    feed, groups, state = f"{workdir}/feed", f"{workdir}/groups", f"{workdir}/state"
    for ids in ([1, 2], [3], [4, 5, 6]):
        spark.createDataFrame([("d", i, "file") for i in ids], "_digest string, _id long, _file string").write.mode("append").parquet(feed)
        exact_dedup.follow_digests(spark, feed, groups, state)
    rows = spark.read.parquet(groups).orderBy("_copies").collect()
    assert [(r["_copies"], r["_keep"]["_id"]) for r in rows] == [(2, 2), (3, 3), (6, 6)]


def shares(sizes, weights, most):
    """Targets by filling up in small steps."""
    total, target = sum(sizes), [0.0] * len(sizes)
    for _ in range(200000):
        free = [i for i in range(len(sizes)) if target[i] < most * sizes[i]]
        if not free:
            break
        step = total / 200000 / sum(weights[i % 3] for i in free)
        for i in free:
            target[i] += step * weights[i % 3]
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sources = ["a", "B", "é", "b", None, "", "zz"]
    counts = [5, 900, 400, 300, 500, 40, 20]
    texts, names = [], []
    for s, n in zip(sources, counts, strict=True):
        texts += [prose(rng.random(), rng.randint(1, 60)) for _ in range(n)]
        names += [s] * n
    docs = documents(spark, [*texts, None, ""], source=[*names, "a", "none"])
    plan = source_mixing.plan_mix(docs)
    per = {r["_source"]: r for r in plan.sources.collect()}
    order = sorted(per)
    assert order[-1] == "1"  # null is last
    expected = shares([per[s].source_size for s in order], (5, 2, 1), 3)
    taken = source_mixing.apply_mix(docs, plan)
    assert taken.columns == docs.columns
    words = defaultdict(int)
    times = defaultdict(int)
    for r in taken.collect():
        words["1" if r.source is None else f"0{r.source}"] += len(r.text.split())
        times[r.doc_id] += 1
    assert max(times.values()) <= 3
    for s, target in zip(order, expected, strict=True):
        assert per[s].target == pytest.approx(target, rel=0.01, abs=2)
        assert abs(words[s] - target) <= 62  # within one document
    again = source_mixing.apply_mix(docs.repartition(5), source_mixing.plan_mix(docs.repartition(3)))
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in taken.collect())


def test_mix_of_nothing(spark):
    docs = documents(spark, [None, ""], source=["a", None])
    assert source_mixing.apply_mix(docs, source_mixing.plan_mix(docs)).count() == 0
    assert source_mixing.apply_mix(docs.limit(0), source_mixing.plan_mix(docs.limit(0))).count() == 0


def speech(rng, language):
    """Invented sentences whose syllables differ by language."""
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "rt"], "cc": ["éa", "ou", "çen", "qu"]}[language]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(3, 80)))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    langs = [rng.choice(["aa", "bb", "cc"]) for _ in range(900)]
    docs = documents(spark, [speech(rng, x) for x in langs], lang=langs)
    model = language_id.train(docs.filter("doc_id < 600"))
    rows = language_id.identify(docs.filter("doc_id >= 600"), model).collect()
    assert sum(r["_language"] == r.lang for r in rows) >= 0.98 * len(rows)
    assert sum(r["_rejected"] for r in rows) <= 0.02 * len(rows)
    odd = language_id.identify(documents(spark, ODD_TEXTS, _score=[1] * len(ODD_TEXTS)).withColumnRenamed("_score", "score"), model)
    for r in odd.collect():
        assert (r["_language"] == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r["_score"] <= 1
    none = language_id.train(docs.limit(0))
    assert {r["_language"] for r in language_id.identify(docs.limit(5), none).collect()} == {"und"}
