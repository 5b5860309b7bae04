import random
from functools import partial

import corpus_pipeline
from corpus import ODD_TEXTS, documents, prose

from placepulse.llm import source_mixing
from placepulse.session import remove_scratch


def test_stages_hand_on_documents(spark):
    rng = random.Random(1)
    texts = [prose(i, rng.randint(20, 200)) for i in range(150)]
    texts += texts[:20] + [t + " more" for t in texts[20:40]] + ODD_TEXTS
    docs = documents(spark, texts, lang=["xx"] * len(texts), source=[rng.choice(["a", "b", None]) for _ in texts])
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = docs.sparkSession.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.collect()})
    languages, copies, similar, mixed = ids
    assert set(range(150)) <= languages and not {1, 2, 3} & {i - 190 for i in languages}
    assert copies.isdisjoint(range(20)) and set(range(150, 170)) <= copies
    assert set(range(20, 40)) <= similar and similar.isdisjoint(range(170, 190))
    assert mixed <= similar
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(encoded) == docs.count()
    assert all(r.n_tokens == len(r.ids.split()) for r in encoded)


def test_stages_leave_other_columns_alone(spark):
    names = ["target", "source_size", "_size", "_language", "_score", "_rejected", "_gone", "_doc", "_id", "_digest"]
    texts = [*[prose(i, 80) for i in range(40)], *ODD_TEXTS]
    docs = documents(spark, texts, lang=["xx"] * len(texts), source=["s"] * len(texts), **{n: [7 * i for i in range(len(texts))] for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        rows = docs.collect()
        assert rows and all(r[n] == 7 * r.doc_id for r in rows for n in names)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == len(rows)


def test_empty_corpus(spark):
    docs = documents(spark, ["a"], lang=["xx"], source=["s"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_scratch_folders_can_be_removed(spark):
    docs = documents(spark, ["a b", "c"], source=["s", "t"])
    plan = partial(source_mixing.plan_mix, docs)
    plan()
    assert remove_scratch(spark) > 0 and remove_scratch(spark) == 0
