"""The stages together on a small made-up corpus, and the sampling and severity models on held-out rows."""

import random

import pytest

import corpus_pipeline
from adherex.llm.importance import resample
from adherex.llm.toxicity import fit_severity, score_severity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n, seed, more=()):
    rng = random.Random(seed)
    vocab = [f"word{i}" for i in range(150)]
    return [" ".join(rng.choices(vocab, k=rng.randint(20, 120)) + (rng.choices(more, k=3) if more else [])) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    # Invented insults mark the toxic texts.
    texts = made_up_texts(300, 1) + made_up_texts(60, 2, ["blorg", "snarfish", "quagbrain"])
    toxic = [0] * 300 + [1] * 60
    texts += [texts[0] + " end", texts[1], "Mail me: someone@example.org now " + texts[2][:60]]
    item = " ".join(f"question{i}" for i in range(20))
    texts += [texts[5] + " " + item + " " + texts[6], None, "", "x"]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1 - t, t) for i, t in enumerate(toxic) if i % 3] + [(2, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, folder), name)
        assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == set(range(300)) | {362, 364, 365, 366}
    assert "[EMAIL]" in rows[362].text and "someone" not in rows[362].text
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text is not None)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(rows)


def test_severity_on_held_out_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    got = {r.doc_id: r for r in score_severity(docs, model).collect()}
    assert len(got) == docs.count()
    held_out = [i for i in range(360) if i % 3 == 0]
    assert sum(got[i].toxic == (i >= 300) for i in held_out) >= 0.97 * len(held_out)
    assert got[303].expected_severity > got[3].expected_severity


def test_severity_without_labels(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_severity(docs, model).where("toxic = 1").count() == 0


def test_importance_sample_prefers_the_target(spark):
    good, bad = made_up_texts(200, 5), [t.replace("word", "junk") for t in made_up_texts(100, 6)]
    rows = list(enumerate(good + bad + [None, ""]))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, log_weight int")
    target = docs.where("doc_id < 200 and doc_id % 2 = 0").select("doc_id")
    got = [r.doc_id for r in resample(docs, target, 200 / 302).collect()]
    assert len(got) == len(set(got)) == 200
    assert sum(i < 200 for i in got) >= 195
    assert resample(docs.limit(0), target, 0.5).collect() == []
