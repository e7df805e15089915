"""Each stage of the pipeline on odd rows and on none. All texts are made up for the tests."""

import random
import tempfile

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, score double"
LABELS = "doc_id long, quality int, toxic int"
WORDS = [a + b for a in ("ba", "ko", "ri", "su", "te") for b in ("lan", "mor", "nik", "pel", "ros", "tav")]


def texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        yield " ".join(rng.choices(WORDS, k=60)).capitalize() + "."


def folder(spark, docs, labels):
    path = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("labels", [[], [(k, 1, 0) for k in range(20)], [(k, None, None) for k in range(20)]])
def test_labels_that_tell_nothing_drop_nothing(spark, labels):
    docs = [(k, text, "en", 0.0) for k, text in enumerate(texts(1, 20))]
    path = folder(spark, docs, labels)
    table = spark.read.parquet(f"{path}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, table, path).count() == 20
    assert corpus_pipeline.drop_poor(spark, table, path).count() == 20


def test_stages_judge_each_row_by_its_text(spark):
    good, poor = list(texts(2, 60)), ["|| ## 00 %% " * 12 + str(k) for k in range(60)]
    docs = [(k, text, "en", 0.0) for k, text in enumerate(good + poor)]
    odd = [(0, poor[0], "en", 0.0), (None, good[1], None, None), (500, None, "en", 0.0), (501, "", "en", 0.0), (502, "long " * 60_000, "en", 0.0)]
    path = folder(spark, docs, [(k, int(k < 60), 0) for k in range(120)])
    table = spark.createDataFrame(docs + odd, DOCS)
    kept = corpus_pipeline.drop_poor(spark, table, path)
    assert kept.columns == table.columns
    pairs = {(r.doc_id, r.text) for r in kept.collect()}
    assert {(k, text) for k, text in enumerate(good)} | {(None, good[1])} <= pairs and not {text for _, text in pairs} & set(poor)
    single = corpus_pipeline.drop_near_duplicates(spark, table, path)
    assert {r.doc_id for r in single.where("doc_id >= 500").collect()} == {500, 502}  # null and empty texts are alike
    packed = corpus_pipeline.pack_sequences(spark, single, path)
    assert packed.where("doc_id is not null").select("doc_id").distinct().count() == single.where("doc_id is not null").select("doc_id").distinct().count()


def test_empty_tables_stay_empty(spark):
    path = folder(spark, [], [])
    assert corpus_pipeline.run(spark, path).count() == 0
