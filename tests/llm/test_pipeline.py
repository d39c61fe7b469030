"""The whole pipeline over a small data folder."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = found.collect()
    assert 0.7 * len(texts) < len(rows) < len(texts)
    assert all(texts[r["doc_id"]] == r["text"] for r in rows)
    assert len({r["text"] for r in rows}) == len(rows)


# What each stage drops of the odd rows, by id; a repeated row or a row without
# an id can go or stay with the others of its text.
GONE = {
    "known language": {8, 9, 10},
    "exact copies": {0, 8, 12, 17},
    "near copies": {1, 2, 3, 4, 13, 18},
    "benchmark items": set(),
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_with_odd_rows(spark, data_dir, odd_docs, no_docs, rows, name, stage):
    folder = f"{data_dir}/sf0.001"
    lang = F.when(F.col("text").rlike("[a-z]{2}"), "xx")
    docs = odd_docs.withColumn("lang", lang)
    found = stage(spark, docs, folder)
    left = found.collect()
    assert {r[0] for r in rows} - {r["doc_id"] for r in left} == GONE.get(name, set())
    if name in GONE:
        assert found.columns == docs.columns
    else:
        assert len(left) == docs.count() and all(r["token_ids"] == [] for r in left if r["text"] == "")
    assert stage(spark, no_docs.withColumn("lang", F.lit("xx")), folder).count() == 0


def test_languages_that_no_document_states(spark, data_dir, docs, rows):
    untold = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, untold, data_dir).count() == len(rows)


def test_tokens_take_one_python_worker_for_each_task(spark, data_dir, docs):
    plan = corpus_pipeline.tokens(spark, docs, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
