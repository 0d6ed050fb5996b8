"""Stages of the corpus pipeline on small, invented documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metavault.llm import toxicity

SCHEMA = "doc_id long, text string, n_chars long, score double, missing string, runs string, row string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items made up for these tests."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2, 1) for i in range(40)], "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def frame(spark, texts, first=0):
    rows = [(i, t, None if t is None else len(t), 0.5, "m", "r", "w") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def words(r, n):
    return " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(n))


def test_toxic_documents_go_and_own_columns_stay(spark, folder):
    r = random.Random(1)
    docs = frame(spark, [words(r, 30) + (" vile vile scum" * 5 if i % 2 else " kind fine day" * 5) for i in range(40)])
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.schema == docs.schema
    rows = kept.collect()
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    assert {x.doc_id for x in rows} == {x.doc_id for x in scored.where("predicted = 0").collect()}
    assert rows and not any(x.doc_id % 2 for x in rows)
    assert {(x.score, x.missing, x.runs, x.row) for x in rows} == {(0.5, "m", "r", "w")}


def test_passages_are_cut_and_own_columns_stay(spark, folder):
    r = random.Random(2)
    passage = words(r, 60)
    docs = frame(spark, ["\ufffd\x10b é" + passage + "\ufffd", "ü" + passage, "short", None, ""])
    got = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert got.columns == docs.columns
    rows = sorted(map(tuple, got.collect()))
    own = (0.5, "m", "r", "w")
    assert rows == [(0, "\ufffd\x10b é\ufffd", 6, *own), (1, "ü", 1, *own), (2, "short", 5, *own), (3, None, None, *own), (4, "", 0, *own)]


def test_near_duplicates_and_leaks_go(spark, folder):
    r = random.Random(3)
    long = words(r, 100)
    docs = frame(spark, [long, long + " end", words(r, 50), "x one two three four five six seven eight nine ten y", None]).union(frame(spark, [words(r, 9)], first=2))
    docs = docs.union(docs.where("doc_id = 2"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(x.doc_id for x in kept.collect()) == [0, 2, 2, 3, 4]
    assert sorted(x.doc_id for x in corpus_pipeline.drop_contaminated(spark, kept, folder).collect()) == [0, 2, 2, 4]
