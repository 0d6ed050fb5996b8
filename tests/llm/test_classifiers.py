"""Classifiers on documents and labels made up for these tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metavault.llm import bytehash, samples, toxicity
from metavault.llm.quality import score_quality
from metavault.llm.samples import remainder
from metavault.llm.toxicity import _threshold, score_toxicity


@pytest.mark.parametrize("score, label, sign", [(score_toxicity, "toxic", "rotten"), (score_quality, "quality", "Well written.")])
def test_held_out_rows_are_told_apart(spark, score, label, sign):
    r = random.Random(3)
    texts = ["".join(r.choice(["the of ", "lake ", "stone ", "river ", "moss "]) + (f"{sign} " if n % 2 and i % 9 == 4 else "") for i in range(60)) for n in range(300)]
    rows = [(n, t, "x") for n, t in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (None, "moss", "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, predicted string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)] + [(0, 0), (5, None), (None, 1)], f"doc_id long, {label} int")
    got = score(docs, labels, remainder(3) != 1).cache()
    assert got.count() == len(rows) and not got.where("score is null or score not between 0 and 1").count()
    held = got.where((remainder(3) == 1) & (F.col("doc_id") < 300))
    assert held.where("predicted = doc_id % 2").count() >= 0.95 * held.count()
    assert score(docs.limit(0), labels, F.lit(True)).count() == 0
    assert score(docs, labels.limit(0), F.lit(True)).count() == len(rows)


def test_toxicity_learns_from_every_label_and_whole_texts(spark, monkeypatch):
    """The telling words stand behind a long start that all texts share."""
    monkeypatch.setattr(samples, "SAMPLE_ROWS", 10)
    monkeypatch.setattr(samples, "SAMPLE_CHARS", 50)
    start = "moss lake stone river " * 10
    docs = spark.createDataFrame([(n, start + ("rotten" if n % 2 else "gravel")) for n in range(400)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic")
    seen = toxicity._word_counts(toxicity._encoded(samples.labelled_documents(docs.union(docs), labels, "toxic", F.lit(True))))
    assert seen[0].sum(axis=0).tolist() == [200, 200]
    words = toxicity._buckets(next(bytehash.slices(pa.array(["rotten gravel moss"]))))[0]
    assert seen[1].sum(axis=0)[:, words].tolist() == [[0, 200, 200], [200, 0, 200]]
    assert toxicity.score_toxicity(docs, labels, F.lit(True)).where("predicted <> doc_id % 2").count() == 0


def test_slight_lean_stays_slight_in_many_texts():
    """Seen in 44 of 100 toxic texts and 40 of 100 clean ones, a word says little, be there 1,000 texts or a million."""
    for n in (1_000, 1_000_000):
        slight, telling = toxicity._evidence(np.array([n, n]), np.array([[40 * n // 100, 0], [44 * n // 100, n // 4]]))
        assert 0 <= slight < 0.1 and telling > 0.4


def test_threshold_follows_the_mix_of_all_labels(spark, monkeypatch):
    """A word in all 50 toxic texts and in 190 clean ones rejects nothing, however few texts are sampled."""
    docs = spark.createDataFrame([(n, "rotten" if n < 50 or n % 5 == 0 else "moss") for n in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n < 50)) for n in range(1000)], "doc_id long, toxic int")
    for most in (1000, 50):
        monkeypatch.setattr(samples, "SAMPLE_ROWS", most)
        sample = samples.labelled_sample(docs, labels, "toxic", F.lit(True)).to_pandas()
        assert sample.groupby("label").weight.sum().tolist() == pytest.approx([950, 50])
        assert _threshold((sample.text == "rotten").to_numpy(float), sample.label.to_numpy(), sample.weight.to_numpy()) > 1
