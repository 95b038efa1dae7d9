"""Insults in these tests are made-up words."""

import random

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm.toxicity import drop_toxic, fit_ordinal, fit_toxicity, score_toxicity


def made_up_corpus(n=1_200):
    rng = random.Random(5)
    words = [f"plain{chr(97 + i % 26)}{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(20, 200))
        if i % 4 == 0:
            for _ in range(rng.choice([1, 2, 10])):
                text[rng.randrange(len(text))] = rng.choice(["grumbolt", "snarkwick", "vileth"]) + rng.choice(["", "er", "ung"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    return rows, labels


def test_ordinal_fit_recovers_order():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 4, 600)
    rows = [dict.fromkeys(range(c), 1.0) for c in counts]
    weights, thresholds = fit_ordinal(rows, counts, 3)
    assert (weights > 0).all() and (np.diff(thresholds) > 0).all()
    score = np.array([weights[list(r)].sum() for r in rows])
    expected = (1 / (1 + np.exp(-(score[:, None] - thresholds)))).sum(1)
    assert np.abs(expected - counts).mean() < 0.2


def test_held_out_documents(spark):
    rows, labels = made_up_corpus()
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(documents, truth.where(F.col("doc_id") % 3 != 0))
    scored = {r.doc_id: r.severity for r in score_toxicity(documents, model).collect()}
    held = [(scored[i] >= 0.5, bool(t)) for i, t in labels if i % 3 == 0]
    assert np.mean([a == b for a, b in held]) > 0.98


def test_shared_tables_held_out(spark, small_corpus):
    folder = small_corpus.replace("sf0.001", "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    model = fit_toxicity(documents, labels.where(fold != 0))
    result = (score_toxicity(documents, model).join(labels.where(fold == 0), "doc_id")
              .groupBy("toxic").agg(F.avg((F.col("severity") >= 0.5).cast("int")).alias("flagged")).collect())
    flagged = {r.toxic: r.flagged for r in result}
    # one toxic label in twenty is on a text without any word that only toxic texts have
    assert flagged[1] > 0.92 and flagged[0] < 0.02


def test_odd_rows_and_empty_tables(spark, odd_rows, no_documents):
    rows, labels = made_up_corpus(400)
    truth = spark.createDataFrame([*labels, (1, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), truth)
    assert score_toxicity(odd_rows, model).where("severity < 0.5").count() == odd_rows.count()
    assert drop_toxic(odd_rows, truth.limit(0)).count() == odd_rows.count()
    assert drop_toxic(no_documents, truth).columns == no_documents.columns
