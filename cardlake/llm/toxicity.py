"""Toxicity grading with a cumulative-link ordinal regression.

Severity is an ordered grade 0..K (0: not toxic). One weight vector over sparse
text features is shared by all grades; each grade k has its own threshold, and

    P(severity >= k) = sigmoid(weights . features - threshold_k)

with increasing thresholds. A document's score is its expected severity, the sum
of those probabilities. Features are the words of a text and the first four and
five letters of longer words, so that inflected and compounded forms count too.

The model is fitted on a bounded sample of labelled documents; every document is
scored over its whole text in one pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.shared import bounded_sample, read_table

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5)
# Distinct words whose features a task remembers before it starts afresh.
CACHED_WORDS = 200_000
# Log-likelihood ratio from which a feature counts as tied to toxicity (p = 0.0000006).
LEAST_RATIO = 25.0


def word_features(word: str) -> list[str]:
    """The word itself and its marked beginnings."""
    return [word, *(f"{word[:n]}~" for n in STEM_LENGTHS if len(word) > n)]


class FeatureLookup(dict):
    """word -> indexes of its features in the model, filled as words are met."""

    def __init__(self, index: dict[str, int]):
        super().__init__()
        self.index = index

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.index[f] for f in word_features(word) if f in self.index)
        return found


def known_features(text: str | None, lookup: FeatureLookup) -> dict[int, float]:
    """The model's features in the text, with the value log2(1 + occurrences) of each."""
    found = Counter(i for w in WORD.findall((text or "").lower()) for i in lookup[w])
    return {i: math.log2(1 + n) for i, n in found.items()}


@dataclass(frozen=True)
class OrdinalModel:
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def expected_severity(self, found: dict[int, float]) -> float:
        score = sum(self.weights[i] * value for i, value in found.items())
        return float(sigmoid(score - self.thresholds).sum())


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: list[dict[int, float]], grades: np.ndarray, n_features: int, l2: float = 1e-4,
                steps: int = 600, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds minimising the mean cumulative-link loss plus ``l2`` * |weights|^2.

    Grade 0 and all higher grades together have half of the weight each, since toxic
    documents are few.
    ``rows`` holds each document's features (index -> value). Thresholds are
    kept increasing by writing them as a first value plus positive steps.
    """
    k = int(grades.max())
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    col = np.fromiter((i for r in rows for i in r), dtype=np.int64, count=len(at))
    value = np.fromiter((v for r in rows for v in r.values()), dtype=float, count=len(at))
    reached = (grades[:, None] >= np.arange(1, k + 1)).astype(float)
    share = np.where(grades > 0, 0.5 / max(1, (grades > 0).sum()), 0.5 / max(1, (grades == 0).sum()))[:, None]
    # params: weights, first threshold, logs of the steps between thresholds
    params = np.zeros(n_features + k)
    params[n_features] = 1.0
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, first, gaps = params[:n_features], params[n_features], np.exp(params[n_features + 1:])
        thresholds = first + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(at, weights[col] * value, minlength=len(rows))
        error = (sigmoid(score[:, None] - thresholds) - reached) * share
        by_row, by_threshold = error.sum(1), -error.sum(0)
        gradient = np.concatenate([
            np.bincount(col, by_row[at] * value, minlength=n_features) + 2 * l2 * weights,
            [by_threshold.sum()],
            np.array([by_threshold[i:].sum() for i in range(1, k)]) * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        params = params - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    gaps = np.exp(params[n_features + 1:])
    return params[:n_features], params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])


def marker_features(sample: DataFrame, max_features: int, min_documents: int) -> list[tuple[str, float]]:
    """Features whose document frequency differs most between toxic and other documents,
    with the sign of the difference: at most ``max_features``, each in ``min_documents`` or more."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = {f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)}
                yield pd.DataFrame({"feature": list(found), "toxic": int(toxic)})

    sizes = sample.agg(F.sum("toxic"), F.count("toxic")).first()
    toxic, clean = max(1, sizes[0] or 0), max(1, (sizes[1] or 0) - (sizes[0] or 0))
    counts = (sample.select("text", "toxic").mapInPandas(explode, "feature string, toxic int")
              .groupBy("feature").agg(F.sum("toxic").alias("t"), F.count("toxic").alias("n"))
              .where(F.col("n") >= min_documents))
    everyone = toxic + clean
    t, n = F.col("t"), F.col("n")

    def term(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    # Log-likelihood ratio of "depends on toxicity" against "doesn't", signed by direction.
    ratio = 2 * (term(t, n * toxic / everyone) + term(n - t, n * clean / everyone)
                 + term(toxic - t, (everyone - n) * toxic / everyone)
                 + term(clean - n + t, (everyone - n) * clean / everyone))
    signed = F.when(t * everyone >= n * toxic, ratio).otherwise(-ratio)
    top = (counts.select("feature", signed.alias("z")).where(F.abs("z") > LEAST_RATIO)
           .orderBy(F.abs("z").desc(), "feature").limit(max_features).collect())
    return [(r.feature, r.z) for r in top]


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 5_000, max_features: int = 5_000,
                 min_documents: int = 5, grades: int = 3) -> OrdinalModel | None:
    """Fit the ordinal model on at most about ``per_label`` toxic and as many other documents.

    ``labels`` says only whether a document is toxic (``toxic`` 0 or 1). Toxic
    documents are graded 1..``grades`` by how many toxic markers they hold (features that
    set toxic documents apart), cut at equal shares of the sample.
    Copies of a text count once, or their ordinary words would look like markers.
    Returns None when the labels lack either toxic or other documents.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Drawn before the texts come in, the labels are few enough for every task.
    drawn = F.broadcast(bounded_sample(known.dropDuplicates(["doc_id"]), "toxic", "doc_id", per_label))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    sample = texts.join(drawn, "doc_id").select("text", "toxic").dropDuplicates().persist()
    markers = marker_features(sample, max_features, min_documents)
    index = {feature: i for i, (feature, _) in enumerate(markers)}
    is_marker = np.array([z > 0 for _, z in markers] or [False])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = FeatureLookup(index)
        for batch in batches:
            found = [known_features(t, lookup) for t in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "features": [list(f) for f in found], "values": [list(f.values()) for f in found],
                "amount": [float(sum(v for i, v in f.items() if is_marker[i])) for f in found]})

    rows = sample.mapInPandas(encode, "toxic int, features array<int>, values array<double>, amount double").collect()
    sample.unpersist()
    toxic = np.array([r.toxic for r in rows], dtype=int)
    if not markers or toxic.min(initial=1) == toxic.max(initial=0):
        return None
    amount = np.array([r.amount for r in rows])
    cuts = np.unique(np.quantile(amount[toxic == 1], np.arange(1, grades) / grades))
    severity = np.where(toxic == 1, 1 + np.searchsorted(cuts, amount, side="left"), 0)
    weights, thresholds = fit_ordinal([dict(zip(r.features, r["values"])) for r in rows], severity, len(index))
    return OrdinalModel(index, weights, thresholds)


def score_toxicity(documents: DataFrame, model: OrdinalModel | None, column: str = "severity") -> DataFrame:
    """``documents`` with the expected severity of each whole text as ``column``.

    A null or empty text, and every text when there is no model, scores as a text
    without known features does: 0.0 without a model. All other columns pass through;
    a column that already has the name is replaced.
    """
    if model is None:
        return documents.withColumn(column, F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def severity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        lookup = FeatureLookup(fitted.features)
        for batch in texts:
            yield pd.Series([fitted.expected_severity(known_features(t, lookup)) for t in batch], dtype="float64")

    return documents.withColumn(column, severity(F.col("text")))


def drop_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents whose expected severity is below ``limit``, unchanged."""
    scored = score_toxicity(documents, fit_toxicity(documents, labels), "_severity")
    return scored.where(F.col("_severity") < limit).drop("_severity")


def run_toxicity_severity(spark: SparkSession, sf_dir: str, limit: float = 0.5) -> DataFrame:
    """Expected severity of every document, and whether the document is rejected for it."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", "severity", (F.col("severity") >= limit).alias("rejected"))
