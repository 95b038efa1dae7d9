import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm.mixing import (
    TARGET_SHARES, domain_posteriors, fit_rates, language_labels, mix_documents, mixing_rates,
)
from cardlake.llm.packing import token_pieces
from cardlake.llm.shared import with_row_key


@pytest.fixture(scope="module")
def two_domains(spark):
    rng = random.Random(2)
    a, b = [f"a{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(a if i % 4 else b, k=rng.randint(5, 60)) + ["both"]), "a" if i % 4 else "b") for i in range(800)]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string")


def totals(rates):
    sums = rates.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[i]) for i in range(2)]).first()
    return [s / sum(sums) for s in sums], sum(sums)


def test_expected_totals_match_the_target(two_domains):
    keyed = with_row_key(two_domains)
    share, total = totals(mixing_rates(keyed, two_domains.where("doc_id < 300"), {"a": 0.3, "b": 0.7}, total=9_000))
    assert share == pytest.approx([0.3, 0.7], abs=2e-3) and total == pytest.approx(9_000, rel=2e-3)


def test_tokens_are_close_to_the_tokenizer_in_every_language(spark, small_corpus):
    folder = small_corpus.replace("sf0.001", "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL")
    labelled = language_labels(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    pieces = token_pieces(documents).groupBy("doc_id").agg(F.sum("length").alias("n"))
    found, _ = domain_posteriors(with_row_key(documents), labelled)
    sums = (found.join(documents.select(F.col("doc_id").alias("_id"), "lang"), "_id")
            .join(pieces.withColumnRenamed("doc_id", "_id"), "_id").groupBy("lang").agg(F.sum("tokens"), F.sum("n")).collect())
    ratios = [r[1] / r[2] for r in sums]
    assert len(ratios) == 4 and max(ratios) / min(ratios) < 1.05 and 0.9 < min(ratios)


def test_packed_tokens_have_the_target_shares(spark, small_corpus):
    folder = small_corpus.replace("sf0.001", "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mix_documents(documents, language_labels(documents, spark.read.parquet(f"{folder}/labels.parquet")))
    copies = mixed.groupBy("doc_id", "lang").count()
    tokens = token_pieces(documents).groupBy("doc_id").agg(F.sum("length").alias("n"))
    sums = {r[0]: r[1] for r in copies.join(tokens, "doc_id").groupBy("lang").agg(F.sum(F.col("n") * F.col("count"))).collect()}
    for lang, share in TARGET_SHARES.items():
        assert sums[lang] / sum(sums.values()) == pytest.approx(share, abs=0.02)


def test_rates_against_very_many_plain_steps(spark):
    """A target within reach is met. Steps towards one out of reach end when they gain little."""
    rng = np.random.default_rng(4)
    tokens, posterior = rng.integers(5, 50, 40), rng.dirichlet([0.5, 0.5, 0.5], 40)
    members = spark.createDataFrame([(int(t), p.tolist()) for t, p in zip(tokens, posterior)],
                                    "tokens long, posterior array<double>")
    mass = tokens[:, None] * posterior
    for shares, total, least in (([0.2, 0.3, 0.5], 900.0, 0.0), ([0.9, 0.05, 0.05], 1500.0, 0.5)):
        target = np.array(shares) * total
        rates = np.ones(40)
        for _ in range(50_000):
            rates = np.maximum(least, rates - mass @ ((mass.T @ rates - target) / mass.sum(0)) / tokens.max())
        found = np.array([r.rate for r in fit_rates(members, shares, total, least).collect()])
        assert found.min() >= least
        distances = [np.sqrt(((mass.T @ r - target) ** 2 / mass.sum(0)).sum() / total) for r in (found, rates)]
        assert distances[0] <= distances[1] * 1.5 + 0.002


def test_soft_members_and_bounds(spark):
    rows = [(10, [0.9, 0.1], i) for i in range(50)] + [(10, [0.5, 0.5], i) for i in range(50)] + [(10, [0.0, 1.0], 0)] * 100
    members = spark.createDataFrame(rows, "tokens long, posterior array<double>, n int")
    share, total = totals(fit_rates(members, [0.5, 0.5], total=900))
    assert share == pytest.approx([0.5, 0.5], abs=3e-3) and total == pytest.approx(900, rel=3e-3)
    rates = fit_rates(members, [1.0, 0.0], total=2_000)
    assert rates.agg(F.min("rate")).first()[0] == 0.0


def test_no_document_is_lost_when_mixing(two_domains):
    mixed = mix_documents(two_domains, two_domains, {"a": 0.5, "b": 0.5})
    words = mixed.groupBy("domain").agg(F.sum(F.size(F.split("text", " "))).alias("n"))
    n = {r.domain: r.n for r in words.collect()}
    assert mixed.select("doc_id").distinct().count() == 800
    assert n["a"] / (n["a"] + n["b"]) == pytest.approx(0.5, abs=0.03)


def test_odd_rows_and_empty_tables(two_domains, odd_rows, no_documents):
    mixed = mix_documents(odd_rows, two_domains, {"a": 0.5, "b": 0.5})
    assert {str(r) for r in mixed.collect()} == {str(r) for r in odd_rows.collect()}
    assert mix_documents(no_documents, two_domains).count() == 0
    assert mix_documents(odd_rows, two_domains.limit(0)).count() == odd_rows.count()
