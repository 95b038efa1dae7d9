import math

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm import vector_search
from cardlake.llm.vector_search import quantized, run_nearest_vectors, top_k_products


def best_by_brute_force(rows, k):
    """rows: id -> whole-number vector; every twentieth id asks."""
    out = set()
    for q, a in rows.items():
        if q % 20 == 0:
            scored = sorted(((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows.items() if i != q))[:k]
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    return out


def test_equals_brute_force(spark, small_corpus):
    rows = {r.vec_id: [math.floor(64 * float(x)) for x in r.embedding]
            for r in spark.read.parquet(f"{small_corpus}/embeddings.parquet").collect()}
    assert {tuple(r) for r in run_nearest_vectors(spark, small_corpus).collect()} == best_by_brute_force(rows, 20)


def test_many_blocks_and_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 40)
    values = np.random.default_rng(2).integers(-2, 3, (200, 3)).astype(float).tolist()
    frame = spark.createDataFrame(list(enumerate(values)), "vec_id long, vector array<double>")
    got = top_k_products(frame, F.col("vec_id") % 20 == 0, k=7)
    assert {tuple(r) for r in got.collect()} == best_by_brute_force(dict(enumerate(values)), 7)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, None), (2, [float("nan"), 1.0]), (3, [None, 1.0]), (4, [float("inf")]),
            (None, [1.0, 1.0]), (5, [1.0]), (6, []), (20, [0.5, 0.5])]
    frame = quantized(spark.createDataFrame(rows, "vec_id long, e array<double>"), "e")
    got = top_k_products(frame, F.col("vec_id") % 20 == 0).select("query_id", "vec_id", "score").collect()
    assert {tuple(r) for r in got} == {(0, 20, 6144), (0, 5, 4096), (0, 6, 0), (20, 0, 6144), (20, 5, 2048), (20, 6, 0)}
    assert top_k_products(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
