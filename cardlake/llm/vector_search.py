"""Exact top-k search by inner product, skipping candidates with a pivot table.

The table holds every vector's distance to a set of pivots. For a query q and a
candidate x, the triangle inequality gives |d(q, p) - d(x, p)| <= d(q, x) for every
pivot p; the largest of these is a lower bound on their distance. Since

    2 q.x = |q|^2 + |x|^2 - d(q, x)^2

it is also an upper bound on the score. Candidates are scored in the order of their
bounds, in steps, until no bound left reaches the k-th best score, so the result is exact.

Queries and candidates are cut into blocks; each pair of blocks is one unit of work
that returns at most k rows per query, and the best k of those are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.shared import read_table, written

# Vectors per block: bounds the memory of a unit of work, whatever the table's size.
QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 8_192
# Candidates scored before the first look at the stopping rule; each next step is GROWTH times as large.
STEP = 512
GROWTH = 8


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows of one array; a shorter vector is zero beyond its end."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list()).astype(np.float64) if width else np.zeros((len(vectors), 0))
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of every vector to every pivot."""
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0.0))


def exact_type(vectors: np.ndarray, queries: np.ndarray) -> type:
    """The fastest number type in which no inner product of the two tables is rounded."""
    largest = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(1, vectors.shape[1])
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of the block for each query, ties to the smaller id."""
    width = max(max(map(len, queries["vector"])), max(map(len, candidates["vector"])))
    q, x = stacked(queries["vector"], width), stacked(candidates["vector"], width)
    q_norm, x_norm = (q ** 2).sum(1), (x ** 2).sum(1)
    kind = exact_type(x, q)
    q, x = q.astype(kind), x.astype(kind)
    q_table = np.stack(queries["distances"].to_list()).astype(np.float32)
    x_table = np.ascontiguousarray(np.stack(candidates["distances"].to_list()).astype(np.float32).T)
    q_ids, x_ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    apart = np.empty(len(x), dtype=np.float32)
    out = []
    for i, query_id in enumerate(q_ids):
        distance = np.zeros(len(x), dtype=np.float32)
        for of_query, of_candidates in zip(q_table[i], x_table):
            np.subtract(of_candidates, of_query, out=apart)
            np.maximum(distance, np.abs(apart, out=apart), out=distance)
        # Slack for the rounding of distances, so that it can't hide a candidate.
        bound = (q_norm[i] + x_norm - distance.astype(np.float64) ** 2) / 2 + 1e-5 * (q_norm[i] + x_norm) + 1e-6
        left = np.flatnonzero(x_ids != query_id)
        ids, scores, size = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), STEP
        while len(left):
            if len(left) > size:
                order = np.argpartition(-bound[left], size)
                rows, left = left[order[:size]], left[order[size:]]
            else:
                rows, left = left, left[:0]
            products = x[rows] @ q[i]
            if len(ids) == k:
                better = products >= scores[-1]
                rows, products = rows[better], products[better]
            ids = np.concatenate([ids, x_ids[rows]])
            scores = np.concatenate([scores, products.astype(np.int64)])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores, size = ids[best], scores[best], size * GROWTH
            if len(ids) == k:
                left = left[bound[left] >= scores[-1]]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
    return pd.concat(out)


def top_k_products(vectors: DataFrame, is_query, k: int = 20, pivots: int = 32) -> DataFrame:
    """The ``k`` highest inner products of every query vector with all other vectors.

    ``vectors`` has vec_id and vector (array of whole numbers, as doubles); ``is_query``
    is a condition on vec_id. Rows with a null id or vector take no part; of several
    rows with one id the smallest vector is used. ``pivots`` vectors with the smallest
    hashed ids serve as pivots. Returns query_id, rank (from 1), vec_id, score.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    rows = written(rows, "vectors")
    chosen = [r.vector for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()]
    width = max(map(len, chosen), default=0)

    @F.pandas_udf("array<double>")
    def distances(column: pd.Series) -> pd.Series:
        wide = max(width, max(map(len, column)))
        return pd.Series(list(pivot_distances(stacked(column, wide), stacked(pd.Series(chosen), wide))))

    table = written(rows.withColumn("distances", distances("vector")), "pivot-table")
    query_rows = table.where(is_query)
    query_blocks = max(1, -(-query_rows.count() // QUERY_BLOCK))
    candidate_blocks = max(1, -(-table.count() // CANDIDATE_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = query_rows.withColumn("q", block(query_blocks)).withColumn("c", every(candidate_blocks))
    candidates = table.withColumn("c", block(candidate_blocks)).withColumn("q", every(query_blocks))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_of_block(left, right, k)

    found = (queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
             .applyInPandas(compare, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantized(vectors: DataFrame, column: str, scale: int = 64) -> DataFrame:
    """vec_id and vector, each component x as floor(scale * x); null where a component is null or not finite."""
    x = F.col(column)
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    sound = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select("vec_id", F.when(x.isNotNull() & sound, whole).alias("vector"))


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every twentieth embedding, its 20 best matches among all others."""
    vectors = quantized(read_table(spark, sf_dir, "embeddings"), "embedding")
    return top_k_products(vectors, F.col("vec_id") % 20 == 0)
