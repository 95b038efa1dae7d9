"""Resolving feed rows to one row per key, with conflicting keys set aside.

Feeds re-send records: exact repeats, and corrections carrying a later
timestamp. Both resolutions run as one aggregation on the key over rows that
are first hash-partitioned by that key: one shuffle that moves each row once.

A map-side (partial) aggregate is deliberately not used by default. Keys here
are record ids that repeat only by re-delivery, so combining before the shuffle
removes almost nothing, while the partial result (the smallest and largest
version of every key) would double the shuffled bytes. For a feed where one key
can arrive a very large number of times, pass ``combine=True`` to collapse its
copies map-side instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONFLICT = "_conflict"
# Rows that one task resolves: few enough for its memory, whatever the session's number of shuffle partitions.
ROWS_PER_TASK = 500_000


def _row(df: DataFrame, columns: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


DELIVERIES = "_deliveries"


def row_version(columns: list[str]) -> Column:
    """A 64-bit hash that tells rows apart by these columns."""
    # The hash skips NULLs, so which values are NULL is hashed too.
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def deal_by_key(df: DataFrame, key: str, counted: DataFrame) -> DataFrame:
    """``df`` with the rows of each key together, in as many partitions as the rows of ``counted`` need."""
    tasks = math.ceil(counted.count() / ROWS_PER_TASK)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), key)


def resolve_identical(df: DataFrame, key: str, combine: bool = False, with_counts: bool = False) -> DataFrame:
    """One row per key whose delivered rows are all identical.

    Returns the key's row (all input columns) plus a boolean ``_conflict`` that is
    true when the key arrived with differing contents; the other values of such rows
    must not be trusted. With ``with_counts`` the number of delivered rows per key
    (repeats included) is added as ``_deliveries``.

    Versions are told apart by a 64-bit hash of the row, so that only the hash and the
    columns a query goes on to use are shuffled.
    """
    values = [c for c in df.columns if c != key]
    hashed = df.withColumn("_version", row_version(values))
    rows = hashed if combine else deal_by_key(hashed, key, df)
    aggs = [(F.min("_version") != F.max("_version")).alias(CONFLICT), *[F.min(c).alias(c) for c in values]]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias(DELIVERIES))
    return rows.groupBy(key).agg(*aggs).select(*df.columns, CONFLICT, *([DELIVERIES] if with_counts else []))


def distinct_versions(df: DataFrame, key: str) -> DataFrame:
    """Every different row of each key once, with ``_conflict``: whether its key has several.

    Unlike :func:`resolve_identical` it keeps all rows of conflicting keys, and still
    shuffles each row only once.
    """
    by_key = Window.partitionBy(key).orderBy("_version")
    versions = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = df.withColumn("_version", row_version([c for c in df.columns if c != key])).select(
        "*", F.lag("_version").over(by_key).alias("_previous"),
        (F.min("_version").over(versions) != F.max("_version").over(versions)).alias(CONFLICT))
    return (marked.where(F.col("_previous").isNull() | (F.col("_previous") != F.col("_version")))
            .select(*df.columns, CONFLICT))


def resolve_latest(df: DataFrame, key: str, ordering: Column, combine: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``ordering`` value (a timestamp).

    Rows whose ordering is NULL rank below any non-NULL one. Exact repeats count
    once. When differing rows tie for the top, ``_conflict`` is true.

    Both ends of the tie are found in one pass: ``max`` over (rank, row) gives the
    largest top row and ``min`` over (-rank, row) the smallest; they are equal
    exactly when the top row is unique.
    """
    cols = df.columns
    has = ordering.isNotNull().cast("int")
    micros = F.coalesce(F.unix_micros(ordering), F.lit(0))
    row = _row(df, cols)
    rows = df if combine else df.repartition(key)
    agg = rows.groupBy(key).agg(
        F.max(F.struct(has.alias("h"), micros.alias("t"), row.alias("r"))).alias("_hi"),
        F.min(F.struct((-has).alias("h"), (-micros).alias("t"), row.alias("r"))).alias("_lo"),
    )
    return agg.select(*[F.col("_hi.r")[c].alias(c) for c in cols],
                      (~F.col("_hi.r").eqNullSafe(F.col("_lo.r"))).alias(CONFLICT))


def trusted(resolved: DataFrame) -> DataFrame:
    """Rows of a resolution whose key had no conflict, without the flag."""
    return resolved.where(~F.col(CONFLICT)).drop(CONFLICT)


def conflicts(resolved: DataFrame) -> DataFrame:
    """Rows of a resolution whose key conflicted, without the flag."""
    return resolved.where(F.col(CONFLICT)).drop(CONFLICT)
