"""Helpers shared by the corpus operations: table reading, written intermediates, bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import fresh_dir

# Resolution of the hash that draws samples: a share is a number of these buckets.
SAMPLE_BUCKETS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later uses read the files instead of running the steps again, and a lost
    executor costs nothing that is already written.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each ``label`` value, all of them where there are fewer.

    For fitting models only. Rows are drawn by a hash of ``key``, so the same rows
    come back whenever a task runs again. Labels must be few (they are collected).
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(SAMPLE_BUCKETS))
    keep: Column = F.lit(False)
    for value, count in counts.items():
        share = min(SAMPLE_BUCKETS, -(-per_label * SAMPLE_BUCKETS // count))
        keep = keep | ((F.col(label) == F.lit(value)) & (bucket < share))
    return rows.where(keep)


def with_row_key(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_id`` and ``_text_hash``, which together name a row by its content.

    Decisions made elsewhere are joined back by these two: rows that are equal in id
    and text share them, rows that repeat an id with another text don't.
    """
    return documents.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)),
                                  "_text_hash": F.xxhash64("text", "doc_id")})


ROW_KEY = ["_id", "_text_hash"]
