"""Running SQL over named DataFrames with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, tables: dict, args: dict | None = None) -> DataFrame:
    """Run ``query`` with each DataFrame of ``tables`` referenced as ``{name}``.

    Values are bound as named parameters (``:name`` in the query), never pasted
    into the text. Tables are passed as DataFrame arguments, so no session-wide
    views are created or overwritten.
    """
    return spark.sql(query, args=args or None, **tables)
