"""Generic projection, casting and filtering helpers used across the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.text import norm_text


def project(df: DataFrame, columns) -> DataFrame:
    """Select columns given as names, Columns, or (name, Column-or-constant) pairs
    to rename, derive or add constants."""
    out = []
    for c in columns:
        if isinstance(c, tuple):
            name, value = c
            value = value if isinstance(value, Column) else (F.col(value) if isinstance(value, str) and value in df.columns else F.lit(value))
            out.append(value.alias(name))
        else:
            out.append(c)
    return df.select(*out)


def cast_columns(df: DataFrame, types: dict) -> DataFrame:
    """Cast the named columns; values that do not convert become NULL instead of
    failing the job (``try_cast``)."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def filter_equal(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value exactly (case-sensitive)."""
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in values.items()], F.lit(True))
    return df.where(cond)


def filter_equal_ci(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows where ``column`` equals ``value`` ignoring case and surrounding white space."""
    return df.where(norm_text(column) == norm_text(F.lit(value)))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(column).distinct()


def row_counts(tables: dict) -> DataFrame:
    """(table_name, n) for each named DataFrame."""
    frames = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
              for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)
