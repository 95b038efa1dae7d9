"""Top-k with a rank column.

``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task keeps its
own k best rows and only those are merged, so no global sort happens. The rank is
numbered afterwards on the at most k surviving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (a list of sort Columns), ranked from 1."""
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col),
                       *df.columns)
