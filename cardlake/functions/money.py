"""Exact money sums.

Summing doubles makes the low digits depend on the order rows reach the
aggregate, so totals would change with partitioning. Each value is rounded to
cents as a DECIMAL(18,2), summed exactly, and the total returned as a double.

A value that has no amount in cents (NaN, infinity, or beyond 10^16 dollars)
counts as missing, like NULL, instead of failing the whole job under ANSI
casting rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(c) -> Column:
    """The value rounded to cents as DECIMAL(18,2); NULL when it has no such value."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(CENTS)


def money_sum(c) -> Column:
    """Sum of non-NULL values rounded to cents, NULL when every value is NULL."""
    return F.sum(cents(c)).cast("double")


def money_sum_or_zero(c) -> Column:
    """As :func:`money_sum`, but 0 when there is no non-NULL value."""
    return F.coalesce(money_sum(c), F.lit(0.0))
