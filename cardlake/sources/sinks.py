"""Writers for the warehouse tables.

Tables are replaced by writing a complete new copy (``mode('overwrite')``),
never by appending to an earlier load, so a rerun gives the same table. The
transaction table is laid out for the console's lookups: one folder per
year-month (so a month filter reads one folder) and, inside it, files sorted by
customer and branch (so Parquet statistics skip row groups on SSN lookups).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Land rows as line-delimited JSON."""
    df.write.mode(mode).json(path)


def reload_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_clustered(tx: DataFrame, path: str, month_col: str = "month_key",
                    watch: Callable[[DataFrame], DataFrame] | None = None, laid_out: bool = False) -> None:
    """Write transactions partitioned by year-month and clustered by customer and branch.

    Rows are dealt out by ranges of month, customer and branch: a large month becomes
    several files, each with its own range of customers, so a lookup by customer skips
    the others by their statistics. The id as the last key splits even one busy account. ``watch`` may look at the rows as they are written.
    Rows read from a table of this layout (``laid_out``) already lie together and are not dealt out again.
    """
    laid = tx if month_col in tx.columns else tx.withColumn(month_col, F.substring("timeid", 1, 6))
    order = [month_col, "cust_ssn", "branch_code"]
    dealt = laid if laid_out else laid.repartitionByRange(*order, "transaction_id")
    ordered = dealt.sortWithinPartitions(*order)
    (watch(ordered) if watch else ordered).write.mode("overwrite").partitionBy(month_col).parquet(path)


def read_transaction_table(spark, path: str) -> DataFrame:
    """Read a table written by :func:`write_clustered`; ``month_key`` stays a string
    so month filters prune folders."""
    from cardlake.schemas import TRANSACTION
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType(TRANSACTION.fields + [StructField("month_key", StringType(), True)])
    return spark.read.schema(schema).parquet(path)
