"""A transaction table in which one customer's or one branch's rows lie in few files.

Every month is cut like a chessboard: into ranges of customers with equal numbers of rows,
and each of these into ranges of branches. A square of the board is one file. A
customer's transactions then lie in one row of squares, a branch's in one square of each
row. A small table beside the data says which customers and branches each file may hold,
so a lookup opens only those. Inside a file, Bloom filters rule out row groups.

A customer or branch with more rows than fit its range is spread evenly over several.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import TRANSACTION_COLUMNS
from cardlake.session import fresh_dir

FILES_PER_MONTH = 16
# Folder, hidden from readers of the table, that says what each file may hold.
RANGES = "_ranges"
# Parts that one customer's or branch's rows can be cut into, by their transaction ids.
FRACTIONS = 1 << 20


def board_sides(files: int) -> tuple[int, int]:
    """The two sides of a board of ``files`` squares, as equal as they can be."""
    side = next(n for n in range(math.isqrt(files), 0, -1) if files % n == 0)
    return side, files // side


def _spread(column: str) -> Column:
    """The key as a number whose fraction tells the rows of one key apart; -1 stands for no key."""
    fraction = F.pmod(F.xxhash64("transaction_id"), F.lit(FRACTIONS)) / FRACTIONS
    return F.coalesce(F.col(column), F.lit(-1)).cast("double") + fraction


def _cut(df: DataFrame, keys: list[str], column: str, parts: int, name: str) -> DataFrame:
    """``df`` with ``name``, the range (from 0) of ``column`` that a row falls into, where
    the ranges of each group of ``keys`` hold about the same number of rows."""
    if parts == 1:
        return df.withColumn(name, F.lit(0))
    shares = [n / parts for n in range(1, parts)]
    # One row per month and range of customers: small, whatever the table's size.
    bounds = df.groupBy(*keys).agg(F.percentile_approx(_spread(column), shares).alias("_bounds"))
    return (df.join(F.broadcast(bounds), keys)
            .withColumn(name, F.size(F.filter("_bounds", lambda bound: bound < _spread(column)))).drop("_bounds"))


def assign_files(tx: DataFrame, files_per_month: int = FILES_PER_MONTH) -> DataFrame:
    """``tx`` with its ``month_key`` (NULL without a date) and ``file``, its square of the month's board."""
    rows, squares = board_sides(files_per_month)
    month = F.coalesce(F.substring("timeid", 1, 6), F.lit(""))
    cut = _cut(tx.select(*TRANSACTION_COLUMNS, month.alias("_month")), ["_month"], "cust_ssn", rows, "_row")
    cut = _cut(cut, ["_month", "_row"], "branch_code", squares, "_square")
    return cut.select(*TRANSACTION_COLUMNS, F.nullif("_month", F.lit("")).alias("month_key"),
                      (F.col("_row") * squares + F.col("_square")).alias("file"))


def write_lookup_table(tx: DataFrame, path: str, files_per_month: int = FILES_PER_MONTH) -> None:
    """Write ``tx`` to the new folder ``path`` with ``files_per_month`` files a month.

    ``tx`` is read three times, so pass a written table. At scale choose the number of files
    so that each has a good size; a square number serves both lookups alike.
    """
    (assign_files(tx, files_per_month).repartition("month_key", "file")
     .sortWithinPartitions("month_key", "file", "cust_ssn", "branch_code")
     .write.partitionBy("month_key", "file")
     .option("parquet.bloom.filter.enabled#cust_ssn", "true")
     .option("parquet.bloom.filter.enabled#branch_code", "true").parquet(path))
    table = read_lookup_table(tx.sparkSession, path)
    (table.groupBy("month_key", "file", F.regexp_extract(F.col("_metadata.file_path"), "(.*)/[^/]*$", 1).alias("folder"))
     .agg(*[bound(column).alias(f"{name}_{column}") for column in ("cust_ssn", "branch_code")
            for name, bound in (("least", F.min), ("greatest", F.max))])
     .coalesce(1).write.parquet(f"{path}/{RANGES}"))


def read_lookup_table(spark: SparkSession, path: str) -> DataFrame:
    """The whole table, with ``month_key`` and ``file``."""
    columns = "transaction_id long, cust_cc_no string, timeid string, cust_ssn long, branch_code long, " \
              "transaction_type string, transaction_value double, month_key string, file int"
    return spark.read.schema(columns).parquet(path)


def find_transactions(spark: SparkSession, path: str, cust_ssn: int | None = None, branch_code: int | None = None,
                      month_key: str | None = None) -> DataFrame:
    """Transactions of a customer, a branch, a month or any combination of them, reading
    only the files that may hold some."""
    ranges = spark.read.parquet(f"{path}/{RANGES}")
    wanted: dict[str, int | str] = {}
    for column, value in (("cust_ssn", cust_ssn), ("branch_code", branch_code)):
        if value is not None:
            ranges = ranges.where(F.lit(value).between(F.col(f"least_{column}"), F.col(f"greatest_{column}")))
            wanted[column] = value
    if month_key is not None:
        ranges = ranges.where(F.col("month_key") == month_key)
        wanted["month_key"] = month_key
    # One row per file of the table at most.
    folders = [row[0] for row in ranges.select("folder").distinct().collect()]
    whole = read_lookup_table(spark, path)
    found = spark.read.schema(whole.schema).option("basePath", path).parquet(*folders) if folders else whole.limit(0)
    for column, value in wanted.items():
        found = found.where(F.col(column) == value)
    return found.select(*TRANSACTION_COLUMNS)


def files_per_lookup(table: DataFrame) -> DataFrame:
    """Per month: its rows and files, and how many files hold rows of one customer and of one
    branch, on average over the month's customers and branches."""
    # Paths are long, and every task holds one for each customer and file: their hashes tell files apart as well.
    rows = table.select("month_key", "cust_ssn", "branch_code", F.xxhash64("_metadata.file_path").alias("path"))
    months = rows.groupBy("month_key").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("path").alias("n_files"))
    for column, name in (("cust_ssn", "customer_files"), ("branch_code", "branch_files")):
        files = (rows.where(F.col(column).isNotNull()).select("month_key", column, "path").distinct()
                 .groupBy("month_key", column).agg(F.count(F.lit(1)).alias("n"))
                 .groupBy(F.col("month_key").alias("_month")).agg(F.avg("n").alias(name)))
        months = months.join(F.broadcast(files), F.col("month_key").eqNullSafe(F.col("_month")), "left").drop("_month")
    return months


def run_transaction_lookup_layout(spark: SparkSession, feed_dir: str, files_per_month: int = FILES_PER_MONTH) -> DataFrame:
    """Write the transactions laid out for both lookups; report how many files each takes."""
    resolved, laid_out = fresh_dir(spark, "resolved-transactions"), fresh_dir(spark, "lookup-transactions")
    Warehouse(spark, feed_dir).transactions.write.parquet(resolved)
    write_lookup_table(spark.read.parquet(resolved), laid_out, files_per_month)
    return files_per_lookup(read_lookup_table(spark, laid_out))
