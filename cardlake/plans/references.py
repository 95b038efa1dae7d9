"""Checking references slice by slice: which customers or branches do transactions name that don't exist?

The keys that exist are remembered as bitmaps, one bit for each possible number in blocks
of 32,768, so that even billions of them stay small. Of the references only those
without a key are remembered, with their number of rows. Both tables are kept in buckets,
and a slice touches only those it needs. Keys may arrive before or after the rows that
name them; after every slice the answer is that of a check of everything delivered so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cardlake.sources.buckets import BUCKETS, BucketedTable

KNOWN = StructType([StructField("block", LongType()), StructField("keys", BinaryType())])
MISSING = StructType([StructField("value", LongType()), StructField("n", LongType())])


def key_bitmaps(keys: DataFrame, column: str) -> DataFrame:
    """The non-NULL numbers of ``column`` as one bitmap for each block that holds any."""
    return (keys.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(column).alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("keys")))


def in_bitmap(bitmap: Column, value: Column) -> Column:
    """Whether ``value`` is in its block's bitmap; false where there is none."""
    position = F.bitmap_bit_position(value)
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


class ReferenceCheck:
    """References to one parent table, kept current under ``root``.

    Number the slices of each kind: one that was taken in before changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.known = BucketedTable(spark, f"{root}/known", KNOWN, "block", buckets)
        self.missing = BucketedTable(spark, f"{root}/missing", MISSING, "value", buckets)

    def add_keys(self, keys: DataFrame, column: str, number: int) -> None:
        """Take in a slice of the parent table."""
        arriving = key_bitmaps(keys, column)
        if number not in self.known.versions():
            touched = self.known.touched(arriving)
            merged = self.known.read(touched).unionByName(arriving).groupBy("block").agg(F.bitmap_or_agg("keys").alias("keys"))
            self.known.replace(merged, touched, number)
        # Slices of both kinds change this table, so keys have the even numbers and references the odd ones.
        if 2 * number not in self.missing.versions():
            found = keys.select(F.col(column).cast("long").alias("value")).distinct()
            touched = self.missing.touched(found)
            self.missing.replace(self.missing.read(touched).join(found, "value", "left_anti"), touched, 2 * number)

    def add_references(self, rows: DataFrame, column: str, number: int) -> None:
        """Take in a slice of the rows that refer to the parent table; NULLs refer to nothing."""
        if 2 * number + 1 in self.missing.versions():
            return
        # One row per value before the join, so that a frequent one costs no more than others.
        values = (rows.select(F.col(column).cast("long").alias("value")).where(F.col("value").isNotNull())
                  .groupBy("value").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("block", F.bitmap_bucket_number("value")))
        known = self.known.read(self.known.touched(values))
        without = (values.join(known, "block", "left").where(~in_bitmap(F.col("keys"), F.col("value")))
                   .select("value", "n"))
        touched = self.missing.touched(without)
        merged = self.missing.read(touched).unionByName(without).groupBy("value").agg(F.sum("n").alias("n"))
        self.missing.replace(merged, touched, 2 * number + 1)

    def result(self) -> DataFrame:
        """Every value without a parent, with its number of rows ``n``."""
        return self.missing.read()


# -- reference SQL (DuckDB): the result once every slice has arrived -----------------------------

MISSING_REFERENCES_SQL = """
SELECT 'customer' AS fk, CUST_SSN AS value, count(*)::BIGINT AS n FROM card_txn_feed
WHERE CUST_SSN NOT IN (SELECT SSN FROM cardholder_feed) GROUP BY 2
UNION ALL
SELECT 'branch', BRANCH_CODE, count(*) FROM card_txn_feed
WHERE BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_feed) GROUP BY 2
"""
