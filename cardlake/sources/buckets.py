"""A table kept in buckets of its key, of which a change rewrites only those it touches.

Every change writes the new contents of its buckets to a folder of its own,
``<root>/rows/run=<run>/bucket=<bucket>``, and then leaves one empty marker whose name
lists these buckets. A bucket is read from the last marked run that wrote it. So a
change appears as a whole or, after a stop, not at all. One change is made at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.sources import storage

BUCKETS = 32


class BucketedTable:
    """The table under ``root``, with the columns of ``schema``, in buckets by ``key``.

    The number of buckets stays as it was when the table was first written. Choose it so
    that a bucket is quickly rewritten; a marker's name has room for about 800.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root, schema, key, buckets

    def markers(self) -> list[tuple[str, int, int]]:
        """(run, version, buckets as bits) of every change, in order."""
        names = sorted(storage.list_names(self.spark, f"{self.root}/_committed"))
        return [(run, int(version), int(bits, 16)) for run, version, bits in (name.split(".") for name in names)]

    def versions(self) -> list[int]:
        """The numbers of the changes made so far, in order."""
        return [version for _, version, _ in self.markers()]

    def bucket(self, key: str | None = None) -> Column:
        return F.pmod(F.xxhash64(F.col(key or self.key)), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str | None = None) -> list[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return sorted(row[0] for row in rows.select(self.bucket(key)).distinct().collect())

    def read(self, buckets: Iterable[int] | None = None, until: int | None = None,
             before: int | None = None) -> DataFrame:
        """The table, or only some of its buckets; as the change numbered ``until`` left it or the
        one numbered ``before`` found it."""
        latest: dict[int, str] = {}
        for run, version, bits in self.markers():
            if version == before:
                break
            latest |= {bucket: run for bucket in range(bits.bit_length()) if bits >> bucket & 1}
            if version == until:
                break
        wanted = latest if buckets is None else [bucket for bucket in buckets if bucket in latest]
        written: dict[str, list[str]] = {run: storage.list_names(self.spark, f"{self.root}/rows/run={run}")
                                         for run in {latest[bucket] for bucket in wanted}}
        # A bucket that lost its last row has no folder.
        folders = [f"{self.root}/rows/run={latest[bucket]}/bucket={bucket}" for bucket in wanted
                   if f"bucket={bucket}" in written[latest[bucket]]]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, buckets: Iterable[int], version: int | None = None) -> None:
        """Put ``rows`` in place of everything that ``buckets`` hold."""
        markers = self.markers()
        last = int(markers[-1][0].split("-")[0]) if markers else 0
        run = f"{last + 1:010d}-{uuid.uuid4().hex[:12]}"
        version = max((v for _, v, _ in markers), default=-1) + 1 if version is None else version
        (rows.select(*self.schema.names, self.bucket().alias("bucket")).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.root}/rows/run={run}"))
        bits = sum(1 << bucket for bucket in set(buckets))
        storage.touch(self.spark, f"{self.root}/_committed/{run}.{version}.{bits:x}")
