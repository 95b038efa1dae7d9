"""Plan-shape checks: work stays in the JVM, filters and projections reach the
scan, and month filters prune the loaded table's folders."""

import pytest
from pyspark.sql import functions as F

from cardlake.plans import  loans


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_small_dimensions_and_splits_hot_keys_of_large_ones(spark, tmp_path):
    from cardlake.operators.joins import lookup_join
    spark.range(200_000).selectExpr("id", "IF(id % 4 = 0, id, IF(id % 4 = 1, NULL, 7)) AS k", "repeat('x', id % 7) AS t") \
        .repartition(16).write.parquet(f"{tmp_path}/fact")
    fact = spark.read.parquet(f"{tmp_path}/fact")
    dim = spark.range(200_000).withColumnRenamed("id", "k").withColumn("v", F.lit(1))
    small = lookup_join(fact, dim.limit(9), ["k"], "left")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().toString()
    limits = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        large = lookup_join(fact, dim, ["k"], "left", max_broadcast=0)
        large.write.format("noop").mode("overwrite").save()
        large.collect()
        plan = large._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "skew=true" in plan and plan.split("== Initial Plan ==")[0].count("FileScan parquet") == 1
