"""Alerts on a card's monthly spend as the transaction feed streams in."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions import text as T
from cardlake.functions.money import CENTS, cents
from cardlake.plans.warehouse import clean_transactions, with_clean_tables
from cardlake.sources import storage
from cardlake.streaming.transactions import read_feed_stream

MONEY = "decimal(28,2)"
# What a card spent in a month in one batch, what it had spent before, and the refunds within ``spent``.
SPEND = f"cust_cc_no string, spent {MONEY}, before {MONEY}, refunded {MONEY}, batch long, month_key string"
ALERTS = "cust_cc_no string, month_key string, transaction_id long, total_value double, batch long"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def alert_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, limit: float) -> None:
    """Add one batch: what each card spent in each month, and the alerts that follow.

    Both go to folders of this batch alone and rest only on earlier batches, so a batch
    that is replayed after a stop writes the same again. Running totals are only taken for
    cards that could pass the limit if all refunds came last.
    """
    keys = ["cust_cc_no", "month_key"]
    rows = (clean_transactions(batch).where(F.col("cust_cc_no").isNotNull() & F.col("timeid").isNotNull())
            .select("cust_cc_no", T.month_key("timeid").alias("month_key"), "transaction_id",
                    F.coalesce(cents("transaction_value"), F.lit(0)).cast(CENTS).alias("_value"))).persist()
    # Only the folders of the months that this batch touches are read.
    months = [r.month_key for r in rows.select("month_key").distinct().collect()]
    earlier = (_stored(spark, f"{root}/spend", SPEND)
               .where((F.col("batch") < batch_id) & F.col("month_key").isin(months))
               .select(*keys, F.lit(None).cast(CENTS).alias("_value"), F.col("spent").alias("_before")))
    (rows.select(*keys, "_value", F.lit(None).cast(MONEY).alias("_before")).unionByName(earlier).groupBy(*keys)
     .agg(F.sum("_value").cast(MONEY).alias("spent"), F.coalesce(F.sum("_before"), F.lit(0)).cast(MONEY).alias("before"),
          F.coalesce(F.sum(F.when(F.col("_value") < 0, -F.col("_value"))), F.lit(0)).cast(MONEY).alias("refunded"))
     .where(F.col("spent").isNotNull())
     .hint("rebalance", "month_key").write.mode("overwrite").partitionBy("month_key")
     .parquet(f"{root}/spend/batch={batch_id}"))

    over = F.lit(Decimal(str(limit)))
    alerted = _stored(spark, f"{root}/alerts", ALERTS).where(F.col("batch") < batch_id).select(*keys)
    near = (_stored(spark, f"{root}/spend", SPEND)
            .where((F.col("batch") == batch_id) & (F.col("before") + F.col("spent") + F.col("refunded") > over))
            .select(*keys, "before").join(alerted, keys, "left_anti"))
    running = F.sum("_value").over(Window.partitionBy(*keys).orderBy("transaction_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    total = F.col("before") + F.col("_running")
    alerts = (rows.join(near, keys).withColumn("_running", running).where(total > over)
              .groupBy(*keys).agg(F.min(F.struct("transaction_id", total.cast("double").alias("total_value"))).alias("_a"))
              .select(*keys, "_a.*"))
    alerts.write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")
    rows.unpersist()


def stream_card_limit_alerts(spark: SparkSession, source_dir: str, root: str, checkpoint: str, limit: float = 2000,
                             available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Alert once when a card's spend in a month first passes ``limit``.

    Files must arrive in the order of the transaction ids, with all deliveries of one id in
    one file. Late transactions count in their own month, however late.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        alert_batch(batch.sparkSession, root, batch, batch_id, limit)

    writer = (read_feed_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def card_limit_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far."""
    return _stored(spark, f"{root}/alerts", ALERTS).drop("batch")


# -- reference SQL (DuckDB): the alerts once the whole feed has streamed in ------

CARD_LIMIT_ALERTS_SQL = with_clean_tables("""
, running AS (
  SELECT cust_cc_no, substr(timeid, 1, 6) AS month_key, transaction_id,
         sum(TRY_CAST(transaction_value AS DECIMAL(18,2))) OVER (
           PARTITION BY cust_cc_no, substr(timeid, 1, 6) ORDER BY transaction_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM transactions WHERE cust_cc_no IS NOT NULL AND timeid IS NOT NULL
)
SELECT cust_cc_no, month_key, min(transaction_id) AS transaction_id,
       CAST(arg_min(total, transaction_id) AS DOUBLE) AS total_value
FROM running WHERE total > 2000 GROUP BY 1, 2
""")
