"""Streaming the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from cardlake.functions import text as T
from cardlake.functions.money import cents
from cardlake.plans.slices import load_transaction_slice, slice_changes, transaction_table_view
from cardlake.plans.warehouse import sql_money, transaction_columns, with_clean_tables
from cardlake.schemas import CARD_TXN_FEED
from cardlake.sources import storage


def read_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The transaction feed as a stream of Parquet files appended to ``source_dir``."""
    return (spark.readStream.schema(CARD_TXN_FEED)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_transactions_to_table(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
                                 available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Keep the transaction table under ``table_root`` current as feed files arrive.

    Each micro-batch is loaded as one slice (see ``load_transaction_slice``):
    new consistent ids are appended, ids seen with differing contents are
    quarantined even if a version was written earlier. Late rows are kept.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        load_transaction_slice(batch.sparkSession, table_root, batch, batch_id)

    writer = (read_feed_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


SPEND_RESULT = StructType([StructField("month_key", StringType()), StructField("transaction_type", StringType()),
                           StructField("n", LongType()), StructField("_total", DecimalType(28, 2))])


def _month_type_delta(rows: DataFrame, sign: int) -> DataFrame:
    clean = rows.select(*transaction_columns())
    return (clean.where(F.col("timeid").isNotNull() & F.col("transaction_type").isNotNull())
            .groupBy(T.month_key("timeid").alias("month_key"), "transaction_type")
            .agg((F.lit(sign) * F.count(F.lit(1))).cast("bigint").alias("n"),
                 (F.lit(sign) * F.coalesce(F.sum(cents("transaction_value")), F.lit(0)))
                 .cast("decimal(28,2)").alias("_total")))


def update_spend_by_type_month(spark: SparkSession, table_root: str, result_root: str, slice_id: int) -> None:
    """Fold one committed slice's changes into the per-(month, type) result.

    The change is +rows the slice added and -rows of earlier slices whose ids it set
    aside. The result is
    small: each version is written whole from the previous one; decimal sums keep it exact.
    """
    if slice_id in storage.committed_versions(spark, result_root):
        return
    added, removed = slice_changes(spark, table_root, slice_id)
    prior = [v for v in storage.committed_versions(spark, result_root) if v < slice_id]
    previous = (spark.read.schema(SPEND_RESULT).parquet(f"{result_root}/v={prior[-1]}") if prior
                else spark.createDataFrame([], SPEND_RESULT))
    merged = (previous.unionByName(_month_type_delta(added, 1)).unionByName(_month_type_delta(removed, -1))
              .groupBy("month_key", "transaction_type")
              .agg(F.sum("n").alias("n"), F.sum("_total").cast("decimal(28,2)").alias("_total"))
              .where(F.col("n") > 0))
    merged.coalesce(1).write.mode("overwrite").parquet(f"{result_root}/v={slice_id}")
    storage.commit(spark, result_root, slice_id)


def spend_by_type_month_result(spark: SparkSession, result_root: str) -> DataFrame:
    """The latest committed (month_key, transaction_type, n, total_value)."""
    done = storage.committed_versions(spark, result_root)
    if not done:
        table = spark.createDataFrame([], SPEND_RESULT)
    else:
        table = spark.read.schema(SPEND_RESULT).parquet(f"{result_root}/v={done[-1]}")
    return table.select("month_key", "transaction_type", "n", F.col("_total").cast("double").alias("total_value"))


def stream_spend_by_type_month(spark: SparkSession, source_dir: str, table_root: str, result_root: str,
                               checkpoint: str, available_now: bool = True,
                               max_files_per_trigger: int = 1) -> StreamingQuery:
    """Per-month, per-type counts and totals over the transaction table, kept current
    as the feed streams in (late rows count in their own month)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        load_transaction_slice(session, table_root, batch, batch_id)
        update_spend_by_type_month(session, table_root, result_root, batch_id)

    writer = (read_feed_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_branch_daily_totals(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                               lateness_days: int = 30, available_now: bool = True,
                               max_files_per_trigger: int = 1) -> StreamingQuery:
    """Per branch and day: count and total, emitted once the day is closed.

    The event time is the posting date. A day closes when the watermark (the
    latest date seen minus ``lateness_days``) passes its end; rows arriving for a
    closed day are dropped. Days are grouped by the date itself, not by time windows,
    which Spark cuts in UTC whatever the session's time zone. Exact repeats within the lateness bound count once.
    Output rows are appended to Parquet at ``out_dir``.
    """
    rows = read_feed_stream(spark, source_dir, max_files_per_trigger)
    timed = (rows.withColumn("event_time", T.timeid_to_date(T.make_timeid("YEAR", "MONTH", "DAY")).cast("timestamp"))
             .where(F.col("event_time").isNotNull() & F.col("BRANCH_CODE").isNotNull())
             .withWatermark("event_time", f"{int(lateness_days) + 1} days")
             .dropDuplicatesWithinWatermark([f.name for f in CARD_TXN_FEED.fields]))
    totals = (timed.groupBy(F.col("BRANCH_CODE").alias("branch_code"), "event_time")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.coalesce(F.sum(cents("TRANSACTION_VALUE")), F.lit(0)).cast("double")
                   .alias("total_value")))
    out = totals.select("branch_code", F.to_date("event_time").alias("day"), "n", "total_value")
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def table_after_stream(spark: SparkSession, table_root: str) -> DataFrame:
    """The streamed transaction table as it stands."""
    return transaction_table_view(spark, table_root)


# -- reference SQL (DuckDB): the result once the whole feed has streamed in ------

SPEND_BY_TYPE_MONTH_SQL = with_clean_tables(f"""
SELECT substr(timeid, 1, 6) AS month_key, transaction_type, count(*)::BIGINT AS n,
       coalesce({sql_money('transaction_value')}, 0) AS total_value
FROM transactions WHERE timeid IS NOT NULL AND transaction_type IS NOT NULL GROUP BY 1, 2
""")
