"""Streaming customer edits into the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardlake.plans.edits import FIELDS, apply_changes, change_state, merge_change_states, rejected_edits
from cardlake.schemas import CARDHOLDER_EDITS, CUSTOMER
from cardlake.sources.buckets import BucketedTable

# Version of the table before any batch.
NOT_EDITED = -1

CHANGE = StructType([StructField("change_id", LongType()), StructField("v", StringType())])
CHANGES = StructType([StructField(f, CHANGE) for f in FIELDS])
EDITED = StructType(CUSTOMER.fields + [StructField("changes", CHANGES)])
REJECTED = StructType([StructField("change_id", LongType()), StructField("ssn", LongType()),
                       StructField("field", StringType()), StructField("value", StringType())])


def edited_table(spark: SparkSession, root: str) -> BucketedTable:
    """The customers, each with the edits that gave it its present values."""
    return BucketedTable(spark, root, EDITED, "ssn")


def apply_edit_batch(spark: SparkSession, customers_path: str, root: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one batch of edits to the customer table, and write down the refused values.

    The first batch copies the customer table into buckets. From then on, only the buckets
    that hold edited customers are read and rewritten. Each customer carries the winning
    edit of every field, so a later request always wins over an earlier one, whatever order
    they arrive in, and a repeated edit changes nothing.
    """
    table = edited_table(spark, root)
    if batch_id in table.versions():
        return
    if not table.versions():
        unedited = spark.read.schema(CUSTOMER).parquet(customers_path).withColumn("changes", F.lit(None).cast(CHANGES))
        table.replace(unedited, range(table.buckets), NOT_EDITED)
    touched = table.touched(batch, "ssn")
    rows = table.read(touched)
    customers = rows.drop("changes")
    earlier = rows.where(F.col("changes").isNotNull()).select("ssn", "changes.*")
    merged = merge_change_states(earlier, change_state(batch))
    rejected_edits(batch, customers).write.mode("overwrite").parquet(f"{root}/rejected/batch={batch_id}")
    updated = (apply_changes(customers, merged)
               .join(merged.select("ssn", F.struct(*FIELDS).alias("changes")), "ssn", "left"))
    table.replace(updated, touched, batch_id)


def stream_customer_edits(spark: SparkSession, customers_path: str, source_dir: str, root: str,
                          checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int = 1) -> StreamingQuery:
    """Apply edit files appended to ``source_dir`` to the customer table at
    ``customers_path`` as they arrive; snapshots are written under ``root``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_edit_batch(batch.sparkSession, customers_path, root, batch, batch_id)

    stream = (spark.readStream.schema(CARDHOLDER_EDITS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_customers(spark: SparkSession, customers_path: str, root: str) -> DataFrame:
    """The customer table after the last applied batch (the input when none)."""
    table = edited_table(spark, root)
    return table.read().drop("changes") if table.versions() else spark.read.parquet(customers_path)


def refused_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Every refused edit value of the applied batches, each once."""
    paths = [f"{root}/rejected/batch={batch}" for batch in edited_table(spark, root).versions() if batch != NOT_EDITED]
    return spark.read.schema(REJECTED).parquet(*paths).distinct() if paths else spark.createDataFrame([], REJECTED)
