"""Reading the raw feeds with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.schemas import FEEDS


def feed_path(feed_dir: str, name: str) -> str:
    """Location of a feed landed as Parquet in ``feed_dir``."""
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


# Feeds whose records may carry more fields than the declared ones; all are loaded.
OPEN_FEEDS = {"loan_feed"}


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Scan one landed feed with its declared schema (columns pruned, filters pushed).

    Undeclared fields of an open feed follow the declared ones, as they are.
    """
    schema, path = FEEDS[name], feed_path(feed_dir, name)
    if name in OPEN_FEEDS:
        found = spark.read.option("mergeSchema", True).parquet(path).schema
        known = {f.name.lower() for f in schema.fields}
        schema = StructType([*schema.fields, *(f for f in found.fields if f.name.lower() not in known)])
    return spark.read.schema(schema).parquet(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan line-delimited JSON; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_document(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan files that each hold one JSON document; a top-level array gives one row
    per element. Pretty-printed documents need ``multiLine``."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def records_of_documents(documents: DataFrame) -> DataFrame:
    """The objects of each document's JSON array, one a row, as text in the column value.

    ``documents`` has the columns url and body. A body that isn't an array of objects fails
    the job with a message naming the URL.
    """
    records = F.from_json("body", "array<string>")
    is_array = (F.coalesce(F.forall(records, lambda r: F.coalesce(r.startswith("{"), F.lit(False))), F.lit(False))
                & F.col("body").rlike(r"\]\s*\z"))
    problem = F.raise_error(F.concat(F.lit("the answer of "), F.col("url"), F.lit(" is not a JSON array of objects")))
    return documents.select(F.explode(F.when(is_array, records).otherwise(problem.cast("array<string>"))).alias("value"))


def read_open_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan line-delimited JSON with the declared fields first, then any others found."""
    known = {f.name.lower() for f in schema.fields}
    found = [f for f in spark.read.json(path).schema.fields if f.name.lower() not in known]
    return spark.read.schema(StructType([*schema.fields, *found])).json(path)
