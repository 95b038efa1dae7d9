"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns the documents it
leaves to the next; the last returns where each piece of a document lies in the packed
sequences. ``run`` writes every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.line_dedup import remove_boilerplate
from cardlake.llm.mixing import language_labels, mix_documents
from cardlake.llm.near_duplicates import drop_near_duplicates
from cardlake.llm.packing import pack_documents
from cardlake.llm.shared import read_table, written
from cardlake.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; those that consist of nothing else go."""
    cleaned = remove_boilerplate(docs, removed="_removed")
    emptied = (F.col("_removed") > 0) & (F.trim(F.translate("text", "\t\r\n", "   ")) == "")
    length = F.when(F.col("_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.where(~emptied | F.col("text").isNull()).withColumn("n_chars", length).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each language has its target share of the tokens."""
    return mix_documents(docs, language_labels(docs, read_table(spark, sf_dir, "labels")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed_to_target),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
