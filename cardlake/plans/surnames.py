"""Suggesting customers' surnames for names that were typed wrong.

Two names at most two slips apart still share a string after at most two characters are
deleted from the start of each. So every name is listed under what such deletions leave of
its first characters, and only names that meet there are compared in full. No
name is held against all others, and none within reach is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import text as T
from cardlake.plans.warehouse import Warehouse

MAX_DISTANCE = 2
# Characters that deletions are taken from. Longer starts meet fewer names by chance, but have more deletions.
START = 10


def _without_one(name: Column) -> Column:
    """All strings that deleting one character of ``name`` leaves."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1),
                                                  F.substring(name, i + 1, F.lit(START))))


def with_deletions(names: DataFrame, name: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row for each ``name`` and string left of its start by at most ``max_distance`` deletions."""
    left = F.array(F.substring(name, 1, START))
    for _ in range(max_distance):
        left = F.array_distinct(F.concat(left, F.flatten(F.transform(left, _without_one))))
    return names.select(name, F.explode(left).alias("left"))


def closest_names(typed: DataFrame, known: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each ``name`` of ``typed`` the nearest names of ``known``: name, distance, suggestions (sorted).

    Both tables hold each name once. Distance is the number of characters to insert, delete or
    replace. Names without a known one within ``max_distance`` are left out.
    """
    met = (with_deletions(typed, "name", max_distance)
           .join(with_deletions(known.withColumnRenamed("name", "_known"), "_known", max_distance), "left")
           .where(F.abs(F.length("name") - F.length("_known")) <= max_distance))
    distance = F.levenshtein("name", "_known", max_distance)
    near = met.withColumn("distance", distance).where(F.col("distance") >= 0)
    return (near.groupBy("name", "distance").agg(F.array_sort(F.collect_set("_known")).alias("suggestions"))
            .groupBy("name").agg(F.min(F.struct("distance", "suggestions")).alias("_best"))
            .select("name", "_best.*"))


def suggest_surnames(searches: DataFrame, customers: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every search for a surname that no customer has, with the customers' surnames closest to it.

    Case and surrounding white space don't count. Searches without a name, or for a
    customer's name, are left out. Where no surname is near enough, the distance is NULL
    and the list empty.
    """
    known = (customers.select(T.norm_text("last_name").alias("name")).where(F.col("name") != "").distinct())
    asked = searches.select("search_id", "last_name", T.norm_text("last_name").alias("name")).where(F.col("name") != "")
    unknown = asked.join(known, "name", "left_anti")
    found = closest_names(unknown.select("name").distinct(), known, max_distance)
    return unknown.join(found, "name", "left").select(
        "search_id", "last_name", "distance",
        F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"))


def run_suggest_surnames(spark: SparkSession, feed_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, feed_dir)
    return suggest_surnames(warehouse.feed("name_searches"), warehouse.customers)
