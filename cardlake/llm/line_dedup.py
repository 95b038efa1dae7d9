"""Removing lines that many sites share, such as menus, notices and copied passages.

How far a line is spread is the number of distinct sites it appears on. A HyperLogLog
sketch per line hash estimates it; sketches of different parts of the corpus merge by
aggregation, so a line found a billion times costs no more memory than a rare one.
Lines whose estimate lies near the limit are then counted exactly.

The first document that holds a boilerplate line keeps it, so nothing is lost from the
corpus: a text copied to many sites stays whole once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.shared import ROW_KEY, read_table, with_row_key, written

# Two independent hashes name a line; together they don't collide in practice.
LINE_KEY = ["_line", "_line2"]
SKETCH_BITS = 12
# Three standard errors of a sketch with 2^12 registers.
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def text_lines(documents: DataFrame, site: str) -> DataFrame:
    """One row per non-blank line: row key, site ('' where null), position and line hashes."""
    rows = documents.select(*ROW_KEY, F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"),
                            F.posexplode(F.split("text", "\n", -1)).alias("_pos", "_raw"))
    line = F.trim(F.translate("_raw", "\t\r", "  "))
    return rows.where(line != "").select(*ROW_KEY, "_site", "_pos", F.xxhash64(line).alias("_line"),
                                         F.hash(line, F.length(line)).alias("_line2"))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines on ``min_sites`` or more sites, each with its first place (``_first``)."""
    margin = max(1.0, SKETCH_ERROR * min_sites)
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("_site", F.lit(SKETCH_BITS)))
    spread = (lines.groupBy(*LINE_KEY)
              .agg(sites.alias("_sites"), F.min(F.struct(*ROW_KEY, "_pos")).alias("_first"))
              .where(F.col("_sites") >= min_sites - margin))
    spread = written(spread, "line-spread")
    near = spread.where(F.col("_sites") <= min_sites + margin).select(*LINE_KEY)
    exact = (lines.select(*LINE_KEY, "_site").join(near, LINE_KEY, "left_semi").distinct()
             .groupBy(*LINE_KEY).agg(F.count("_site").alias("_exact")))
    return (spread.join(exact, LINE_KEY, "left")
            .where(F.coalesce("_exact", "_sites") >= min_sites).select(*LINE_KEY, "_first"))


def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = 5,
                       removed: str = "removed_lines") -> DataFrame:
    """``documents`` without the lines that ``min_sites`` or more sites share.

    Lines are compared without surrounding blanks. Blank lines stay. The first
    document (by doc_id) keeps such a line where it has it first. ``removed`` counts a
    document's removed lines; texts without any are returned as they are, null ones too.
    Null sites count as one site. Rows equal in id and text are treated alike.
    """
    keyed = with_row_key(documents)
    lines = text_lines(keyed, site)
    drop = (lines.join(boilerplate_lines(lines, min_sites), LINE_KEY)
            .where(F.struct(*ROW_KEY, "_pos") != F.col("_first"))
            .groupBy(*ROW_KEY).agg(F.collect_set("_pos").alias("_drop")))
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_drop", i))
    return (keyed.join(drop, ROW_KEY, "left")
            .withColumn("text", F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn(removed, F.coalesce(F.size("_drop"), F.lit(0)))
            .drop(*ROW_KEY, "_drop"))


def run_site_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without cross-site boilerplate, and how many lines went."""
    return remove_boilerplate(read_table(spark, sf_dir, "documents")).select("doc_id", "removed_lines", "text")
