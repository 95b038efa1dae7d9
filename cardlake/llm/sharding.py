"""Dealing rows out to shards by a consistent-hash ring with bounded loads.

The ring is a circle of cells. Every shard stands at many places of it, and a row's
key hashes to a cell. From there the row goes clockwise to the first shard that still has
room. Keys stay where they are when a shard is added, but for those that the new shard
takes over and the few that full shards had passed on.

Who goes where depends only on how many rows each cell holds. That small table, of fixed
size, is walked once around the ring; the outcome is joined back to the rows.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.shared import read_table

SHARDS = 8
CELLS = 1 << 16
# Places of each shard on the ring: the more, the less a full shard has to pass on.
PLACES = 512


def ring_places(shards: int, places: int = PLACES, cells: int = CELLS) -> np.ndarray:
    """For every cell the shard that stands there, or -1. The shards of a smaller ring keep their places
    unless a newcomer of the same cell has the smaller hash."""
    ring = np.full(cells, -1)
    rank = np.full(cells, 1 << 32)
    for shard in range(shards):
        for place in range(places):
            value = zlib.crc32(f"shard {shard} place {place}".encode())
            cell = value % cells
            if value < rank[cell]:
                ring[cell], rank[cell] = shard, value
    return ring


def next_shard(ring: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For every cell the first shard with room at it or clockwise of it."""
    open_cells = np.flatnonzero((ring >= 0) & (room[ring] > 0))
    if not len(open_cells):
        # A shard without any place on the ring still takes what the others can't.
        return np.full(len(ring), int(room.argmax()))
    at = np.searchsorted(open_cells, np.arange(len(ring))) % len(open_cells)
    return ring[open_cells[at]]


def deal_cells(counts: dict[int, int], shards: int, slack: float = 0.0, places: int = PLACES,
               cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Parts (cell, first row, last row, shard, first slot) that hold every row of every cell.

    Each shard has room for its equal part of the rows and ``slack`` times that. Without
    slack the first shards take one row more where the rows don't divide evenly.
    """
    total = sum(counts.values())
    room = np.full(shards, total // shards)
    room[:total % shards] += 1
    room += int(slack * total / shards)
    used = np.zeros(shards, dtype=np.int64)
    ring = ring_places(shards, places, cells)
    nearest = next_shard(ring, room)
    parts = []
    for cell in sorted(counts):
        row, left = 0, counts[cell]
        while left:
            shard = int(nearest[cell])
            taken = int(min(left, room[shard]))
            parts.append((cell, row, row + taken - 1, shard, int(used[shard])))
            used[shard] += taken
            room[shard] -= taken
            row, left = row + taken, left - taken
            if not room[shard]:
                nearest = next_shard(ring, room)
    return parts


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, slack: float = 0.0,
                  places: int = PLACES) -> DataFrame:
    """``rows`` with the ``shard`` (from 0) and the ``slot`` (gapless from 0 in each shard) of each.

    Row counts of the shards differ by one at most; ``slack`` lets them differ by that
    part of their mean, for fewer moves when shards are added. The result depends on the rows
    alone, not on their partitions or order.

    All columns pass through, but for earlier ones named shard or slot. Rows are shuffled
    once, so select before what the result needs. Null keys are a key like any other, and rows
    that repeat a key share its cell, spilling over to other shards where they are many.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    cell = F.pmod(F.xxhash64(F.lit("cell"), F.col(key)), F.lit(CELLS)).cast("int")
    placed = rows.select(*columns, cell.alias("_cell"))
    # At most CELLS counts, however many rows there are.
    counts = {r[0]: r[1] for r in placed.groupBy("_cell").count().collect()}
    parts = rows.sparkSession.createDataFrame(deal_cells(counts, shards, slack, places),
                                              "_cell int, _first long, _last long, shard int, _slot long")
    order = Window.partitionBy("_cell").orderBy(key, F.xxhash64(*columns))
    ranked = placed.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    return (ranked.join(F.broadcast(parts), "_cell").where(F.col("_rank").between(F.col("_first"), F.col("_last")))
            .select(*columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot")))


def write_shards(rows: DataFrame, path: str, key: str = "doc_id", shards: int = SHARDS, slack: float = 0.0) -> None:
    """Write ``rows`` to the new folder ``path``, one sub-folder a shard, in the order of their slots."""
    assigned = assign_shards(rows, key, shards, slack)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def run_document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with the size and checksum of each text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    documents = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
