"""The transaction table as slices of the feed arrive, and merging its small files.

Every run writes its rows to a folder of its own, ``<root>/rows/run=<run>/part=<part>``,
and then leaves an empty marker in ``<root>/_committed``. Only marked runs are read, so
whatever a stopped run wrote is never seen, and its slice can simply be loaded again.
A part is a month, 'none' for rows without a date, or 'conflicts' for the ids that arrived
with differing contents, of which nothing but the id is kept. Run names ascend; one run writes at a time.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardlake.functions import text as T
from cardlake.operators.joins import checked_broadcast
from cardlake.operators.keys import row_version
from cardlake.plans.warehouse import transaction_columns
from cardlake.schemas import CARD_TXN_FEED
from cardlake.sources import storage

FEED_COLUMNS = [f.name for f in CARD_TXN_FEED.fields]
ROWS = StructType(CARD_TXN_FEED.fields + [StructField("run", StringType()), StructField("part", StringType())])
CONFLICTS, UNDATED = "conflicts", "none"
# Ids with differing contents that may be shipped to every task, so that the table isn't shuffled to leave them out.
MAX_BROADCAST_CONFLICTS = 2_000_000

SMALL_FILE = 64 * 1024 ** 2
MERGED_FILE = 256 * 1024 ** 2


class Committed(NamedTuple):
    """What the markers say: the run that loaded each slice, and the run that last merged each part."""
    slices: dict[int, str]
    merged: dict[str, str]

    def live(self) -> Column:
        """Whether a row belongs to the table: its part was merged by its own run, or not since its run."""
        merged_by = F.lit("")
        if self.merged:
            pairs = F.create_map(*[F.lit(x) for pair in self.merged.items() for x in pair])
            merged_by = F.coalesce(F.try_element_at(pairs, F.col("part")), F.lit(""))
        loaded = F.col("run").isin(*self.slices.values()) & (F.col("run") > merged_by)
        return loaded | (F.col("run") == merged_by)


def committed(spark: SparkSession, root: str, before: str | None = None) -> Committed:
    """The state of the table, or what it was before the run of that name."""
    state = Committed({}, {})
    for name in sorted(storage.list_names(spark, f"{root}/_committed")):
        run, kind, what = name.split(".")
        if before is not None and run >= before:
            break
        if kind == "slice":
            state.slices.setdefault(int(what), run)
        else:
            state.merged[what] = run
    return state


def _new_run(state: Committed) -> str:
    last = max([*state.slices.values(), *state.merged.values()], default="0")
    return f"{int(last.split('-')[0]) + 1:010d}-{uuid.uuid4().hex[:12]}"


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all runs, marked or not, with the columns run and part."""
    if not storage.exists(spark, f"{root}/rows"):
        return spark.createDataFrame([], ROWS)
    return spark.read.schema(ROWS).parquet(f"{root}/rows")


def ids_between(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows within the range of the given ids. Files are sorted by id, so most of what lies
    outside is skipped by its statistics."""
    first, last = ids.agg(F.min("TRANSACTION_ID"), F.max("TRANSACTION_ID")).first()
    return rows.where(F.col("TRANSACTION_ID").between(F.lit(first), F.lit(last)))


def _trusted_rows(live: DataFrame) -> DataFrame:
    conflicting = checked_broadcast(live.where(F.col("part") == CONFLICTS).select("TRANSACTION_ID"),
                                    MAX_BROADCAST_CONFLICTS)
    return live.where(F.col("part") != CONFLICTS).join(conflicting, "TRANSACTION_ID", "left_anti")


def transaction_table_view(spark: SparkSession, root: str) -> DataFrame:
    """The transaction table: one row per id whose deliveries so far all agree."""
    live = stored_rows(spark, root).where(committed(spark, root).live())
    return _trusted_rows(live).select(*transaction_columns())


def load_transaction_slice(spark: SparkSession, root: str, slice_raw: DataFrame, slice_id: int) -> DataFrame:
    """Add one slice of the transaction feed to the table under ``root``; return the table.

    New ids are added. Ids that arrive with other contents than before, or with several
    contents at once, are set aside for good. A slice that is already loaded changes nothing.
    """
    state = committed(spark, root)
    if slice_id in state.slices:
        return transaction_table_view(spark, root)
    arriving = slice_raw.select(*FEED_COLUMNS)
    earlier = stored_rows(spark, root).where(state.live())
    if state.slices:
        earlier = ids_between(earlier, arriving)
    values = [c for c in FEED_COLUMNS if c != "TRANSACTION_ID"]
    version = row_version(values).alias("_version")
    # Earlier rows are only compared, so no more than the hash of their contents is shuffled.
    judged = (arriving.select("*", version)
              .unionByName(earlier.select("TRANSACTION_ID", version, (F.col("part") == CONFLICTS).alias("_aside")),
                           allowMissingColumns=True)
              .repartition("TRANSACTION_ID").groupBy("TRANSACTION_ID")
              .agg(*[F.min(c).alias(c) for c in values], (F.min("_version") == F.max("_version")).alias("_agree"),
                   F.count("_aside").alias("_stored"), F.count_if("_aside").alias("_set_aside")))
    agree = F.col("_agree")
    month = F.coalesce(T.month_key(T.make_timeid("YEAR", "MONTH", "DAY")), F.lit(UNDATED))
    added = (judged.where((agree & (F.col("_stored") == 0)) | (~agree & (F.col("_set_aside") == 0)))
             .select("TRANSACTION_ID", *[F.when(agree, F.col(c)).alias(c) for c in values],
                     F.when(agree, month).otherwise(CONFLICTS).alias("part")))
    run = _new_run(state)
    (added.hint("rebalance", "part").sortWithinPartitions("part", "TRANSACTION_ID")
     .write.partitionBy("part").parquet(f"{root}/rows/run={run}"))
    storage.touch(spark, f"{root}/_committed/{run}.slice.{int(slice_id)}")
    return transaction_table_view(spark, root)


def slice_changes(spark: SparkSession, root: str, slice_id: int) -> tuple[DataFrame, DataFrame]:
    """The feed rows that a loaded slice added to the table, and those that it took out since
    their ids then conflicted. An id is taken out only once."""
    run = committed(spark, root).slices[slice_id]
    stored = stored_rows(spark, root)
    mine = stored.where(F.col("run") == run)
    set_aside = mine.where(F.col("part") == CONFLICTS).select("TRANSACTION_ID")
    # Rows may have been merged into others' files since they came.
    earlier = stored.where(committed(spark, root, before=run).live() & (F.col("part") != CONFLICTS))
    return (mine.where(F.col("part") != CONFLICTS),
            ids_between(earlier, set_aside).join(checked_broadcast(set_aside, MAX_BROADCAST_CONFLICTS),
                                                 "TRANSACTION_ID", "left_semi"))


# -- merging small files ---------------------------------------------------------------------

def _files(live: DataFrame) -> DataFrame:
    """Per part: its rows in the table, the files that hold them, how many are small, and their bytes."""
    rows = live.select("TRANSACTION_ID", "part", F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_size").alias("_size"))
    kept = _trusted_rows(rows).unionByName(rows.where(F.col("part") == CONFLICTS))
    return (kept.groupBy("part", "_path").agg(F.count(F.lit(1)).alias("n"), F.max("_size").alias("_size"))
            .groupBy("part").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
                                 F.count_if(F.col("_size") < SMALL_FILE).alias("n_small"),
                                 F.sum("_size").alias("n_bytes")))


def compact_transaction_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files of every month that has several; return each month's rows and its
    number of files before and after.

    Months with at most one small file stay as they are. Each month's merged files replace the
    old ones through one marker: after a stop, a month is read either from the old files or from
    the merged ones. The old files stay on disk; :func:`replaced_folders` names them.
    """
    state = committed(spark, root)
    live = stored_rows(spark, root).where(state.live())
    # One row per month, so these are few.
    before = _files(live).collect()
    pieces = {r.part: max(1, r.n_bytes // MERGED_FILE) for r in before if r.n_small > 1}
    merged: dict[str, int] = {}
    if pieces:
        run = _new_run(state)
        table = _trusted_rows(live).unionByName(live.where(F.col("part") == CONFLICTS))
        n = F.create_map(*[F.lit(x) for pair in pieces.items() for x in pair])[F.col("part")]
        (table.where(F.col("part").isin(*pieces)).select(*FEED_COLUMNS, "part")
         .repartition("part", F.pmod(F.xxhash64("TRANSACTION_ID"), n)).sortWithinPartitions("part", "TRANSACTION_ID")
         .write.partitionBy("part").parquet(f"{root}/rows/run={run}"))
        for part in pieces:
            storage.touch(spark, f"{root}/_committed/{run}.merged.{part}")
            merged[part] = sum(name.startswith("part-") for name in storage.list_names(
                spark, f"{root}/rows/run={run}/part={part}"))
    # Merging changes no row, and each file that it writes holds some, so the table needn't be read again.
    return spark.createDataFrame(
        [(None if r.part == UNDATED else r.part, r.n_rows, r.n_files, merged.get(r.part, r.n_files))
         for r in before if r.part != CONFLICTS],
        "month_key string, n_rows long, n_files_before long, n_files_after long")


def replaced_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders whose rows were merged into others. They can be removed once no reader or stream
    that started before the merge is still at work."""
    state = committed(spark, root)
    folders = [f"{root}/rows/run={run}/part={part}" for part, merged_by in state.merged.items()
               for run in sorted({*state.slices.values(), *state.merged.values()}) if run < merged_by]
    return [folder for folder in folders if storage.exists(spark, folder)]
