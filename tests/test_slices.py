"""Loading the transaction feed slice by slice, with stops, repeats and merged files.
The transactions are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cardlake.plans import slices as L
from cardlake.plans.warehouse import clean_transactions
from cardlake.schemas import CARD_TXN_FEED
from cardlake.sources import storage


def feed(spark, *rows):
    return spark.createDataFrame([(i, 2018, m, 1, "c", 7, 1, "Gas", v) for i, m, v in rows], CARD_TXN_FEED)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stop_before_commit(monkeypatch):
    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr(storage, "touch", stopped)


def test_a_stopped_slice_loaded_again_after_another_doubles_nothing(spark, tmp_path, monkeypatch):
    root, batch = str(tmp_path), feed(spark, (1, 8, 1.0), (2, 8, 2.0), (3, None, 3.0))
    with monkeypatch.context() as patch:
        stop_before_commit(patch)
        with pytest.raises(InterruptedError):
            L.load_transaction_slice(spark, root, batch, 3)
    assert L.transaction_table_view(spark, root).count() == 0
    L.load_transaction_slice(spark, root, batch, 4)
    assert rows(L.load_transaction_slice(spark, root, batch, 3)) == rows(clean_transactions(batch))


def test_any_order_of_slices_gives_the_table_of_the_whole_feed(spark, tmp_path):
    parts = [feed(spark, (1, 8, 1.0), (2, 8, 2.0)), feed(spark, (2, 9, 2.0), (3, 8, 3.0), (3, 8, 3.0)),
             feed(spark, (1, 8, 1.0), (2, 8, 2.0), (4, None, None)), feed(spark, (5, 9, 1.0), (5, 9, 2.0))]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    want = rows(clean_transactions(whole))
    for name, order in {"forwards": [0, 1, 2, 3], "backwards": [3, 2, 1, 0, 2]}.items():
        for i in order:
            table = L.load_transaction_slice(spark, str(tmp_path / name), parts[i], i)
        assert rows(table) == want


def test_merging_files_keeps_rows_and_later_slices_know_them(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    for i, part in enumerate([feed(spark, (1, 8, 1.0), (2, 8, 2.0), (3, 9, 3.0)),
                              feed(spark, (4, 8, 4.0), (2, 8, 9.0), (5, None, 5.0))]):
        table = L.load_transaction_slice(spark, root, part, i)
    before = rows(table)
    with monkeypatch.context() as patch:
        stop_before_commit(patch)
        with pytest.raises(InterruptedError):
            L.compact_transaction_table(spark, root)
    assert rows(L.transaction_table_view(spark, root)) == before
    assert rows(L.compact_transaction_table(spark, root)) == [
        ("201808", 2, 2, 1), ("201809", 1, 1, 1), (None, 1, 1, 1)]
    assert rows(L.transaction_table_view(spark, root)) == before
    files = L.stored_rows(spark, root).select(F.input_file_name()).distinct()
    stored = rows(files)
    assert rows(L.compact_transaction_table(spark, root))[0] == ("201808", 2, 1, 1)
    assert rows(L.stored_rows(spark, root).select(F.input_file_name()).distinct()) == stored
    replaced = L.replaced_folders(spark, root)
    assert len(replaced) == 2 and all(folder.endswith("part=201808") for folder in replaced)
    again = L.load_transaction_slice(spark, root, feed(spark, (1, 8, 1.0), (2, 8, 2.0), (4, 8, 0.0), (6, 8, 6.0)), 2)
    assert [r.transaction_id for r in again.orderBy("transaction_id").collect()] == [1, 3, 5, 6]


def test_the_table_is_not_read_again_to_count_its_merged_files(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    for i, part in enumerate([feed(spark, *[(n, 8, 1.0) for n in range(9)], (9, 9, 1.0), (10, None, 1.0)),
                              feed(spark, *[(n, 8, 1.0) for n in range(20, 30)], (9, 9, 2.0), (31, None, 1.0))]):
        L.load_transaction_slice(spark, root, part, i)
    # Several merged files for a month, as when it is large.
    monkeypatch.setattr(L, "MERGED_FILE", 1000)
    coalesced = "spark.sql.adaptive.coalescePartitions.enabled"
    try:
        spark.conf.set(coalesced, "false")
        found = L.compact_transaction_table(spark, root)
    finally:
        spark.conf.set(coalesced, "true")
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    live = L.stored_rows(spark, root).where(L.committed(spark, root).live() & (F.col("part") != L.CONFLICTS))
    files = {r.part: r["count"] for r in
             live.select("part", F.input_file_name()).distinct().groupBy("part").count().collect()}
    assert files["201808"] > 1
    # The only transaction of September conflicts, so the month has no row.
    assert rows(found) == [("201808", 19, 2, files["201808"]), (None, 2, 2, files["none"])]


def test_the_first_slice_is_read_only_to_load_it(spark, tmp_path, monkeypatch):
    searched, ids_between = [], L.ids_between
    monkeypatch.setattr(L, "ids_between", lambda *a: searched.append(1) or ids_between(*a))
    L.load_transaction_slice(spark, str(tmp_path), feed(spark, (1, 8, 1.0)), 0)
    assert not searched
    assert rows(L.load_transaction_slice(spark, str(tmp_path), feed(spark, (1, 8, 2.0), (2, 8, 1.0)), 1))[0][0] == 2
    assert searched


def test_conflicting_ids_are_left_out_without_shuffling_the_table(spark, tmp_path):
    root = str(tmp_path)
    L.load_transaction_slice(spark, root, feed(spark, (1, 8, 1.0), (2, 8, 2.0)), 0)
    L.load_transaction_slice(spark, root, feed(spark, (2, 8, 9.0), (3, 8, 3.0)), 1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with tables too large to be broadcast by their size.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        table = L.transaction_table_view(spark, root)
        assert "hashpartitioning" not in table._jdf.queryExecution().executedPlan().toString()
        assert [r.transaction_id for r in table.orderBy("transaction_id").collect()] == [1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    aside = L.stored_rows(spark, root).where(F.col("part") == L.CONFLICTS).drop("run", "part")
    assert rows(aside) == [(2, *[None] * 8)]
