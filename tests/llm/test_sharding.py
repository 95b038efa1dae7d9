import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.sharding import CELLS, assign_shards, deal_cells, ring_places, run_document_shards, write_shards


def dealt_one_by_one(counts, shards):
    """How many rows each shard gets of each cell when every row walks the ring by itself."""
    ring = ring_places(shards)
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    out = Counter()
    for cell in sorted(counts):
        for _ in range(counts[cell]):
            at = cell
            while ring[at] < 0 or not room[ring[at]]:
                at = (at + 1) % CELLS
            room[ring[at]] -= 1
            out[cell, int(ring[at])] += 1
    return out


@settings(max_examples=20, deadline=None)
@given(st.dictionaries(st.integers(0, CELLS - 1), st.integers(1, 9), max_size=30), st.integers(1, 9))
def test_cells_are_dealt_as_rows_walking_the_ring(counts, shards):
    parts = deal_cells(counts, shards)
    got = Counter()
    for cell, first, last, shard, _ in parts:
        got[cell, shard] += last - first + 1
    assert got == dealt_one_by_one(counts, shards)


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(20_003).withColumnRenamed("id", "doc_id").selectExpr("doc_id", "1 AS slot", "2 AS _other")
    got = assign_shards(rows).collect()
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1 and len(got) == 20_003
    assert len({(r.shard, r.slot) for r in got}) == len(got)
    assert all(0 <= r.slot < sizes[r.shard] for r in got)
    again = assign_shards(rows.repartition(7)).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in got}


def test_few_rows_move_when_a_shard_is_added(spark):
    rows = spark.range(40_000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in assign_shards(rows, shards=8).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(rows, shards=9).collect()}
    moved = sum(before[k] != after[k] for k in before) / len(before)
    # A ninth must move; dealing by remainder would move eight ninths.
    assert 1 / 9 - 0.01 < moved < 0.2
    loose = [{r.doc_id: r.shard for r in assign_shards(rows, shards=n, slack=0.1).collect()} for n in (8, 9)]
    assert sum(loose[0][k] != loose[1][k] for k in before) / len(before) < 0.13


def test_a_frequent_key_spills_over(spark):
    rows = spark.range(9_000).selectExpr("IF(id < 3000, 7, id) AS doc_id", "id AS _n")
    sizes = Counter(r.shard for r in assign_shards(rows).collect())
    assert sum(sizes.values()) == 9_000 and max(sizes.values()) - min(sizes.values()) <= 1


def test_written_shards_hold_every_row_in_order(spark, tmp_path, odd_rows):
    path = str(tmp_path / "shards")
    write_shards(odd_rows, path, shards=3)
    back = spark.read.parquet(path)
    assert sorted(back.groupBy("shard").count().collect()) == sorted(
        assign_shards(odd_rows, shards=3).groupBy("shard").count().collect())
    assert back.count() == odd_rows.count()


def test_whole_table_and_odd_rows(spark, small_corpus, odd_rows, no_documents):
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()}
    rows = run_document_shards(spark, small_corpus).collect()
    assert len(rows) == len(documents)
    for r in rows:
        data = documents[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert assign_shards(odd_rows).count() == odd_rows.count()
    assert assign_shards(no_documents).count() == 0
