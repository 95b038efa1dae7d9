"""Resolving feed rows to one row per key."""

from cardlake.operators import keys


def test_tasks_grow_with_the_rows_not_with_the_settings(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 50)
    rows = spark.range(2000).selectExpr("id % 1000 AS k", "id % 1000 AS v")
    resolved = keys.resolve_identical(rows, "k")
    assert resolved.rdd.getNumPartitions() == 40
    assert resolved.where("NOT _conflict AND k = v").count() == 1000
