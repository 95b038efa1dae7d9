"""References checked slice by slice against a check of everything at once. The rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from cardlake.plans.references import ReferenceCheck, in_bitmap, key_bitmaps


def numbers(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k long")


def test_bitmaps_hold_exactly_their_keys(spark):
    keys = [1, 8, 9, 32768, 32769, 111223333, 999999999, None]
    tried = numbers(spark, [k + d for k in keys if k for d in (-1, 0, 1)] + [0]).distinct()
    bitmaps = key_bitmaps(numbers(spark, keys), "k")
    found = (tried.join(bitmaps, F.bitmap_bucket_number("k") == F.col("block"), "left")
             .where(in_bitmap(F.col("keys"), F.col("k"))).select("k").collect())
    assert sorted(r.k for r in found) == sorted(k for k in keys if k)


def test_any_split_gives_the_full_check(spark, tmp_path):
    rng = random.Random(3)
    for trial in range(2):
        parents = rng.sample(range(1, 100_000), 60)
        children = rng.choices(parents + rng.sample(range(1, 100_000), 20), k=300) + [None, None] + [7] * 50
        check = ReferenceCheck(spark, str(tmp_path / str(trial)), buckets=4)
        steps = [("add_keys", parents[:30], 0), ("add_keys", parents[20:], 1), ("add_references", children[:100], 0),
                 ("add_references", children[100:], 1)]
        rng.shuffle(steps)
        for name, values, number in steps + steps[:1]:
            getattr(check, name)(numbers(spark, values), "k", number)
        expected = {v: children.count(v) for v in set(children) - set(parents) - {None}}
        assert {r.value: r.n for r in check.result().collect()} == expected
