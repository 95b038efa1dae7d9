"""Suggested surnames against a comparison of every typed name with every known one."""

from pyspark.sql import functions as F

from cardlake.functions import text as T
from cardlake.plans.surnames import closest_names, run_suggest_surnames, suggest_surnames
from cardlake.plans.warehouse import Warehouse


def test_equals_comparing_all_names(spark, feeds, odd_feeds):
    for folder in (feeds, odd_feeds):
        warehouse = Warehouse(spark, folder)
        known = warehouse.customers.select(T.norm_text("last_name").alias("known")).where("known <> ''").distinct()
        typed = warehouse.feed("name_searches").withColumn("name", T.norm_text("last_name")).where("name <> ''")
        distances = {}
        for r in (typed.select("name").distinct().crossJoin(known)
                  .select("name", "known", F.levenshtein("name", "known").alias("d")).where("d <= 2").collect()):
            distances.setdefault(r.name, {}).setdefault(r.d, []).append(r.known)
        expected = []
        for r in typed.collect():
            near = distances.get(r.name, {})
            if 0 not in near:
                best = min(near, default=None)
                expected.append((r.search_id, r.last_name, best, sorted(near.get(best, []))))
        assert sorted(map(tuple, run_suggest_surnames(spark, folder).collect())) == sorted(expected)


def test_slips_of_every_kind(spark):
    known = ["o'neil", "müller", "muller", "li", "x", "van der longest-surname of-them all", "anderson"]
    typed = ["oneil", "muler", "l", "van dr longest-surname of-them alll", "nadersno", "andersons", "zzzzzz", "", "yx"]
    names = [spark.createDataFrame([(n,) for n in side], "name string") for side in (typed, known)]
    found = {r.name: (r.distance, r.suggestions) for r in closest_names(*names).collect()}
    assert found == {"oneil": (1, ["o'neil"]), "muler": (1, ["muller"]), "l": (1, ["li", "x"]),
                     "van dr longest-surname of-them alll": (2, ["van der longest-surname of-them all"]),
                     "andersons": (1, ["anderson"]), "": (1, ["x"]), "yx": (1, ["x"])}


def test_case_and_blanks_of_the_typed_name_do_not_matter(spark):
    customers = spark.createDataFrame([("Smith",), (None,), (" ",)], "last_name string")
    searches = spark.createDataFrame([(1, "smiht"), (2, " SMIHT\t"), (3, "smith "), (4, None), (5, "  ")],
                                     "search_id long, last_name string")
    rows = suggest_surnames(searches, customers).orderBy("search_id").collect()
    assert list(map(tuple, rows)) == [(1, "smiht", 2, ["smith"]), (2, " SMIHT\t", 2, ["smith"])]
