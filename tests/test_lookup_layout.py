"""The transaction table laid out for lookups by customer and by branch."""

import pytest
from pyspark.sql import functions as F

from cardlake.plans import lookup_layout as L
from cardlake.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def laid_out(spark, feeds, tmp_path_factory):
    root = tmp_path_factory.mktemp("layout")
    Warehouse(spark, feeds).transactions.write.parquet(f"{root}/plain")
    plain = spark.read.parquet(f"{root}/plain")
    L.write_lookup_table(plain, f"{root}/table")
    return plain, f"{root}/table"


def test_every_row_is_kept_in_files_of_equal_size(spark, laid_out):
    plain, path = laid_out
    table = L.read_lookup_table(spark, path)
    assert table.select(*plain.columns).exceptAll(plain).count() == 0 and table.count() == plain.count()
    files = table.groupBy("month_key", F.col("_metadata.file_path").alias("path")).count().toPandas()
    for month, rows in files.groupby("month_key"):
        if rows["count"].sum() >= 1000:
            assert len(rows) == 16 and rows["count"].max() <= 1.5 * rows["count"].mean(), month


def test_lookups_open_few_files_and_find_every_row(spark, laid_out):
    plain, path = laid_out
    month = plain.groupBy(F.substring("timeid", 1, 6)).count().orderBy(F.desc("count")).first()[0]
    rows = plain.where(F.substring("timeid", 1, 6) == month)
    customer, branch = (rows.where(f"{c} IS NOT NULL AND {c} <> 111223333").agg(F.max(c)).first()[0]
                        for c in ("cust_ssn", "branch_code"))
    for wanted in ({"cust_ssn": customer}, {"branch_code": branch}, {"cust_ssn": 111223333}):
        found = L.find_transactions(spark, path, month_key=month, **wanted)
        (column, value), = wanted.items()
        assert sorted(found.collect()) == sorted(rows.where(F.col(column) == value).select(*found.columns).collect())
        assert len(found.inputFiles()) <= 8
    assert L.find_transactions(spark, path, cust_ssn=-5).count() == 0
    everywhere = L.find_transactions(spark, path, branch_code=branch)
    assert everywhere.count() == plain.where(F.col("branch_code") == branch).count()
    assert len(everywhere.inputFiles()) < len(L.read_lookup_table(spark, path).inputFiles()) / 2


def test_a_customer_with_most_rows_is_spread_over_files(spark, tmp_path):
    tx = spark.range(4000).selectExpr(
        "id AS transaction_id", "'c' AS cust_cc_no", "'20180801' AS timeid", "IF(id % 3 > 0, 7, id) AS cust_ssn",
        "IF(id % 2 = 0, NULL, 5) AS branch_code", "'Gas' AS transaction_type", "1.0D AS transaction_value")
    L.write_lookup_table(tx, str(tmp_path / "t"), 9)
    sizes = [r["count"] for r in L.read_lookup_table(spark, str(tmp_path / "t")).groupBy("file").count().collect()]
    assert len(sizes) == 9 and max(sizes) < 600


def test_report_keeps_its_promise(spark, odd_feeds, feeds):
    for folder in (odd_feeds, feeds):
        for r in L.run_transaction_lookup_layout(spark, folder).collect():
            assert 1 <= r.n_files <= 16
            if r.n_rows >= 1000:
                assert r.n_files == 16 and max(r.customer_files, r.branch_files) <= 8
    empty = spark.createDataFrame([], L.read_lookup_table(spark, folder).drop("month_key", "file").schema)
    assert L.assign_files(empty).count() == 0


def test_boards_are_nearly_square():
    assert [L.board_sides(n) for n in (1, 2, 7, 12, 16, 64)] == [(1, 1), (1, 2), (1, 7), (3, 4), (4, 4), (8, 8)]


def test_counting_files_shuffles_no_paths(spark, laid_out):
    counted = L.files_per_lookup(L.read_lookup_table(spark, laid_out[1]))
    exchanged = [attribute.dataType().typeName() for attribute in exchanged_attributes(counted, "path")]
    assert exchanged and set(exchanged) == {"long"}


def exchanged_attributes(df, name):
    """The columns of that name that the joined tables and their groups carry."""
    found, due = [], [df._jdf.queryExecution().optimizedPlan()]
    while due:
        plan = due.pop()
        output, children = plan.output(), plan.children()
        found += [output.apply(i) for i in range(output.size()) if output.apply(i).name() == name]
        due += [children.apply(i) for i in range(children.size())]
    return found
