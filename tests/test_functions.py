"""Edge cases of the column functions and validators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlake.functions import text as T
from cardlake.operators import columns as C
from cardlake.sources.sql import run_sql


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("value,want", [("mcDonald", "Mcdonald"), ("mary ann", "Mary ann"), (None, None),
                                        ("élodie", "Élodie")])
def test_capitalize_first(spark, value, want):
    assert one(spark, T.capitalize_first, value) == want


def test_street_address(spark):
    df = spark.createDataFrame([("12", "Main Street"), (None, "Main Street")], "a string, s string")
    assert [r[0] for r in df.select(T.street_address("a", "s")).collect()] == ["12 ,Main Street", None]


def test_phone_formats(spark):
    assert one(spark, T.format_phone7, 5550123, "long") == "555-0123"
    assert one(spark, T.format_phone10, "2125550123") == "(212)555-0123"
    assert one(spark, T.format_phone10, None) is None


@pytest.mark.parametrize("value,want", [(None, 0), (2108, 2108)])
def test_default_zip(spark, value, want):
    assert one(spark, T.default_zip, value, "long") == want


@pytest.mark.parametrize("value,want", [("02108", 2108), ("abc", None), ("", None), ("1234", 1234), (None, None),
                                        ("12345\n", None)])
def test_digits_to_int(spark, value, want):
    assert one(spark, T.digits_to_int, value) == want


def test_timeid_and_dates(spark):
    df = spark.createDataFrame([(2018, 2, 4), (2018, 2, 30), (2018, None, 1), (2018, 123, 1)], "y long, m long, d long")
    ids = [r[0] for r in df.select(T.make_timeid("y", "m", "d")).collect()]
    assert ids == ["20180204", "20180230", None, "201812301"]
    dates = [r[0] for r in df.select(T.format_timeid(T.make_timeid("y", "m", "d"))).collect()]
    assert dates == ["2018-02-04", None, None, None]


def test_parse_timestamp_keeps_the_offset(spark):
    assert one(spark, T.parse_timestamp, "2018-04-10T22:30:00.000-04:00") == dt.datetime(2018, 4, 11, 2, 30)
    assert one(spark, T.parse_timestamp, "N/A") is None


@pytest.mark.parametrize("value,want", [("o'neil 5th ave", "O'Neil 5Th Ave"), ("WINSTON-SALEM", "Winston-Salem"),
                                        ("", ""), (None, None), ("jean-luc", "Jean-Luc")])
def test_title_case(spark, value, want):
    assert one(spark, T.title_case, value) == want
    if value:
        assert want == value.title()


def test_mask_name_locality(spark):
    assert one(spark, T.mask_ssn, 900000007, "long") == "***-**-0007"
    assert one(spark, T.mask_ssn, 1000042, "long") == "***-**-0042"
    df = spark.createDataFrame([("Alex", "lee", "Camp"), ("Alex", None, "Camp")], "f string, m string, l string")
    assert [r[0] for r in df.select(T.full_name("f", "m", "l")).collect()] == ["Alex Lee Camp", "Alex Camp"]
    df = spark.createDataFrame([("NY", "United States", 2108), ("NY", None, 10001), ("NY", "US", 123456)],
                               "s string, c string, z int")
    assert [r[0] for r in df.select(T.locality_line("s", "c", "z")).collect()] == [
        "NY,United States - 02108", None, "NY,US - 123456"]


def test_zero_pad_never_shortens(spark):
    assert one(spark, lambda c: T.zero_pad(c, 2), "8") == "08"
    assert one(spark, lambda c: T.zero_pad(c, 2), "123") == "123"


def test_generic_operators(spark):
    df = spark.createDataFrame([("Gas", "1"), (" gas ", "x"), ("Bills", "2")], "t string, v string")
    assert C.filter_equal(df, t="Gas").count() == 1
    assert C.filter_equal_ci(df, "t", "GAS").count() == 2
    assert [r.v for r in C.cast_columns(df, {"v": "int"}).orderBy("t").collect()] == [None, 2, 1]
    assert C.project(df, ["t", ("k", 7)]).columns == ["t", "k"]
    assert C.distinct_values(df, "t").count() == 3
    assert {r.table_name: r.n for r in C.row_counts({"a": df}).collect()} == {"a": 3}


def test_run_sql_binds_parameters(spark):
    df = spark.createDataFrame([("Gas", 1.0), ("Bills", 2.0)], "t string, v double")
    out = run_sql(spark, "SELECT sum(v) AS s FROM {tx} WHERE t = :kind", {"tx": df}, {"kind": "Gas"})
    assert out.first().s == 1.0


def test_timeid_parts(spark):
    df = spark.createDataFrame([("20180804",)], "timeid string")
    assert tuple(df.select(*T.timeid_parts("timeid")).first()) == ("2018", "08", "201808")


def test_money_sum_treats_values_without_cents_as_missing(spark):
    from cardlake.functions.money import money_sum
    df = spark.createDataFrame([(1.005,), (float("nan"),), (2.0,), (None,), (1e300,)], "v double")
    assert df.agg(money_sum("v")).first()[0] == 3.01
