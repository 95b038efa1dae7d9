"""Helpers shared by the tests: loading feeds into DuckDB and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEED_NAMES = ["branch_feed", "cardholder_feed", "card_txn_feed", "loan_feed",
              "cardholder_edits", "lookup_requests", "lender_documents"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def feed_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list:
    return [tuple(_norm(x) for x in r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    """The Spark result equals the DuckDB result (as a multiset, or in order)."""
    got = normalize(spark_df.collect())
    want = normalize(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    for a, b in zip(got, want):
        assert a == b, f"\n got  {a}\n want {b}"
