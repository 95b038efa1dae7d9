"""Tables kept in buckets: customer deliveries and edits rewrite only what they touch.
The customers and edits are made up for the tests."""

import datetime as dt
import os

import pytest
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import CARDHOLDER_EDITS, CARDHOLDER_FEED
from cardlake.streaming import edits as E


def delivery(spark, *rows):
    empty = {name: None for name in CARDHOLDER_FEED.names}
    return spark.createDataFrame([tuple((empty | {"SSN": ssn, "LAST_NAME": name, "LAST_UPDATED": f"2018-01-{day:02}T00:00:00Z"})
                                        [c] for c in empty) for ssn, name, day in rows], CARDHOLDER_FEED)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def written_buckets(root):
    runs = sorted(os.listdir(f"{root}/rows"))
    return [[name for name in os.listdir(f"{root}/rows/{run}") if name.startswith("bucket=")] for run in runs]


def test_an_edit_rewrites_its_customers_bucket(spark, small_feeds, tmp_path):
    customers = Warehouse(spark, small_feeds).customers
    customers.write.parquet(f"{tmp_path}/customers")
    ssn = customers.agg({"ssn": "max"}).first()[0]
    now = dt.datetime(2019, 1, 1)

    def edits(*changes):
        return spark.createDataFrame([(i, s, None, None, None, None, None, email, now) for i, s, email in changes],
                                     CARDHOLDER_EDITS)

    root = f"{tmp_path}/edited"
    for batch, batch_id in ((edits((5, ssn, "late@example.com")), 0), (edits((3, ssn, "early@example.com"), (4, -1, "x@example.com")), 1),
                            (edits((9, ssn, "no address")), 2), (edits((10, ssn, "twice@example.com")), 2)):
        E.apply_edit_batch(spark, f"{tmp_path}/customers", root, batch, batch_id)
    table = E.current_customers(spark, f"{tmp_path}/customers", root)
    assert table.count() == customers.count()
    assert table.where(table.ssn == ssn).first().cust_email == "late@example.com"
    assert [len(buckets) for buckets in written_buckets(root)][1:] in ([1, 2, 1], [1, 1, 1])
    assert rows(E.refused_so_far(spark, root)) == [(4, -1, "ssn", "-1"), (9, ssn, "email", "no address")]
