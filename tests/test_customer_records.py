"""The customers, cards and transactions below are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cardlake.operators.keys import distinct_versions
from cardlake.plans import customer_records as R
from cardlake.schemas import CARD_TXN_FEED, CARDHOLDER_FEED
from cardlake.session import fresh_dir
from tests.support import assert_same_rows


def test_transactions_match_reference_sql(spark, feeds, con):
    assert_same_rows(R.run_erase_customers(spark, feeds), con, R.TRANSACTIONS_AFTER_ERASURE_SQL)


def test_transactions_match_reference_sql_on_odd_rows(spark, odd_feeds, odd_con):
    assert_same_rows(R.run_erase_customers(spark, odd_feeds), odd_con, R.TRANSACTIONS_AFTER_ERASURE_SQL)


def rows(spark, schema, records):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


@pytest.fixture
def small(spark):
    def tx(i, ssn, card, kind="Gas"):
        return {"TRANSACTION_ID": i, "YEAR": 2018, "MONTH": 1, "DAY": 1, "CREDIT_CARD_NO": card, "CUST_SSN": ssn,
                "BRANCH_CODE": 1, "TRANSACTION_TYPE": kind, "TRANSACTION_VALUE": 1.0}
    people = rows(spark, CARDHOLDER_FEED, [
        {"SSN": 7, "CREDIT_CARD_NO": "old-7"}, {"SSN": 7, "CREDIT_CARD_NO": "new-7"}, {"SSN": 8, "CREDIT_CARD_NO": "new-7"}])
    card_tx = rows(spark, CARD_TXN_FEED, [
        tx(1, 7, "new-7"), tx(2, 8, "new-7"), tx(3, None, "old-7"), tx(4, None, "lost-7"), tx(5, None, "other"),
        tx(6, 7, "lost-7"), tx(6, 8, "mine-8"), tx(9, None, None)])
    edits = spark.createDataFrame([(1, 7, "x@y.org"), (2, 8, None)], "change_id long, ssn long, email string")
    return people, card_tx, edits


def contents(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in R.IDENTITIES}


def test_every_record_goes_and_no_load_brings_it_back(spark, small):
    store = R.RecordStore(spark, fresh_dir(spark, "records"), "a key made up for the test")
    store.load(*small)
    untouched = contents(store)
    store.erase([999])
    assert contents(store) == untouched
    store.erase([7])
    left = {r.transaction_id: (r.cust_ssn, r.cust_cc_no) for r in store.read("transaction").collect()}
    assert left == {1: (None, None), 2: (8, "new-7"), 3: (None, None), 4: (None, None), 5: (None, "other"), 9: (None, None)}
    assert [r.SSN for r in store.read("customer").collect()] == [8]
    assert [r.CUST_SSN for r in store.read("quarantine").collect()] == [8]
    assert [r.change_id for r in store.read("edit").collect()] == [2]
    after = contents(store)
    store.erase([7])
    assert contents(store) == after
    store.load(*small)
    assert contents(store) == after


def test_erasing_looks_for_cards_only_among_the_customers_own_records(spark, small, monkeypatch):
    store = R.RecordStore(spark, fresh_dir(spark, "records"), "k")
    store.load(*small)
    store.erase([7])
    seen, cards_of = [], R.cards_of

    def watched(tables, *rest):
        seen.append(tables)
        return cards_of(tables, *rest)

    monkeypatch.setattr(R, "cards_of", watched)
    store.erase([8, 8, 999])
    transactions = seen[0]["transaction"]
    assert "In(cust_ssn, [8,999])" in transactions._jdf.queryExecution().executedPlan().toString()
    # The card that customers 7 and 8 shared goes too, and nothing of customer 7 comes back.
    assert store.read("transaction").where("cust_ssn IS NOT NULL OR cust_cc_no <> 'other'").count() == 0
    assert store.erased().where("kind = 'person'").count() == 3
    left = contents(store)
    store.erase([])
    assert contents(store) == left


def test_no_older_files_stay_behind(spark, small):
    root = fresh_dir(spark, "records")
    first = R.RecordStore(spark, root, "k")
    first.load(*small)
    later = R.RecordStore(spark, root, "k")
    later.erase([7])
    # Written by another run: named, not deleted.
    assert len(later.outdated_folders()) == 1
    later.erase([8])
    assert len([name for name in os.listdir(root) if name != "_committed"]) == 2
    assert later.read("customer").count() == 0 and later.read("transaction").where(F.col("cust_ssn").isNotNull()).count() == 0


def test_a_card_known_only_from_an_earlier_load_stays_erased(spark, small):
    people, card_tx, edits = small
    store = R.RecordStore(spark, fresh_dir(spark, "records"), "k")
    store.load(*small)
    store.erase([7])
    store.load(people.limit(0), card_tx.where("CUST_SSN IS NULL"), edits)
    assert {r.cust_cc_no for r in store.read("transaction").collect()} == {None, "other"}


def test_access_records_are_whole_and_only_the_customers_own(spark):
    # Card transactions made up for the test: id 2 also arrived for another customer.
    tx = spark.createDataFrame(
        [(1, 2018, 8, 1, "c", 7, 1, None, 1.5), (1, 2018, 8, 1, "c", 7, 1, None, 1.5),
         (2, 2018, 8, 1, "c", 7, 1, "Gas", 2.0), (2, 2018, 8, 1, "c", 8, 1, "Gas", 2.0),
         (3, 2018, 8, 1, "c", 8, 1, "Gas", 2.0)],
        "TRANSACTION_ID long, YEAR long, MONTH long, DAY long, CREDIT_CARD_NO string, CUST_SSN long, "
        "BRANCH_CODE long, TRANSACTION_TYPE string, TRANSACTION_VALUE double")
    people = spark.createDataFrame([(7, "A", None), (8, "B", None)], "SSN long, FIRST_NAME string, CREDIT_CARD_NO string")
    edits = spark.createDataFrame([(5, 7, None), (6, 8, "x")], "change_id long, ssn long, city string")
    store = R.RecordStore(spark, fresh_dir(spark, "records"), "k")
    store.load(people, tx, edits)
    got = {(r.source, r.record_id): json.loads(r.record) for r in store.records_of(7).collect()}
    assert got[("transaction", 1)] == {
        "transaction_id": 1, "cust_cc_no": "c", "timeid": "20180801", "cust_ssn": 7, "branch_code": 1,
        "transaction_type": None, "transaction_value": 1.5}
    assert got[("quarantine", 2)]["CUST_SSN"] == 7
    assert got[("edit", 5)] == {"change_id": 5, "ssn": 7, "city": None}
    assert set(got) == {("customer", 7), ("transaction", 1), ("quarantine", 2), ("edit", 5)}
    assert store.records_of(9).count() == 0


def test_distinct_versions_keep_every_different_row_with_one_shuffle(spark):
    # Deliveries made up for the test: key 1 repeats, key 2 conflicts, keys 3 and 4 hold NULLs.
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "a", 1), (2, None, 1), (2, "a", 1), (3, None, None),
                                (4, None, 5), (4, "5", None)], "k long, a string, b long")
    found = distinct_versions(df, "k")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, "a", 1, False), (2, "a", 1, True), (2, None, 1, True), (3, None, None, False),
        (4, "5", None, True), (4, None, 5, True)]
