import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from cardlake.plans import customer_records as R
from cardlake.plans import privacy as P
from cardlake.plans import statements as S
from cardlake.plans.warehouse import Warehouse
from tests.support import assert_same_rows

QUERIES = [
    (S.run_card_statements, S.CARD_STATEMENTS_SQL),
    (S.run_contact_details_at_posting, S.CONTACT_DETAILS_AT_POSTING_SQL),
    (lambda spark, feeds: R.run_customer_data_access(spark, feeds).drop("record"), R.CUSTOMER_RECORD_IDS_SQL),
]
IDS = ["card_statements", "contact_details_at_posting", "customer_data_access"]


@pytest.mark.parametrize("run,sql", QUERIES, ids=IDS)
def test_matches_reference_sql(spark, feeds, con, run, sql):
    assert_same_rows(run(spark, feeds), con, sql)


@pytest.mark.parametrize("run,sql", QUERIES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_feeds, odd_con, run, sql):
    assert_same_rows(run(spark, odd_feeds), odd_con, sql)


def test_posting_details_ignore_the_session_time_zone(spark, small_feeds):
    def result():
        rows = S.run_contact_details_at_posting(spark, small_feeds).withColumn("valid_from", F.unix_micros("valid_from"))
        return sorted(map(tuple, rows.collect()), key=str)

    utc = result()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert result() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_an_empty_secret_is_refused(spark, small_feeds):
    with pytest.raises(ValueError):
        P.pseudonymised_transactions(Warehouse(spark, small_feeds).transactions, "")


@pytest.mark.parametrize("secret", ["short", "long" * 40])
def test_tokens_are_keyed_hashes(spark, small_feeds, secret):
    tx = Warehouse(spark, small_feeds).transactions
    rows = P.pseudonymised_transactions(tx, secret).join(
        tx.select("transaction_id", "cust_ssn", "cust_cc_no"), "transaction_id").collect()

    def token(purpose, value):
        text = f"{purpose}:{value}".encode()
        return None if value is None else hmac.new(secret.encode(), text, hashlib.sha256).hexdigest()

    assert rows and all(r.cust_token == token("customer", r.cust_ssn) for r in rows)
    assert all(r.card_token == token("card", r.cust_cc_no) for r in rows)
