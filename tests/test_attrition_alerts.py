import datetime as dt
import json

from cardlake.plans import attrition as A
from cardlake.schemas import CARD_TXN_FEED
from cardlake.streaming import alerts as L


def test_attrition_model_ranks_unseen_customers(spark, feeds, tmp_path):
    scores = A.run_customer_attrition_model(spark, feeds, str(tmp_path)).collect()
    assert scores and all(0 <= r.prob_inactive <= 1 for r in scores)
    assert json.loads(spark.read.text(str(tmp_path / "quality")).first()[0])["auc"] >= 0.62


def test_features_stop_at_the_cutoff(spark):
    # Transactions made up for the test.
    schema = "transaction_id long, timeid string, cust_ssn long, transaction_value double"
    before = [(1, "20190901", 11, 5.0), (2, "20190930", 12, 5.0), (3, "20190230", 13, 5.0)]
    plain = A.customer_activity(spark.createDataFrame(before, schema), dt.date(2019, 10, 1))
    later = A.customer_activity(spark.createDataFrame([*before, (4, "20191001", 11, 9.0)], schema), dt.date(2019, 10, 1))
    assert {r.cust_ssn: r.is_inactive for r in later.collect()} == {11: False, 12: True}
    assert sorted(plain.drop("is_inactive").collect()) == sorted(later.drop("is_inactive").collect())


def test_alerts_do_not_depend_on_batches_or_replays(spark, tmp_path):
    # Card spending made up for the test: card a passes 100 at id 3, falls back and passes again.
    rows = [(i, 2018, month, 1, card, 7, 1, "Gas", value) for i, month, card, value in [
        (1, 8, "a", 60.0), (2, 8, "b", 100.0), (3, 8, "a", 40.01), (4, 8, "a", -50.0), (5, 8, "a", 90.0),
        (6, 7, "a", None), (7, 7, "a", 101.0), (8, 8, None, 500.0), (9, 8, "b", 0.0)]]
    want = [("a", "201807", 7, 101.0), ("a", "201808", 3, 100.01)]
    for size in (1, 4, 9):
        root = str(tmp_path / str(size))
        for n, start in enumerate(range(0, len(rows), size)):
            batch = spark.createDataFrame(rows[start:start + size], CARD_TXN_FEED)
            for _ in range(2 if size == 4 else 1):
                L.alert_batch(spark, root, batch, n, 100)
        assert sorted(map(tuple, L.card_limit_alerts(spark, root).collect())) == want


def test_running_totals_are_only_taken_for_cards_that_can_pass(spark, tmp_path):
    # Card spending made up for the test: a passes 100 between a charge and its refund, b never.
    root = str(tmp_path)
    for n, batch in enumerate([[(1, "a", 60.0), (2, "b", 60.0)], [(3, "a", 50.0), (4, "a", -90.0), (5, "b", 40.0)]]):
        L.alert_batch(spark, root, spark.createDataFrame(
            [(i, 2018, 8, 1, card, 7, 1, "Gas", value) for i, card, value in batch], CARD_TXN_FEED), n, 100)
    assert sorted(map(tuple, L.card_limit_alerts(spark, root).collect())) == [("a", "201808", 3, 110.0)]
    spend = spark.read.schema(L.SPEND).parquet(f"{root}/spend").where("batch = 1")
    assert {r.cust_cc_no: (r.before, r.spent, r.refunded) for r in spend.collect()} == {
        "a": (60, -40, 90), "b": (60, 40, 0)}
