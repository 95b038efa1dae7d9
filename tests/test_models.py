import json
import os

from pyspark.sql import functions as F

from cardlake.plans import models as M
from cardlake.plans.warehouse import Warehouse


def test_loan_model_quality_and_scores(spark, feeds, tmp_path):
    out = str(tmp_path / "model")
    scored = M.run_loan_approval_model(spark, feeds, out)
    rows = scored.collect()
    loans = Warehouse(spark, feeds).loans
    assert len(rows) == loans.select("application_id").distinct().count()
    assert all(0.0 <= r.prob_approved <= 1.0 for r in rows)
    assert all((r.predicted_status == "Y") == (r.prob_approved >= 0.5) for r in rows)
    quality = json.loads(spark.read.text(out + "/quality").first()[0])
    assert quality["auc"] >= 0.70
    assert quality["accuracy"] >= quality["majority_share"]
    assert os.path.isdir(out + "/model")


def test_segments_cover_every_customer_once(spark, feeds):
    tx = Warehouse(spark, feeds).transactions
    seg = M.spend_segments(tx)
    n = tx.where(F.col("cust_ssn").isNotNull()).select("cust_ssn").distinct().count()
    assert seg.count() == n == seg.select("cust_ssn").distinct().count()
    assert seg.select("segment").distinct().count() > 1


def test_a_lone_extreme_charge_is_flagged(spark):
    values = [10.0, 9.5, 10.5, 11.0, 9.0, 10.2, 9.8, 10.1, 10.4, 9.9, 10.3, 10_000.0, None]
    tx = spark.createDataFrame([(i, 1, 7, "Gas", v) for i, v in enumerate(values)],
                               "transaction_id long, cust_ssn long, branch_code long, transaction_type string, transaction_value double")
    got = M.transaction_anomaly_scores(tx, spark.createDataFrame([(1,)], "ssn long")).collect()
    assert {r.transaction_id for r in got if r.is_flagged} == {11} and len(got) == 13


def test_anomaly_scores_one_row_per_transaction(spark, feeds):
    w = Warehouse(spark, feeds)
    scores = M.transaction_anomaly_scores(w.transactions, w.customers)
    assert scores.count() == w.transactions.count()
    flagged = scores.where("is_flagged").count()
    assert 0 < flagged < scores.count() * 0.2


def test_forecast_three_months_per_type(spark, feeds):
    got = M.monthly_spend_forecast(Warehouse(spark, feeds).transactions).collect()
    assert len(got) == 21
    assert {r.month_key for r in got} == {"202001", "202002", "202003"}
    assert all(r.forecast_total is not None for r in got)


def test_segments_read_the_transactions_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        read.add(1)
        return value

    tx = spark.range(400).selectExpr("id AS transaction_id", "id % 40 AS cust_ssn", "'Gas' AS transaction_type",
                                     "cast(id AS double) AS transaction_value")
    tx = tx.withColumn("transaction_value", counted.asNondeterministic()("transaction_value"))
    assert M.spend_segments(tx).count() == 40
    assert read.value == 400
