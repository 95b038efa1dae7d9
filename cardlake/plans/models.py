"""Learned and statistical models: loan approval, spending segments, transaction
anomaly scores and a monthly spend forecast.

Training uses Spark ML, whose estimators aggregate gradients and centroids across
partitions; scoring is a lazy ``transform`` over the whole table. Statistical
scores are built from grouped aggregates joined back to the rows.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import text as T
from cardlake.functions.money import cents
from cardlake.operators.joins import lookup_join
from cardlake.plans.analytics import customer_spend_profile
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import KNOWN_TYPES
from cardlake.session import fresh_dir

LOAN_FEATURES = ["gender", "married", "dependents", "education", "self_employed", "credit_history",
                 "property_area", "income"]
MISSING = "(missing)"


# -- loan approval ----------------------------------------------------------------

def feature_columns() -> list[Column]:
    """An application's features as text, NULL being a value of its own."""
    return [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in LOAN_FEATURES]


def loan_training_frame(loans: DataFrame) -> DataFrame:
    """One row per application: features as text (NULL its own value), label and split.

    An application's last id digit 0 or 1 puts it in the test split.
    """
    apps = loans.dropDuplicates(["application_id"])
    return apps.select(
        "application_id", *feature_columns(),
        (F.col("application_status") == "Y").cast("double").alias("label"),
        F.when(F.substring("application_id", -1, 1).isin("0", "1"), F.lit("test")).otherwise(F.lit("train"))
        .alias("split"))


def loan_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=LOAN_FEATURES, outputCols=[c + "_i" for c in LOAN_FEATURES], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[c + "_i" for c in LOAN_FEATURES],
                        outputCols=[c + "_v" for c in LOAN_FEATURES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_v" for c in LOAN_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def fit_loan_model(loans: DataFrame) -> PipelineModel:
    """Fit on the train split only."""
    frame = loan_training_frame(loans)
    return loan_pipeline().fit(frame.where(F.col("split") == "train"))


def score_loans(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Every application with its split, approval probability and predicted status."""
    scored = model.transform(loan_training_frame(loans))
    prob = vector_to_array("probability")[1]
    return scored.select("application_id", "split", prob.alias("prob_approved"),
                         F.when(prob >= 0.5, F.lit("Y")).otherwise(F.lit("N")).alias("predicted_status"))


def loan_model_quality(model: PipelineModel, loans: DataFrame) -> dict:
    """Test-split area under the ROC curve, accuracy and majority-class share."""
    test = model.transform(loan_training_frame(loans).where(F.col("split") == "test"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(test)
    row = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                   F.avg("label").alias("pos")).first()
    return {"auc": auc, "accuracy": row.acc, "majority_share": max(row.pos, 1 - row.pos)}


def run_loan_approval_model(spark: SparkSession, feed_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save the model (and its test quality beside it), and score every application."""
    loans = Warehouse(spark, feed_dir).loans
    model = fit_loan_model(loans)
    target = model_dir or fresh_dir(spark, "loan-approval-model")
    model.write().overwrite().save(target + "/model")
    quality = loan_model_quality(model, loans)
    spark.createDataFrame([(json.dumps(quality),)], "metrics string").write.mode("overwrite").text(
        target + "/quality")
    return score_loans(model, loans)


# -- spending segments -------------------------------------------------------------

SPEND_COLUMNS = [t.lower() for t in KNOWN_TYPES] + ["other"]


def spend_segments(tx: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Customers clustered by their spend mix and level.

    Features: the share of each type in the customer's positive spend, and the
    log of total spend and of the transaction count, standardised. Output: the
    profile columns, ``segment`` and its distance-based rank is left to callers.

    Clustering reads the profiles many times, so they are first written to the work folder.
    """
    path = fresh_dir(tx.sparkSession, "spend-profiles")
    customer_spend_profile(tx).write.parquet(path)
    profile = tx.sparkSession.read.parquet(path)
    pos = [F.greatest(F.col(c), F.lit(0.0)) for c in SPEND_COLUMNS]
    total = sum(pos[1:], pos[0])
    shares = [F.when(total > 0, p / total).otherwise(F.lit(0.0)).alias("s_" + c) for p, c in zip(pos, SPEND_COLUMNS)]
    feats = profile.select("*", *shares, F.log1p(total).alias("log_spend"),
                           F.log1p("n_transactions").alias("log_count"))
    cols = ["s_" + c for c in SPEND_COLUMNS] + ["log_spend", "log_count"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")])
    model = pipe.fit(feats)
    out = model.transform(feats)
    return out.select("cust_ssn", "segment", *SPEND_COLUMNS, "n_transactions",
                      F.round(total, 2).alias("positive_spend"))


def run_spend_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spend_segments(Warehouse(spark, feed_dir).transactions)


# -- anomaly scores ------------------------------------------------------------------

def transaction_anomaly_scores(tx: DataFrame, customers: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Per transaction, how far its value lies from what is usual for the same
    customer and type, and for the same branch and type (z-scores), plus flags for
    an unknown customer. ``anomaly_score`` is the larger absolute z-score;
    ``is_flagged`` marks scores above ``threshold`` or an unknown customer.

    A row is compared with the other rows of its group, so an extreme value can't
    hide itself by widening the spread. Count, sum and sum of squares per key give
    these statistics without a second pass. The score is NULL with fewer than 5 other
    values, and for a row without a value. The spread counts as 5 % of the mean at
    least, so that small changes of a constant price aren't anomalies.
    The statistics are derived from the same rows, so their joins are left to
    adaptive execution (runtime broadcast or skew splitting) rather than sized
    up front, which would compute them twice.
    """
    rows = tx.withColumn("_type", F.coalesce(T.canonical_type("transaction_type"), F.lit("Other")))
    value = F.col("transaction_value")

    def stats(keys, prefix):
        return (rows.groupBy(*keys).agg(F.count("transaction_value").alias(prefix + "n"),
                                         F.sum("transaction_value").alias(prefix + "sum"),
                                         F.sum(value * value).alias(prefix + "squares")))

    cust_stats = stats(["cust_ssn", "_type"], "c_")
    branch_stats = stats(["branch_code", "_type"], "b_")
    known = customers.select(F.col("ssn").alias("cust_ssn"), F.lit(True).alias("_known"))
    joined = (rows.join(cust_stats, ["cust_ssn", "_type"], "left")
              .join(branch_stats, ["branch_code", "_type"], "left"))
    joined = lookup_join(joined, known, ["cust_ssn"], "left")

    def z(prefix):
        others = F.col(prefix + "n") - 1
        mean = (F.col(prefix + "sum") - value) / others
        variance = (F.col(prefix + "squares") - value * value - others * mean * mean) / (others - 1)
        spread = F.greatest(F.sqrt(F.greatest(variance, F.lit(0.0))), 0.05 * F.abs(mean) + 0.01)
        return F.when(others >= 5, (value - mean) / spread)

    scored = joined.select("transaction_id", "cust_ssn", "branch_code", "transaction_type",
                           "transaction_value", z("c_").alias("customer_z"), z("b_").alias("branch_z"),
                           F.coalesce("_known", F.lit(False)).alias("known_customer"))
    score = F.greatest(F.abs("customer_z"), F.abs("branch_z"))
    return scored.withColumn("anomaly_score", score).withColumn(
        "is_flagged", F.coalesce(F.col("anomaly_score") > threshold, F.lit(False)) | ~F.col("known_customer"))


def run_transaction_anomaly_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = Warehouse(spark, feed_dir)
    return transaction_anomaly_scores(w.transactions, w.customers)


# -- spend forecast ------------------------------------------------------------------

def monthly_spend_forecast(tx: DataFrame, horizon: int = 3) -> DataFrame:
    """Per known type, a linear-trend forecast of monthly spend for the ``horizon``
    months after the last observed month, with the fit's residual spread.

    The fit is closed-form least squares (``regr_slope``/``regr_intercept``)
    over the monthly totals, so it runs as ordinary aggregates.
    """
    monthly = (tx.where(F.col("timeid").isNotNull())
               .withColumn("transaction_type", T.canonical_type("transaction_type"))
               .where(F.col("transaction_type").isNotNull())
               .withColumn("_month", F.try_to_date(F.concat(T.month_key("timeid"), F.lit("01")), "yyyyMMdd"))
               .where(F.col("_month").isNotNull())
               .groupBy("transaction_type", "_month")
               .agg(F.coalesce(F.sum(cents("transaction_value")).cast("double"), F.lit(0.0)).alias("y")))
    indexed = monthly.withColumn("x", F.months_between("_month", F.lit("2000-01-01").cast("date")).cast("double"))
    fit = indexed.groupBy("transaction_type").agg(
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
        F.max("_month").alias("last_month"), F.count(F.lit(1)).alias("n_months"))
    resid = (indexed.join(fit, "transaction_type")
             .groupBy("transaction_type")
             .agg(F.sqrt(F.avg(F.pow(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x")), 2)))
                  .alias("rmse")))
    ahead = fit.join(resid, "transaction_type").select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    month = F.add_months("last_month", F.col("h"))
    x = F.months_between(month, F.lit("2000-01-01").cast("date"))
    pred = F.coalesce(F.col("intercept") + F.col("slope") * x, F.lit(None).cast("double"))
    return ahead.select("transaction_type", F.date_format(month, "yyyyMM").alias("month_key"),
                        F.col("h").alias("months_ahead"), F.round(pred, 2).alias("forecast_total"),
                        F.round(pred - 1.96 * F.col("rmse"), 2).alias("low_95"),
                        F.round(pred + 1.96 * F.col("rmse"), 2).alias("high_95"), "n_months")


def run_monthly_spend_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    return monthly_spend_forecast(Warehouse(spark, feed_dir).transactions)
