"""Which customers are about to stop using their cards."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import text as T
from cardlake.functions.money import money_sum_or_zero
from cardlake.plans.warehouse import Warehouse
from cardlake.session import fresh_dir

RECENT_DAYS = [30, 90, 180]
FEATURES = ["log_count", "log_spend", "log_idle", "log_gap", "idle_gaps", *[f"log_last_{d}" for d in RECENT_DAYS]]


def customer_activity(tx: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per customer active before ``cutoff``: features from before it, and whether
    none of their transactions falls on or after it."""
    days_left = F.datediff(F.lit(cutoff), T.timeid_to_date("timeid"))
    dated = tx.where(F.col("cust_ssn").isNotNull()).withColumn("_ago", days_left).where(F.col("_ago").isNotNull())
    past = F.col("_ago") > 0
    totals = dated.groupBy("cust_ssn").agg(
        F.count_if(past).alias("n"), F.count_if(~past).alias("n_after"),
        money_sum_or_zero(F.when(past, F.col("transaction_value"))).alias("spend"),
        F.min(F.when(past, F.col("_ago"))).alias("idle"), F.max(F.when(past, F.col("_ago"))).alias("age"),
        *[F.count_if(past & (F.col("_ago") <= d)).alias(f"last_{d}") for d in RECENT_DAYS]).where(F.col("n") > 0)
    gap = F.col("age") / F.col("n")
    return totals.select(
        "cust_ssn", F.when(F.col("cust_ssn") % 10 < 2, "test").otherwise("train").alias("split"),
        (F.col("n_after") == 0).alias("is_inactive"), F.log1p("n").alias("log_count"),
        F.log1p(F.greatest("spend", F.lit(0.0))).alias("log_spend"), F.log1p("idle").alias("log_idle"),
        F.log1p(gap).alias("log_gap"), F.log1p(F.col("idle") / gap).alias("idle_gaps"),
        *[F.log1p(f"last_{d}").alias(f"log_last_{d}") for d in RECENT_DAYS])


def fit_attrition_model(activity: DataFrame) -> PipelineModel:
    """Learn from the train customers only."""
    train = activity.where(F.col("split") == "train").withColumn("label", F.col("is_inactive").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                            LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)


def score_attrition(model: PipelineModel, activity: DataFrame) -> DataFrame:
    """Every customer's probability of having stopped."""
    return model.transform(activity).select(
        "cust_ssn", "split", "is_inactive", vector_to_array("probability")[1].alias("prob_inactive"))


def area_under_curve(scores: DataFrame) -> float:
    """Area under the ROC curve over the test customers."""
    test = scores.where(F.col("split") == "test").withColumn("label", F.col("is_inactive").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="prob_inactive").evaluate(test)


def run_customer_attrition_model(spark: SparkSession, feed_dir: str, model_dir: str | None = None,
                                 cutoff: dt.date = dt.date(2019, 10, 1)) -> DataFrame:
    """Fit, save the model with its quality beside it, and score every customer."""
    target = model_dir or fresh_dir(spark, "attrition-model")
    customer_activity(Warehouse(spark, feed_dir).transactions, cutoff).write.mode("overwrite").parquet(
        f"{target}/activity")
    activity = spark.read.parquet(f"{target}/activity")
    model = fit_attrition_model(activity)
    model.write().overwrite().save(f"{target}/model")
    scores = score_attrition(model, activity)
    quality = json.dumps({"auc": area_under_curve(scores)})
    spark.createDataFrame([(quality,)], "metrics string").write.mode("overwrite").text(f"{target}/quality")
    return scores
