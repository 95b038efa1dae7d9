"""Judging loan decisions: lenders against what their applicants lead one to expect, and groups of
applicants against others who are otherwise alike."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardlake.plans.models import LOAN_FEATURES, feature_columns, loan_pipeline, loan_training_frame
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import LENDER_LOAN
from cardlake.session import fresh_dir

AUDITED = ["gender", "married"]


# -- lenders ----------------------------------------------------------------------------------

def lender_applications(documents: DataFrame) -> DataFrame:
    """The decided applications in the lenders' documents, with the ``lender``: the URL's host.

    An application that a lender sends again counts once, whatever the amount says.
    """
    records = F.explode(F.from_json("body", ArrayType(LENDER_LOAN)))
    rows = documents.select(F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("lender"), records.alias("_r"))
    columns = [F.col(f"_r.{name}").alias(name.lower()) for name in LENDER_LOAN.names if name.lower() != "loan_amount"]
    return rows.select("lender", *columns).where(F.col("application_status").isNotNull()).distinct()


def with_expectation(model: PipelineModel, applications: DataFrame) -> DataFrame:
    """(lender, label, expected, rawPrediction) of each application; ``label`` is 1 where it was approved."""
    frame = applications.select("lender", (F.col("application_status") == "Y").cast("double").alias("label"),
                                *feature_columns())
    return model.transform(frame).select("lender", "label", vector_to_array("probability")[1].alias("expected"),
                                         "rawPrediction")


def lender_scorecard(scored: DataFrame) -> DataFrame:
    """Per lender: applications, approvals, those to be expected from its applicants, and their ratio."""
    return (scored.groupBy("lender")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("approved"), F.sum("expected").alias("expected"))
            .withColumn("ratio", F.col("approved") / F.col("expected")))


def run_lender_scorecard(spark: SparkSession, feed_dir: str, report_dir: str | None = None) -> DataFrame:
    """Learn approval from the warehouse's own loans alone, then compare the lenders.

    How well the expectation tells the lenders' approvals from their refusals (the area under
    the ROC curve) is written to ``report_dir``, or to the work folder.
    """
    warehouse = Warehouse(spark, feed_dir)
    model = loan_pipeline().fit(loan_training_frame(warehouse.loans))
    scored = with_expectation(model, lender_applications(warehouse.feed("lender_documents")))
    area = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    report = spark.createDataFrame([(area,)], "area_under_roc double")
    report.write.mode("overwrite").json(report_dir or fresh_dir(spark, "lender-scorecard-report"))
    return lender_scorecard(scored)


# -- groups of applicants ---------------------------------------------------------------------

def loan_fairness_audit(loans: DataFrame, attributes: list[str] = AUDITED) -> DataFrame:
    """Approval per group of each attribute, and its odds against all others who are otherwise alike.

    ``impact_ratio`` compares the approval rate with the best-off group's. ``adjusted_odds``
    pools the odds ratio over sets of applicants that agree in every other attribute (the
    Mantel-Haenszel estimate); 1 means equal treatment. NULL is a value like any other
    there, but no group of its own.
    """
    # One row per combination of attributes: few, however many loans there are.
    cells = (loans.dropDuplicates(["application_id"]).groupBy(*LOAN_FEATURES)
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("application_status") == "Y").alias("yes")))
    audits = None
    for attribute in attributes:
        alike = Window.partitionBy(*[c for c in LOAN_FEATURES if c != attribute])
        no, all_n, all_yes = F.col("n") - F.col("yes"), F.sum("n").over(alike), F.sum("yes").over(alike)
        sets = cells.where(F.col(attribute).isNotNull()).select(
            F.lit(attribute).alias("attribute"), F.col(attribute).alias("group_value"), "n", "yes",
            (F.col("yes") * (all_n - all_yes - no) / all_n).alias("_for"),
            (no * (all_yes - F.col("yes")) / all_n).alias("_against"))
        groups = sets.groupBy("attribute", "group_value").agg(
            F.sum("n").alias("n"), (F.sum("yes") / F.sum("n")).alias("approval_rate"),
            F.sum("_for").alias("_for"), F.sum("_against").alias("_against"))
        audits = groups if audits is None else audits.unionByName(groups)
    best = F.max("approval_rate").over(Window.partitionBy("attribute"))
    return audits.select("attribute", "group_value", "n", "approval_rate",
                         F.try_divide("approval_rate", best).alias("impact_ratio"),
                         F.try_divide("_for", "_against").alias("adjusted_odds"))


def run_loan_fairness_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return loan_fairness_audit(Warehouse(spark, feed_dir).loans)


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

_ALIKE_SQL = " AND ".join(f"o.{c} IS NOT DISTINCT FROM g.{c}" for c in LOAN_FEATURES[2:])


def _audit_sql(attribute: str, other: str) -> str:
    return f"""
SELECT '{attribute}' AS attribute, g.{attribute} AS group_value,
       (SELECT count(*) FROM once x WHERE x.{attribute} = g.{attribute}) AS n,
       (SELECT avg(yes) FROM once x WHERE x.{attribute} = g.{attribute}) AS approval_rate,
       sum(g.yes * (1 - o.yes) / s.n) AS favour, sum((1 - g.yes) * o.yes / s.n) AS disfavour
FROM once g
LEFT JOIN once o ON o.{attribute} <> g.{attribute} AND o.{other} IS NOT DISTINCT FROM g.{other} AND {_ALIKE_SQL}
LEFT JOIN (SELECT {other}, {', '.join(LOAN_FEATURES[2:])}, count(*) AS n FROM once WHERE {attribute} IS NOT NULL GROUP BY ALL) s
  ON s.{other} IS NOT DISTINCT FROM g.{other} AND {_ALIKE_SQL.replace('o.', 's.')}
WHERE g.{attribute} IS NOT NULL GROUP BY ALL"""


LOAN_FAIRNESS_AUDIT_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (Application_ID) lower(Application_ID) AS id, (Application_Status = 'Y')::INT AS yes,
         {', '.join(f'{c.title()} AS {c}' for c in LOAN_FEATURES)}
  FROM loan_feed
), audits AS ({_audit_sql('gender', 'married')} UNION ALL {_audit_sql('married', 'gender')})
SELECT attribute, group_value, n, approval_rate,
       approval_rate / nullif(max(approval_rate) OVER (PARTITION BY attribute), 0) AS impact_ratio,
       favour / nullif(disfavour, 0) AS adjusted_odds
FROM audits
"""
