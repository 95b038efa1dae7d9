"""Loan-application aggregates behind the approval dashboard.

The loan table keeps every application row as delivered (repeats included), so
these are plain counts over it. Values are compared exactly as stored and rows
with a NULL grouping value are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.text import demographic_label
from cardlake.plans.warehouse import Warehouse, with_clean_tables

DEMOGRAPHICS = ["dependents", "education", "gender", "income", "property_area"]
CUBE_DIMENSIONS = ["gender", "married", "education", "property_area"]


def _non_null(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def married_approvals(loans: DataFrame) -> DataFrame:
    """Page 5.1: approved applications of married applicants per income and gender."""
    return (loans.where((F.col("application_status") == "Y") & (F.col("married") == "Yes")
                        & _non_null("income", "gender"))
            .groupBy("income", "gender").agg(F.count(F.lit(1)).alias("approved")))


def applications_by_area_status(loans: DataFrame) -> DataFrame:
    """Page 5.2: applications (non-NULL ids) per property area and status."""
    return (loans.where(_non_null("property_area", "application_status"))
            .groupBy("property_area", "application_status")
            .agg(F.count("application_id").alias("n")))


def area_status_crosstab(loans: DataFrame, statuses=("Y", "N")) -> DataFrame:
    """Page 5.2 grouped bars: per area, one count column per status (n_y, n_n)."""
    rows = loans.where(F.col("property_area").isNotNull() & F.col("application_status").isin(*statuses))
    return rows.groupBy("property_area").agg(
        *[F.count_if(F.col("application_status") == s).alias(f"n_{s.lower()}") for s in statuses])


def area_share(loans: DataFrame, approved_only: bool = True) -> DataFrame:
    """Page 5.2 pie: per area, its applications and their percentage of all shown.

    The percentage window runs over the per-area counts only (a handful of rows).
    """
    rows = loans.where(F.col("property_area").isNotNull())
    if approved_only:
        rows = rows.where(F.col("application_status") == "Y")
    counts = rows.groupBy("property_area").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy()))


def approvals_by_area(loans: DataFrame) -> DataFrame:
    """Approved applications per property area."""
    return (loans.where((F.col("application_status") == "Y") & F.col("property_area").isNotNull())
            .groupBy("property_area").agg(F.count(F.lit(1)).alias("approved")))


def approvals_by_demographic(loans: DataFrame, dimensions=tuple(DEMOGRAPHICS)) -> DataFrame:
    """Page 5.3: approved applications per observed combination of ``dimensions``,
    with the combination as one '_'-joined label."""
    dims = list(dimensions)
    return (loans.where((F.col("application_status") == "Y") & _non_null(*dims))
            .groupBy(*dims).agg(F.count("application_id").alias("approved"))
            .withColumn("demographics", demographic_label(*dims)))


def loan_approval_cube(loans: DataFrame, dimensions=tuple(CUBE_DIMENSIONS)) -> DataFrame:
    """Counts and approval rates for every subset of ``dimensions`` (a cube);
    NULL in a dimension column means 'all'."""
    dims = list(dimensions)
    return (loans.where(_non_null(*dims)).cube(*dims)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("application_status") == "Y").alias("approved"))
            .withColumn("approval_rate", F.col("approved") / F.col("n")))


# -- jobs over a folder of feeds -----------------------------------------------

def _loans(spark, feed_dir):
    return Warehouse(spark, feed_dir).loans


def run_married_approvals(spark: SparkSession, feed_dir: str) -> DataFrame:
    return married_approvals(_loans(spark, feed_dir))


def run_applications_by_area_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    return applications_by_area_status(_loans(spark, feed_dir))


def run_area_status_crosstab(spark: SparkSession, feed_dir: str) -> DataFrame:
    return area_status_crosstab(_loans(spark, feed_dir))


def run_approved_area_share(spark: SparkSession, feed_dir: str, approved_only: bool = True) -> DataFrame:
    return area_share(_loans(spark, feed_dir), approved_only)


def run_approvals_by_area(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approvals_by_area(_loans(spark, feed_dir))


def run_approvals_by_demographic(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approvals_by_demographic(_loans(spark, feed_dir))


def run_loan_approval_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    return loan_approval_cube(_loans(spark, feed_dir))


# -- reference SQL (DuckDB) -----------------------------------------------------

MARRIED_APPROVALS_SQL = with_clean_tables("""
SELECT income, gender, count(*)::BIGINT AS approved FROM loans
WHERE application_status = 'Y' AND married = 'Yes' AND income IS NOT NULL AND gender IS NOT NULL
GROUP BY 1, 2
""")

APPLICATIONS_BY_AREA_STATUS_SQL = with_clean_tables("""
SELECT property_area, application_status, count(application_id)::BIGINT AS n FROM loans
WHERE property_area IS NOT NULL AND application_status IS NOT NULL GROUP BY 1, 2
""")

AREA_STATUS_CROSSTAB_SQL = with_clean_tables("""
SELECT property_area, count_if(application_status = 'Y')::BIGINT AS n_y,
       count_if(application_status = 'N')::BIGINT AS n_n
FROM loans WHERE property_area IS NOT NULL AND application_status IN ('Y', 'N') GROUP BY 1
""")

APPROVED_AREA_SHARE_SQL = with_clean_tables("""
, counts AS (
  SELECT property_area, count(*)::BIGINT AS n FROM loans
  WHERE application_status = 'Y' AND property_area IS NOT NULL GROUP BY 1
)
SELECT property_area, n, 100.0 * n / sum(n) OVER () AS pct FROM counts
""")

APPROVALS_BY_AREA_SQL = with_clean_tables("""
SELECT property_area, count(*)::BIGINT AS approved FROM loans
WHERE application_status = 'Y' AND property_area IS NOT NULL GROUP BY 1
""")

APPROVALS_BY_DEMOGRAPHIC_SQL = with_clean_tables("""
SELECT dependents, education, gender, income, property_area,
       count(application_id)::BIGINT AS approved,
       concat_ws('_', dependents, education, gender, income, property_area) AS demographics
FROM loans
WHERE application_status = 'Y' AND dependents IS NOT NULL AND education IS NOT NULL
  AND gender IS NOT NULL AND income IS NOT NULL AND property_area IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
""")

LOAN_APPROVAL_CUBE_SQL = with_clean_tables("""
SELECT gender, married, education, property_area, count(*)::BIGINT AS n,
       count_if(application_status = 'Y')::BIGINT AS approved,
       count_if(application_status = 'Y') / count(*) AS approval_rate
FROM loans
WHERE gender IS NOT NULL AND married IS NOT NULL AND education IS NOT NULL AND property_area IS NOT NULL
GROUP BY CUBE (gender, married, education, property_area)
""")
