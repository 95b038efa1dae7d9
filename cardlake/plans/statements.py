"""Reports that follow an account through time: monthly card statements, and the
contact details that applied on the day of each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import text as T
from cardlake.functions.money import cents
from cardlake.plans.loading import customer_history
from cardlake.plans.warehouse import Warehouse, with_clean_tables

CONTACT_COLUMNS = ["full_street_address", "cust_zip", "cust_phone", "cust_email"]


def card_statements(tx: DataFrame) -> DataFrame:
    """Every card's monthly statement: its lines numbered by day and id, with the running total.

    Lines are numbered and summed within a card's day, then moved on by what the card's
    earlier days of the month hold. A busy card's month is thus never sorted in one task.
    """
    rows = (tx.where(F.col("cust_cc_no").isNotNull() & F.col("timeid").isNotNull())
            .withColumn("_value", F.coalesce(cents("transaction_value").cast("decimal(28,2)"), F.lit(0))))
    day = Window.partitionBy("cust_cc_no", "timeid").orderBy("transaction_id")
    lines = rows.withColumn("_line", F.row_number().over(day)).withColumn("_sum", F.sum("_value").over(
        day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = (Window.partitionBy("cust_cc_no", "month_key").orderBy("timeid")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = (rows.groupBy("cust_cc_no", "timeid").agg(F.count(F.lit(1)).alias("_n"), F.sum("_value").alias("_total"))
            .withColumn("month_key", T.month_key("timeid"))
            .select("cust_cc_no", "timeid", "month_key",
                    F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_lines_before"),
                    F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_total_before")))
    return lines.join(days, ["cust_cc_no", "timeid"]).select(
        "transaction_id", "cust_cc_no", "month_key", (F.col("_lines_before") + F.col("_line")).alias("line_no"),
        "timeid", "branch_code", "transaction_type", "transaction_value",
        (F.col("_total_before") + F.col("_sum")).cast("double").alias("running_total"))


def contact_periods(history: DataFrame) -> DataFrame:
    """Per SSN and valid_from: the contact details (NULL when differing versions share the
    time) and, as microseconds since 1970, when the next version replaces them."""
    starts = history.groupBy("ssn", "valid_from").agg(
        F.count(F.lit(1)).alias("_versions"), *[F.min(c).alias(c) for c in CONTACT_COLUMNS])
    following = Window.partitionBy("ssn").orderBy("valid_from")
    return starts.select(
        "ssn", "valid_from", *[F.when(F.col("_versions") == 1, F.col(c)).alias(c) for c in CONTACT_COLUMNS],
        F.unix_micros("valid_from").alias("_from"),
        F.lead(F.unix_micros("valid_from")).over(following).alias("_until"))


def contact_details_at_posting(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Each transaction with its customer's contact details as they stood at the end of
    the posting date in UTC; NULL where no version is that old.

    The periods of one customer don't overlap, so a transaction meets at most one.
    Instants are compared as numbers: the session's time zone plays no part.
    """
    day_end = (F.unix_date("transaction_date") + 1).cast("long") * 86_400_000_000
    dated = (tx.select("transaction_id", T.timeid_to_date("timeid").alias("transaction_date"), "cust_ssn")
             .withColumn("_day_end", day_end))
    periods = contact_periods(history)
    applies = ((F.col("cust_ssn") == F.col("ssn")) & (F.col("_from") < F.col("_day_end"))
               & (F.col("_until").isNull() | (F.col("_until") >= F.col("_day_end"))))
    return dated.join(periods, applies, "left").select(
        "transaction_id", "transaction_date", "cust_ssn", "valid_from", *CONTACT_COLUMNS)


# -- jobs over a folder of feeds ----------------------------------------------------

def run_card_statements(spark: SparkSession, feed_dir: str) -> DataFrame:
    return card_statements(Warehouse(spark, feed_dir).transactions)


def run_contact_details_at_posting(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = Warehouse(spark, feed_dir)
    return contact_details_at_posting(w.transactions, customer_history(w.feed("cardholder_feed")))


# -- reference SQL (DuckDB) -----------------------------------------------------------

CARD_STATEMENTS_SQL = with_clean_tables("""
SELECT transaction_id, cust_cc_no, substr(timeid, 1, 6) AS month_key,
       row_number() OVER statement AS line_no, timeid, branch_code, transaction_type, transaction_value,
       CAST(coalesce(sum(TRY_CAST(transaction_value AS DECIMAL(18,2))) OVER statement, 0) AS DOUBLE) AS running_total
FROM transactions WHERE cust_cc_no IS NOT NULL AND timeid IS NOT NULL
WINDOW statement AS (PARTITION BY cust_cc_no, substr(timeid, 1, 6) ORDER BY timeid, transaction_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

CONTACT_DETAILS_AT_POSTING_SQL = with_clean_tables("""
, versions AS (
  SELECT DISTINCT SSN AS ssn, upper(substr(FIRST_NAME, 1, 1)) || lower(substr(FIRST_NAME, 2)) AS first_name,
         lower(MIDDLE_NAME) AS middle_name, upper(substr(LAST_NAME, 1, 1)) || lower(substr(LAST_NAME, 2)) AS last_name,
         CREDIT_CARD_NO, CUST_CITY, CUST_STATE, CUST_COUNTRY, APT_NO || ' ,' || STREET_NAME AS full_street_address,
         CASE WHEN regexp_full_match(CUST_ZIP, '[0-9]+') THEN TRY_CAST(CUST_ZIP AS INTEGER) END AS cust_zip,
         substr(CAST(CUST_PHONE AS VARCHAR), 1, 3) || '-' || substr(CAST(CUST_PHONE AS VARCHAR), 4) AS cust_phone,
         CUST_EMAIL AS cust_email, _ts AS valid_from
  FROM cust_versions WHERE _ts IS NOT NULL
),
dated AS (
  SELECT transaction_id, cust_ssn, CASE WHEN regexp_full_match(timeid, '[0-9]{8}')
         THEN CAST(TRY_STRPTIME(timeid, '%Y%m%d') AS DATE) END AS transaction_date
  FROM transactions
),
latest AS (
  SELECT d.transaction_id, max(v.valid_from) AS valid_from
  FROM dated d JOIN versions v ON v.ssn = d.cust_ssn AND v.valid_from < d.transaction_date + INTERVAL 1 DAY
  GROUP BY 1
)
SELECT d.transaction_id, any_value(d.transaction_date), any_value(d.cust_ssn), any_value(l.valid_from),
       CASE WHEN count(*) = 1 THEN min(v.full_street_address) END, CASE WHEN count(*) = 1 THEN min(v.cust_zip) END,
       CASE WHEN count(*) = 1 THEN min(v.cust_phone) END, CASE WHEN count(*) = 1 THEN min(v.cust_email) END
FROM dated d LEFT JOIN latest l ON l.transaction_id = d.transaction_id
LEFT JOIN versions v ON v.ssn = d.cust_ssn AND v.valid_from = l.valid_from
GROUP BY d.transaction_id
""")
