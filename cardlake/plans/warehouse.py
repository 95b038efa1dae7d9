"""Cleaning the raw feeds into the warehouse tables.

The four cleaned tables are:

- ``branch``: one row per branch code (latest record wins, conflicting ties set aside);
- ``customer``: one row per SSN, by the same rule;
- ``transaction``: one row per transaction id delivered with identical contents;
- ``loan``: every loan application row unchanged, column names lower-cased.

Every function here is lazy. Production jobs write these tables once (see
``plans.loading``) and point the queries at the written tables; the
:class:`Warehouse` below derives them straight from the feeds, which is what the
queries do when given only a folder of feeds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import text as T
from cardlake.operators.keys import CONFLICT, resolve_identical, resolve_latest, trusted
from cardlake.sources.feeds import read_feed


# -- branches -----------------------------------------------------------------

def resolve_branches(raw: DataFrame) -> DataFrame:
    """Branch feed rows resolved per BRANCH_CODE (latest LAST_UPDATED), with ``_conflict``."""
    return resolve_latest(raw, "BRANCH_CODE", T.parse_timestamp(F.col("LAST_UPDATED")))


def branch_columns(raw: DataFrame) -> list:
    """The cleaned branch columns computed from one feed row."""
    return [
        F.col("BRANCH_CODE").alias("branch_code"),
        F.col("BRANCH_NAME").alias("branch_name"),
        F.col("BRANCH_STREET").alias("branch_street"),
        F.col("BRANCH_CITY").alias("branch_city"),
        F.col("BRANCH_STATE").alias("branch_state"),
        T.default_zip("BRANCH_ZIP").alias("branch_zip"),
        T.format_phone10("BRANCH_PHONE").alias("branch_phone"),
        T.parse_timestamp("LAST_UPDATED").alias("last_updated"),
    ]


def clean_branches(raw: DataFrame) -> DataFrame:
    """The branch table: one cleaned row per branch code without a conflict."""
    return trusted(resolve_branches(raw)).select(*branch_columns(raw))


# -- customers ----------------------------------------------------------------

def resolve_customers(raw: DataFrame) -> DataFrame:
    """Card-holder feed rows resolved per SSN (latest LAST_UPDATED), with ``_conflict``."""
    return resolve_latest(raw, "SSN", T.parse_timestamp(F.col("LAST_UPDATED")))


def customer_columns() -> list:
    """The cleaned customer columns computed from one feed row."""
    return [
        F.col("SSN").alias("ssn"),
        T.capitalize_first("FIRST_NAME").alias("first_name"),
        F.lower("MIDDLE_NAME").alias("middle_name"),
        T.capitalize_first("LAST_NAME").alias("last_name"),
        F.col("CREDIT_CARD_NO").alias("credit_card_no"),
        T.street_address("APT_NO", "STREET_NAME").alias("full_street_address"),
        F.col("CUST_CITY").alias("cust_city"),
        F.col("CUST_STATE").alias("cust_state"),
        F.col("CUST_COUNTRY").alias("cust_country"),
        T.digits_to_int("CUST_ZIP").alias("cust_zip"),
        T.format_phone7("CUST_PHONE").alias("cust_phone"),
        F.col("CUST_EMAIL").alias("cust_email"),
        T.parse_timestamp("LAST_UPDATED").alias("last_updated"),
    ]


def clean_customer_rows(raw: DataFrame) -> DataFrame:
    """Every feed row cleaned, without resolving SSNs (for merges and history)."""
    return raw.select(*customer_columns())


def clean_customers(raw: DataFrame) -> DataFrame:
    """The customer table: one cleaned row per SSN without a conflict."""
    return trusted(resolve_customers(raw)).select(*customer_columns())


# -- transactions -------------------------------------------------------------

def resolve_transactions(raw: DataFrame) -> DataFrame:
    """Transaction feed rows resolved per TRANSACTION_ID, with ``_conflict``."""
    return resolve_identical(raw, "TRANSACTION_ID")


def transaction_columns() -> list:
    """The cleaned transaction columns computed from one feed row."""
    return [
        F.col("TRANSACTION_ID").alias("transaction_id"),
        F.col("CREDIT_CARD_NO").alias("cust_cc_no"),
        T.make_timeid("YEAR", "MONTH", "DAY").alias("timeid"),
        F.col("CUST_SSN").alias("cust_ssn"),
        F.col("BRANCH_CODE").alias("branch_code"),
        F.col("TRANSACTION_TYPE").alias("transaction_type"),
        F.col("TRANSACTION_VALUE").alias("transaction_value"),
    ]


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The transaction table: one cleaned row per id whose deliveries all agree."""
    return trusted(resolve_transactions(raw)).select(*transaction_columns())


def quarantined_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids delivered with differing contents."""
    return resolve_transactions(raw).where(F.col(CONFLICT)).select(
        F.col("TRANSACTION_ID").alias("transaction_id"))


# -- loans --------------------------------------------------------------------

def clean_loans(raw: DataFrame) -> DataFrame:
    """Every loan row and value unchanged; column names lower-cased."""
    return raw.toDF(*[c.lower() for c in raw.columns])


# -- the table set -------------------------------------------------------------

class Warehouse:
    """The raw feeds of one folder and the cleaned tables derived from them.

    Attributes are lazy DataFrames; nothing runs until a query is executed.
    """

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, name)

    @cached_property
    def branches(self) -> DataFrame:
        return clean_branches(self.feed("branch_feed"))

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.feed("cardholder_feed"))

    @cached_property
    def transactions(self) -> DataFrame:
        return clean_transactions(self.feed("card_txn_feed"))

    @cached_property
    def loans(self) -> DataFrame:
        return clean_loans(self.feed("loan_feed"))

    @cached_property
    def edits(self) -> DataFrame:
        return self.feed("cardholder_edits")

    @cached_property
    def requests(self) -> DataFrame:
        return self.feed("lookup_requests")


class LoadedWarehouse(Warehouse):
    """The tables as written by ``plans.loading.load_warehouse`` under ``warehouse_dir``.

    Operators given these tables read pruned Parquet: the transaction table keeps
    its ``month_key`` folders, so month filters read one folder, and scans read
    only the columns a query uses. The raw feeds stay reachable through
    ``feed_dir`` for jobs that need them (edits, requests).
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str, feed_dir: str):
        super().__init__(spark, feed_dir)
        self.warehouse_dir = warehouse_dir.rstrip("/")

    @cached_property
    def branches(self) -> DataFrame:
        from cardlake.schemas import BRANCH
        return self.spark.read.schema(BRANCH).parquet(f"{self.warehouse_dir}/branch")

    @cached_property
    def customers(self) -> DataFrame:
        from cardlake.schemas import CUSTOMER
        return self.spark.read.schema(CUSTOMER).parquet(f"{self.warehouse_dir}/customer")

    @cached_property
    def transactions(self) -> DataFrame:
        from cardlake.sources.sinks import read_transaction_table
        return read_transaction_table(self.spark, f"{self.warehouse_dir}/transaction")

    @cached_property
    def loans(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.warehouse_dir}/loan")


# -- the same tables in DuckDB SQL, for the reference queries in tests ---------

# Common table expressions that rebuild the cleaned tables from the feeds; each
# query's reference SQL starts with ``WITH`` + these.
CLEAN_TABLES_SQL = r"""
tx_versions AS (
  SELECT DISTINCT * FROM card_txn_feed
),
transactions AS (
  SELECT TRANSACTION_ID AS transaction_id, CREDIT_CARD_NO AS cust_cc_no,
         CASE WHEN YEAR IS NULL OR MONTH IS NULL OR DAY IS NULL THEN NULL
              ELSE printf('%d%02d%02d', YEAR, MONTH, DAY) END AS timeid,
         CUST_SSN AS cust_ssn, BRANCH_CODE AS branch_code,
         TRANSACTION_TYPE AS transaction_type, TRANSACTION_VALUE AS transaction_value
  FROM tx_versions
  WHERE TRANSACTION_ID IN (SELECT TRANSACTION_ID FROM tx_versions GROUP BY 1 HAVING count(*) = 1)
),
cust_versions AS (
  SELECT DISTINCT *, make_timestamp(epoch_us(TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ))) AS _ts
  FROM cardholder_feed
),
cust_ranked AS (
  SELECT *, rank() OVER (PARTITION BY SSN ORDER BY (_ts IS NOT NULL) DESC, _ts DESC) AS _rk
  FROM cust_versions
),
customers AS (
  SELECT SSN AS ssn,
         upper(substr(FIRST_NAME, 1, 1)) || lower(substr(FIRST_NAME, 2)) AS first_name,
         lower(MIDDLE_NAME) AS middle_name,
         upper(substr(LAST_NAME, 1, 1)) || lower(substr(LAST_NAME, 2)) AS last_name,
         CREDIT_CARD_NO AS credit_card_no,
         APT_NO || ' ,' || STREET_NAME AS full_street_address,
         CUST_CITY AS cust_city, CUST_STATE AS cust_state, CUST_COUNTRY AS cust_country,
         CASE WHEN regexp_full_match(CUST_ZIP, '[0-9]+') THEN TRY_CAST(CUST_ZIP AS INTEGER) END AS cust_zip,
         substr(CAST(CUST_PHONE AS VARCHAR), 1, 3) || '-' || substr(CAST(CUST_PHONE AS VARCHAR), 4) AS cust_phone,
         CUST_EMAIL AS cust_email, _ts AS last_updated
  FROM cust_ranked
  WHERE _rk = 1 AND SSN IN (SELECT SSN FROM cust_ranked WHERE _rk = 1 GROUP BY 1 HAVING count(*) = 1)
),
branch_versions AS (
  SELECT DISTINCT *, make_timestamp(epoch_us(TRY_CAST(LAST_UPDATED AS TIMESTAMPTZ))) AS _ts
  FROM branch_feed
),
branch_ranked AS (
  SELECT *, rank() OVER (PARTITION BY BRANCH_CODE ORDER BY (_ts IS NOT NULL) DESC, _ts DESC) AS _rk
  FROM branch_versions
),
branches AS (
  SELECT BRANCH_CODE AS branch_code, BRANCH_NAME AS branch_name, BRANCH_STREET AS branch_street,
         BRANCH_CITY AS branch_city, BRANCH_STATE AS branch_state,
         CAST(coalesce(BRANCH_ZIP, 0) AS INTEGER) AS branch_zip,
         '(' || substr(BRANCH_PHONE, 1, 3) || ')' || substr(BRANCH_PHONE, 4, 3) || '-' || substr(BRANCH_PHONE, 7) AS branch_phone,
         _ts AS last_updated
  FROM branch_ranked
  WHERE _rk = 1 AND BRANCH_CODE IN (SELECT BRANCH_CODE FROM branch_ranked WHERE _rk = 1 GROUP BY 1 HAVING count(*) = 1)
),
loans AS (
  SELECT Application_ID AS application_id, Gender AS gender, Married AS married,
         Dependents AS dependents, Education AS education, Self_Employed AS self_employed,
         Credit_History AS credit_history, Property_Area AS property_area, Income AS income,
         Application_Status AS application_status
  FROM loan_feed
)
"""


def with_clean_tables(select_sql: str, recursive: bool = False) -> str:
    """A full reference query: the cleaning CTEs followed by ``select_sql``.

    ``select_sql`` may start with further CTEs (``name AS (...), ...``) before its
    final SELECT, written after a leading comma.
    """
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + CLEAN_TABLES_SQL.strip() + "\n" + select_sql.strip()


def sql_title(expr: str) -> str:
    """DuckDB expression title-casing each run of letters of ``expr``."""
    return ("array_to_string(list_transform(regexp_extract_all(" + expr +
            ", '(\\p{L}+|\\P{L}+)'), lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '')")


def sql_norm(expr: str) -> str:
    """DuckDB expression: trimmed of white space and lower-cased."""
    return "lower(regexp_replace(" + expr + ", '^\\s+|\\s+$', '', 'g'))"


def sql_money(expr: str) -> str:
    """DuckDB exact money sum returned as a double."""
    return f"CAST(sum(TRY_CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"
