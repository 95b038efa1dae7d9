"""Everything known about customers: shown to them, or erased for good, on their request.

A :class:`RecordStore` keeps their records (older versions included), edits, transactions,
and the transactions in quarantine. One customer's transactions lie together within each
month, so showing them reads a small part of the table. Erasing deletes all of it except the transactions, which stay without the SSN and card number, so
that totals by branch, type and day don't change.

Those erased are remembered by keyed tokens only. Every later load applies them, so the same
feeds can be loaded again without anything coming back. The key must stay the same as long
as the store exists, and must be kept apart from it: with the key, tokens can be traced back.

Each load and each erasure writes the tables anew and then leaves a marker; a run that stops
midway changes nothing. Gather requests and erase many customers at once.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.joins import checked_broadcast
from cardlake.operators.keys import conflicts, distinct_versions, trusted
from cardlake.plans.privacy import keyed_token
from cardlake.plans.quality import union_all
from cardlake.plans.warehouse import Warehouse, transaction_columns, with_clean_tables
from cardlake.session import fresh_dir
from cardlake.sources import storage
from cardlake.sources.sinks import read_transaction_table, write_clustered

# How records of each table of the store are numbered.
RECORD_IDS = {"customer": "SSN", "transaction": "transaction_id", "quarantine": "TRANSACTION_ID", "edit": "change_id"}

# The columns that hold the SSN and the card number in each table.
IDENTITIES = {
    "customer": ("SSN", "CREDIT_CARD_NO"),
    "transaction": ("cust_ssn", "cust_cc_no"),
    "quarantine": ("CUST_SSN", "CREDIT_CARD_NO"),
    "edit": ("ssn", None),
}


def records_of_feeds(cardholder_feed: DataFrame, transactions: DataFrame, edits: DataFrame) -> dict[str, DataFrame]:
    """The tables of the store, from the feeds: repeated rows count once. ``transactions`` are the
    ``distinct_versions`` of the transaction feed."""
    return {
        "customer": cardholder_feed.distinct(),
        "transaction": trusted(transactions).select(*transaction_columns()),
        "quarantine": conflicts(transactions),
        "edit": edits.distinct(),
    }


def person_token(ssn: Column, secret: str) -> Column:
    return keyed_token(ssn, secret, "erased customer")


def card_token(card: Column, secret: str) -> Column:
    return keyed_token(card, secret, "erased card")


def cards_of(tables: dict[str, DataFrame], people: DataFrame, secret: str) -> DataFrame:
    """Tokens of every card that any record gives to one of ``people`` (tokens of SSNs)."""
    held = union_all([tables[name].where(F.col(ssn).isNotNull() & F.col(card).isNotNull())
                      .select(F.col(ssn).alias("ssn"), F.col(card).alias("card")).distinct()
                      for name, (ssn, card) in IDENTITIES.items() if card])
    theirs = held.distinct().withColumn("token", person_token(F.col("ssn"), secret)).join(
        checked_broadcast(people), "token", "left_semi")
    return theirs.select(card_token(F.col("card"), secret).alias("token")).distinct()


def without_identities(rows: DataFrame, name: str, erased: DataFrame, secret: str) -> DataFrame:
    """``rows`` of the table ``name`` after erasing the people and cards whose tokens ``erased`` lists.

    A row belongs to the customer whose SSN it names. Only a row without an SSN is theirs by
    its card, and then it loses the card. Of the rows with their SSN, transactions lose
    both numbers and all others are deleted.
    """
    ssn, card = IDENTITIES[name]
    by_card = card_token(F.col(card), secret) if card else F.lit(None).cast("string")
    marked = rows.withColumn("_token", F.when(F.col(ssn).isNotNull(), person_token(F.col(ssn), secret)).otherwise(by_card))
    listed = erased.select(F.col("token").alias("_token"), F.lit(True).alias("_erased"))
    found = marked.join(checked_broadcast(listed), "_token", "left").withColumn("_erased", F.col("_erased").isNotNull())
    if name != "transaction":
        found = found.where(~F.col("_erased") | F.col(ssn).isNull())
    return found.select(*[F.when(~F.col("_erased"), F.col(c)).alias(c) if c in (ssn, card) else F.col(c)
                          for c in rows.columns])


class RecordStore:
    """Everything known about customers, kept under ``root``; one load or erasure at a time."""

    def __init__(self, spark: SparkSession, root: str, secret: str):
        if not secret:
            raise ValueError("the secret must not be empty: tokens could be traced back by trying all numbers")
        self.spark, self.root, self.secret = spark, root.rstrip("/"), secret
        self._made: set[str] = set()

    def _versions(self) -> list[str]:
        return sorted(storage.list_names(self.spark, f"{self.root}/_committed"))

    def read(self, name: str) -> DataFrame:
        """The table ``name`` (a key of ``IDENTITIES``) as the last load or erasure left it."""
        path = f"{self.root}/{self._versions()[-1]}/{name}"
        if name == "transaction":
            return read_transaction_table(self.spark, path).drop("month_key")
        return self.spark.read.parquet(path)

    def records_of(self, ssn: int) -> DataFrame:
        """Every record about one customer as (source, record_id, record as JSON).

        Records of others never appear, even where they share a card or a transaction id.
        """
        found = []
        for name, key in RECORD_IDS.items():
            rows = self.read(name).where(F.col(IDENTITIES[name][0]) == F.lit(int(ssn)))
            record = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
            found.append(rows.select(F.lit(name).alias("source"), F.col(key).alias("record_id"), record.alias("record")))
        return union_all(found)

    def erased(self) -> DataFrame:
        """Tokens of all people and cards erased so far, as (kind, token)."""
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], "kind string, token string")
        return self.spark.read.parquet(f"{self.root}/{versions[-1]}/erased")

    def load(self, cardholder_feed: DataFrame, card_txn_feed: DataFrame, edits: DataFrame) -> None:
        """Replace the tables with what the feeds hold, without those erased before."""
        # Written once, since several tables are made from it.
        arriving = f"{self.root}/arriving-{uuid.uuid4().hex[:12]}"
        try:
            distinct_versions(card_txn_feed, "TRANSACTION_ID").write.parquet(arriving)
            tables = records_of_feeds(cardholder_feed, self.spark.read.parquet(arriving), edits)
            self._replace(tables, tables, self.erased())
        finally:
            storage.remove(self.spark, arriving)

    def erase(self, ssns: Iterable[int]) -> None:
        """Erase these customers. Unknown SSNs change nothing now, and are kept out of later loads."""
        asked = sorted({int(ssn) for ssn in ssns})
        people = self.spark.createDataFrame([(ssn,) for ssn in asked], "ssn long").select(
            F.lit("person").alias("kind"), person_token(F.col("ssn"), self.secret).alias("token"))
        tables = {name: self.read(name) for name in IDENTITIES}
        # No record names those erased before any more, so only these customers' own can tell of further
        # cards. The files are sorted by customer, so most of what others hold is skipped.
        theirs = {name: rows.where(F.col(IDENTITIES[name][0]).isin(asked)) for name, rows in tables.items()}
        self._replace(tables, theirs, self.erased().unionByName(people), laid_out=True)

    def _replace(self, tables: dict[str, DataFrame], card_records: dict[str, DataFrame], erased: DataFrame,
                 laid_out: bool = False) -> None:
        """Write ``tables`` anew without the people in ``erased`` and the cards that ``card_records`` give them."""
        before = self._versions()
        version = f"{int(before[-1].split('-')[0]) + 1 if before else 1:010d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/{version}"
        self._made.add(version)
        cards = cards_of(card_records, erased.where(F.col("kind") == "person").select("token"), self.secret)
        erased.unionByName(cards.select(F.lit("card").alias("kind"), "token")).distinct().write.parquet(f"{folder}/erased")
        listed = self.spark.read.parquet(f"{folder}/erased")
        for name, rows in tables.items():
            kept = without_identities(rows, name, listed, self.secret)
            if name == "transaction":
                write_clustered(kept, f"{folder}/{name}", laid_out=laid_out)
            else:
                kept.write.parquet(f"{folder}/{name}")
        storage.touch(self.spark, f"{self.root}/_committed/{version}")
        for old in set(before) & self._made:
            storage.remove(self.spark, f"{self.root}/{old}")
            self._made.discard(old)

    def outdated_folders(self) -> list[str]:
        """Folders that still hold what was erased since: those of earlier runs and of stopped ones.

        A store deletes only the folders that it wrote itself. Delete these to complete an erasure.
        """
        current = {"_committed", *self._versions()[-1:]}
        return [f"{self.root}/{name}" for name in sorted(storage.list_names(self.spark, self.root)) if name not in current]


# -- jobs over a folder of feeds --------------------------------------------------------

def load_records(spark: SparkSession, feed_dir: str, secret: str | None = None) -> RecordStore:
    """A new store with what the feeds hold; without a secret, a fresh one is drawn."""
    w = Warehouse(spark, feed_dir)
    store = RecordStore(spark, fresh_dir(spark, "records"), secret or secrets.token_hex(32))
    store.load(w.feed("cardholder_feed"), w.feed("card_txn_feed"), w.edits)
    return store


def run_customer_data_access(spark: SparkSession, feed_dir: str, ssn: int = 111223333) -> DataFrame:
    return load_records(spark, feed_dir).records_of(ssn)


def run_erase_customers(spark: SparkSession, feed_dir: str, ssns: Iterable[int] = (111223333, 200000001, 200000004),
                        secret: str | None = None) -> DataFrame:
    """The transactions after loading the feeds and erasing the customers with these SSNs."""
    store = load_records(spark, feed_dir, secret)
    store.erase(ssns)
    return store.read("transaction")


# -- reference SQL (DuckDB) ---------------------------------------------------------------

TRANSACTIONS_AFTER_ERASURE_SQL = with_clean_tables("""
, asked AS (SELECT unnest([111223333, 200000001, 200000004]) AS ssn),
cards AS (
  SELECT CREDIT_CARD_NO AS card FROM cardholder_feed WHERE SSN IN (SELECT ssn FROM asked) AND CREDIT_CARD_NO IS NOT NULL
  UNION SELECT CREDIT_CARD_NO FROM card_txn_feed WHERE CUST_SSN IN (SELECT ssn FROM asked) AND CREDIT_CARD_NO IS NOT NULL
)
SELECT transaction_id,
       CASE WHEN cust_ssn IN (SELECT ssn FROM asked) THEN NULL
            WHEN cust_ssn IS NULL AND cust_cc_no IN (SELECT card FROM cards) THEN NULL ELSE cust_cc_no END AS cust_cc_no,
       timeid, CASE WHEN cust_ssn IN (SELECT ssn FROM asked) THEN NULL ELSE cust_ssn END AS cust_ssn,
       branch_code, transaction_type, transaction_value
FROM transactions
""")

# Which records a data-access request returns; their JSON text is compared apart.
CUSTOMER_RECORD_IDS_SQL = with_clean_tables("""
SELECT 'customer' AS source, SSN AS record_id FROM (SELECT DISTINCT * FROM cardholder_feed) WHERE SSN = 111223333
UNION ALL SELECT 'transaction', transaction_id FROM transactions WHERE cust_ssn = 111223333
UNION ALL SELECT 'quarantine', TRANSACTION_ID FROM tx_versions
WHERE CUST_SSN = 111223333 AND TRANSACTION_ID NOT IN (SELECT transaction_id FROM transactions)
UNION ALL SELECT 'edit', change_id FROM (SELECT DISTINCT * FROM cardholder_edits) WHERE ssn = 111223333
""")
