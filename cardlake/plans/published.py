"""The figures of all dashboard pages, kept current as slices of the feeds arrive.

Every figure is a sum over records, so a slice only has to add what its records bring and
take back what replaced or contradicted ones had brought. These sums are kept for each
customer, branch, month and so on. The published table picks from them what the pages
show, such as the twenty highest. Sums and published figures of a slice appear together,
by one marker: readers see all pages before the slice or all after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.money import cents
from cardlake.functions.text import demographic_label
from cardlake.operators.topk import top_k
from cardlake.plans.loading import customer_versions, merged_customers, upsert_customer_feed
from cardlake.plans.loans import DEMOGRAPHICS
from cardlake.plans.slices import load_transaction_slice, slice_changes
from cardlake.plans.warehouse import clean_loans, transaction_columns
from cardlake.sources import storage

# rows: records behind a sum; counted: those that it counts; valued: those with an amount; total: their sum.
SUMS = "figure string, label string, series string, rows long, counted long, valued long, total decimal(28,2)"
PUBLISHED = "figure string, label string, series string, value double"
KEYS = ["figure", "label", "series"]


def _entry(figure: str, shown: Column, label: Column, series: Column | None = None, counted: Column | None = None,
           value: Column | None = None) -> Column:
    """What one record brings to ``figure``, or NULL where the figure doesn't show it."""
    return F.when(shown & label.isNotNull(), F.struct(
        F.lit(figure).alias("figure"), label.cast("string").alias("label"),
        (F.lit(None) if series is None else series).cast("string").alias("series"),
        (F.lit(True) if counted is None else counted).alias("counted"),
        (F.lit(None) if value is None else value).cast("decimal(18,2)").alias("value")))


def _sums(records: DataFrame, entries: list[Column], sign: int = 1) -> DataFrame:
    """The sums of all figures over ``records``, read once; negative to take them back."""
    brought = records.select(F.inline(F.array_compact(F.array(*entries))))
    return brought.groupBy(*KEYS).agg(
        (sign * F.count(F.lit(1))).alias("rows"), (sign * F.count_if("counted")).alias("counted"),
        (sign * F.count("value")).alias("valued"),
        (sign * F.coalesce(F.sum("value"), F.lit(0))).cast("decimal(28,2)").alias("total"))


def transaction_sums(feed_rows: DataFrame, sign: int = 1, transaction_type: str = "Healthcare") -> DataFrame:
    always, value = F.lit(True), cents("transaction_value")
    month = F.expr("substring(timeid, 1, length(timeid) - 2)")
    return _sums(feed_rows.select(*transaction_columns()), [
        _entry("transaction_type_counts", always, F.col("transaction_type")),
        _entry("top_customers", always, F.col("cust_ssn"), value=value),
        _entry("top_months", always, month, value=value),
        _entry("top_branches_by_type", F.col("transaction_type") == transaction_type, F.col("branch_code"), value=value),
    ], sign)


def customer_sums(customers: DataFrame, sign: int = 1) -> DataFrame:
    return _sums(customers, [_entry("customers_by_state", F.lit(True), F.col("cust_state"))], sign)


def loan_sums(loans: DataFrame) -> DataFrame:
    approved, has_id = F.col("application_status") == "Y", F.col("application_id").isNotNull()
    described = F.lit(True)
    for column in DEMOGRAPHICS:
        described = described & F.col(column).isNotNull()
    return _sums(loans, [
        _entry("married_approvals", approved & (F.col("married") == "Yes") & F.col("gender").isNotNull(),
               F.col("income"), F.col("gender")),
        _entry("applications_by_area_status", F.col("application_status").isNotNull(), F.col("property_area"),
               F.col("application_status"), has_id),
        _entry("approved_area_share", approved, F.col("property_area")),
        _entry("approvals_by_demographic", approved & described, demographic_label(*DEMOGRAPHICS), counted=has_id),
    ])


def figures(sums: DataFrame) -> DataFrame:
    """What the pages show of the sums: figure, label, series, value."""
    total = F.col("total").cast("double")

    def of(*names: str) -> DataFrame:
        return sums.where(F.col("figure").isin(*names))

    counts = of("transaction_type_counts", "customers_by_state", "married_approvals", "applications_by_area_status",
                "approvals_by_demographic").select(*KEYS, F.col("counted").cast("double").alias("value"))
    # The window runs over a handful of areas.
    shares = of("approved_area_share").select(
        *KEYS, (100.0 * F.col("counted") / F.sum("counted").over(Window.partitionBy("figure"))).alias("value"))
    number = F.col("label").cast("long")
    tops = [top_k(of(name).select(*KEYS, value.alias("value")), [F.desc_nulls_last("value"), order.asc()], k)
            for name, value, order, k in (("top_customers", total, number, 20), ("top_branches_by_type", total, number, 20),
                                          ("top_months", F.when(F.col("valued") > 0, total), F.col("label"), 3))]
    out = counts.unionByName(shares)
    for top in tops:
        out = out.unionByName(top.select(*KEYS, "value"))
    return out


class Dashboards:
    """The published figures under ``root``, with the tables that they are kept from.

    Number the slices of each feed. A slice taken in before changes nothing, and one that
    was stopped can be taken in again at any time. One slice is taken in at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _markers(self) -> list[list[str]]:
        return [name.split(".") for name in sorted(storage.list_names(self.spark, f"{self.root}/_published"))]

    def _taken_in(self, feed: str, number: int) -> bool:
        return [feed, str(number)] in [marker[1:] for marker in self._markers()]

    def _latest(self, what: str, schema: str) -> DataFrame:
        markers = self._markers()
        if not markers:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/runs/{markers[-1][0]}/{what}")

    def _publish(self, changes: list[DataFrame], feed: str, number: int) -> None:
        markers = self._markers()
        run = f"{int(markers[-1][0].split('-')[0]) + 1 if markers else 0:010d}-{uuid.uuid4().hex[:12]}"
        sums = self._latest("sums", SUMS)
        for change in changes:
            sums = sums.unionByName(change)
        merged = sums.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("rows", "counted", "valued")],
                                         F.sum("total").cast("decimal(28,2)").alias("total"))
        folder = f"{self.root}/runs/{run}"
        merged.where(F.col("rows") > 0).write.parquet(f"{folder}/sums")
        written = self.spark.read.schema(SUMS).parquet(f"{folder}/sums")
        figures(written).coalesce(1).write.parquet(f"{folder}/published")
        storage.touch(self.spark, f"{self.root}/_published/{run}.{feed}.{int(number)}")

    def add_transactions(self, rows: DataFrame, number: int) -> None:
        """Take in a slice of the transaction feed. Ids that it contradicts leave every figure."""
        if not self._taken_in("transactions", number):
            load_transaction_slice(self.spark, f"{self.root}/transactions", rows, number)
            added, removed = slice_changes(self.spark, f"{self.root}/transactions", number)
            self._publish([transaction_sums(added), transaction_sums(removed, -1)], "transactions", number)

    def add_customers(self, rows: DataFrame, number: int) -> None:
        """Take in a slice of the customer feed. Newer records replace what older ones had brought."""
        if not self._taken_in("customers", number):
            upsert_customer_feed(self.spark, f"{self.root}/customers", rows, number)
            table = customer_versions(self.spark, f"{self.root}/customers")
            touched = table.touched(rows)
            after, before = (merged_customers(table.read(touched, **{when: number})) for when in ("until", "before"))
            self._publish([customer_sums(after), customer_sums(before, -1)], "customers", number)

    def add_loans(self, rows: DataFrame, number: int) -> None:
        """Take in a slice of the loan feed; every record counts, repeats too."""
        if not self._taken_in("loans", number):
            self._publish([loan_sums(clean_loans(rows))], "loans", number)

    def published(self) -> DataFrame:
        """The figures after the last slice taken in."""
        return self._latest("published", PUBLISHED)
