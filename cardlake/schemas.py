"""Declared schemas of the raw feeds and of the cleaned tables.

Feeds are read with these schemas so no pass is spent inferring types and a
changed upstream type fails loudly instead of silently reshaping the tables.
"""

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType, TimestampType,
)


def _schema(fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, T = StringType(), LongType(), DoubleType(), IntegerType(), TimestampType()

BRANCH_FEED = _schema([
    ("BRANCH_CODE", L), ("BRANCH_NAME", S), ("BRANCH_STREET", S), ("BRANCH_CITY", S),
    ("BRANCH_STATE", S), ("BRANCH_ZIP", L), ("BRANCH_PHONE", S), ("LAST_UPDATED", S),
])

CARDHOLDER_FEED = _schema([
    ("SSN", L), ("FIRST_NAME", S), ("MIDDLE_NAME", S), ("LAST_NAME", S), ("CREDIT_CARD_NO", S),
    ("APT_NO", S), ("STREET_NAME", S), ("CUST_CITY", S), ("CUST_STATE", S), ("CUST_COUNTRY", S),
    ("CUST_ZIP", S), ("CUST_PHONE", L), ("CUST_EMAIL", S), ("LAST_UPDATED", S),
])

CARD_TXN_FEED = _schema([
    ("TRANSACTION_ID", L), ("YEAR", L), ("MONTH", L), ("DAY", L), ("CREDIT_CARD_NO", S),
    ("CUST_SSN", L), ("BRANCH_CODE", L), ("TRANSACTION_TYPE", S), ("TRANSACTION_VALUE", D),
])

LOAN_FEED = _schema([
    ("Application_ID", S), ("Gender", S), ("Married", S), ("Dependents", S), ("Education", S),
    ("Self_Employed", S), ("Credit_History", L), ("Property_Area", S), ("Income", S),
    ("Application_Status", S),
])

# Lenders' documents; further fields are loaded too.
LENDER_LOAN = StructType([*LOAN_FEED.fields, StructField("Loan_Amount", L)])

LENDER_DOCUMENTS = _schema([("document_id", L), ("url", S), ("body", S)])

CARDHOLDER_EDITS = _schema([
    ("change_id", L), ("ssn", L), ("street", S), ("city", S), ("state", S), ("zip", S),
    ("phone", S), ("email", S), ("submitted_at", TimestampNTZType()),
])

LOOKUP_REQUESTS = _schema([
    ("request_id", L), ("kind", S), ("zip", S), ("year", S), ("month", S), ("last4", S),
    ("last_name", S), ("transaction_type", S), ("state", S), ("start_date", S), ("end_date", S),
])

NAME_SEARCHES = _schema([("search_id", L), ("last_name", S)])

FEEDS = {
    "branch_feed": BRANCH_FEED,
    "cardholder_feed": CARDHOLDER_FEED,
    "card_txn_feed": CARD_TXN_FEED,
    "loan_feed": LOAN_FEED,
    "lender_documents": LENDER_DOCUMENTS,
    "cardholder_edits": CARDHOLDER_EDITS,
    "lookup_requests": LOOKUP_REQUESTS,
    "name_searches": NAME_SEARCHES,
}

BRANCH = _schema([
    ("branch_code", L), ("branch_name", S), ("branch_street", S), ("branch_city", S),
    ("branch_state", S), ("branch_zip", I), ("branch_phone", S), ("last_updated", T),
])

CUSTOMER = _schema([
    ("ssn", L), ("first_name", S), ("middle_name", S), ("last_name", S), ("credit_card_no", S),
    ("full_street_address", S), ("cust_city", S), ("cust_state", S), ("cust_country", S),
    ("cust_zip", I), ("cust_phone", S), ("cust_email", S), ("last_updated", T),
])

TRANSACTION = _schema([
    ("transaction_id", L), ("cust_cc_no", S), ("timeid", S), ("cust_ssn", L), ("branch_code", L),
    ("transaction_type", S), ("transaction_value", D),
])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER.fields]
BRANCH_COLUMNS = [f.name for f in BRANCH.fields]

# The seven transaction types the business knows, in their canonical spelling.
KNOWN_TYPES = ["Bills", "Education", "Entertainment", "Gas", "Grocery", "Healthcare", "Travel"]

BOOLEAN = BooleanType()
