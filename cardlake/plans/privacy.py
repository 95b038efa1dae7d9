"""Publishing transactions without identities."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans.warehouse import Warehouse

HMAC_BLOCK = 64


# -- pseudonymised transactions -------------------------------------------------------

def keyed_token(c: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA256 of the value's text under ``secret``, as hex; NULL for NULL.

    ``purpose`` separates kinds of numbers: an SSN and a card with the same digits
    get different tokens.
    """
    key = secret.encode("utf-8")
    if len(key) > HMAC_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HMAC_BLOCK, b"\0")
    inner, outer = bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)
    message = F.encode(F.concat(F.lit(purpose + ":"), c.cast("string")), "UTF-8")
    digest = F.unhex(F.sha2(F.concat(F.lit(inner), message), 256))
    return F.sha2(F.concat(F.lit(outer), digest), 256)


def pseudonymised_transactions(tx: DataFrame, secret: str) -> DataFrame:
    """The transactions with SSNs and card numbers replaced by tokens.

    The same secret gives the same tokens in every run. Without it, trying every possible
    number leads nowhere. The secret is part of the query's plan, so event logs of the job
    must be kept as private as the secret itself.
    """
    if not secret:
        raise ValueError("the secret must not be empty: tokens could be traced back by trying all numbers")
    return tx.select("transaction_id", keyed_token(F.col("cust_ssn"), secret, "customer").alias("cust_token"),
                     keyed_token(F.col("cust_cc_no"), secret, "card").alias("card_token"),
                     "timeid", "branch_code", "transaction_type", "transaction_value")


# -- jobs over a folder of feeds --------------------------------------------------------

def run_pseudonymised_transactions(spark: SparkSession, feed_dir: str, secret: str | None = None) -> DataFrame:
    """Without a secret, a fresh one is drawn and forgotten: two such publications can't be linked."""
    return pseudonymised_transactions(Warehouse(spark, feed_dir).transactions, secret or secrets.token_hex(32))
