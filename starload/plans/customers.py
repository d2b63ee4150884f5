"""The customer dimension: one key per customer token, held by both facts.

Each batch writes one row per customer that it brings, with the customer's key and what the
batch adds: first and last payment date, payments and chargebacks. Such rows merge in any
order, so a batch never rewrites the table, and readers merge the rows of a customer. A
customer without a key gets the next free one; keys never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import parse_int_date
from starload.operators.joins import maybe_broadcast
from starload.operators.keys import dense_keys
from starload.plans.warehouse import Warehouse

TABLE = "customer_dim"
KEY = "id_customer"
TOKEN = "token_customer"


def _merged(rows: DataFrame, *by: str) -> DataFrame:
    return rows.where(F.col(TOKEN).isNotNull()).groupBy(*by, TOKEN).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("payments").cast("long").alias("payments"), F.sum("chargebacks").cast("long").alias("chargebacks"))


def customers(wh: Warehouse) -> DataFrame:
    """One row per customer over all committed batches."""
    return _merged(wh.read(TABLE), KEY)


def batch_customers(wh: Warehouse, payments: DataFrame, chargebacks: DataFrame, scratch: str) -> DataFrame:
    """The customers of a batch's dated rows, new ones numbered above every key given out.

    Rows are counted per customer before anything else moves, so a customer with very many
    rows costs no more than others."""
    date = parse_int_date("payment_date")

    def counted(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select(TOKEN, date.alias("first_date"), date.alias("last_date"),
                           F.lit(1).alias(own), F.lit(0).alias(other))

    seen = _merged(counted(payments, "payments", "chargebacks").unionByName(
        counted(chargebacks, "chargebacks", "payments")))
    keys = wh.read(TABLE).groupBy(TOKEN).agg(F.min(KEY).alias(KEY))
    seen = seen.join(keys, TOKEN, "left").checkpoint(eager=True)
    new = dense_keys(seen.where(F.col(KEY).isNull()).drop(KEY), [TOKEN], KEY, base=wh.key_high(TABLE), scratch=scratch)
    return seen.where(F.col(KEY).isNotNull()).unionByName(new)


def with_customer_key(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Fact rows with their customer's key, null for a null token."""
    return rows.join(maybe_broadcast(members.select(TOKEN, KEY)), TOKEN, "left")
