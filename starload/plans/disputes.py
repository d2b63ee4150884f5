"""Chargebacks linked to the payments they dispute, inside a loaded star.

No column of the feeds links the two; a chargeback repeats its payment's customer, date,
currency and amount. The facts are joined on all four, so a customer with very many rows is
spread over as many tasks as they have days and amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.model import DIM_GATEWAY, DIM_METHOD, CodeDimension
from starload.operators.joins import maybe_broadcast
from starload.plans.warehouse import Warehouse

SHARED = ["token_customer", "payment_date", "currency_code", "amount"]


def _comparable(rows: DataFrame) -> DataFrame:
    """Rows that can equal another: no null and no NaN in the shared columns."""
    return rows.dropna(subset=SHARED)


def _with_code(rows: DataFrame, wh: Warehouse, dim: CodeDimension) -> DataFrame:
    """The key column of a dimension replaced by its code."""
    codes = maybe_broadcast(wh.read(dim.table).where(F.col(dim.key).isNotNull()).select(
        F.col(dim.key).alias("_key"), F.col(dim.value).alias("_code")))
    return rows.join(codes, F.col(dim.value) == F.col("_key"), "left").withColumn(
        dim.value, F.col("_code")).drop("_key", "_code")


def chargeback_payment_links(wh: Warehouse) -> DataFrame:
    """Each chargebacks fact row with every payments fact row it repeats, or once without."""
    payments = _comparable(wh.read("fact_payments").select(
        "payment_id", F.col("source_id").alias("payment_source_id"), "gateway_code", "payment_method", *SHARED))
    # the same distribution serves the count and the join
    payments = payments.withColumn("matches", F.count(F.lit(1)).over(Window.partitionBy(*SHARED)))
    chargebacks = wh.read("fact_chargebacks").select(
        "chargebacks_id", F.col("source_id").alias("chargeback_source_id"), *SHARED)
    links = chargebacks.join(payments, SHARED, "left").select(
        "chargebacks_id", "payment_id", "chargeback_source_id", "payment_source_id", "gateway_code", "payment_method",
        F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))
    return _with_code(_with_code(links, wh, DIM_GATEWAY), wh, DIM_METHOD).select(*links.columns)


def dispute_rates(wh: Warehouse, links: DataFrame) -> DataFrame:
    """Payments, chargebacks and disputed share per gateway and method. A chargeback that
    repeats several payments counts for the first of them only; one that repeats none counts
    for no gateway."""
    codes = ["gateway_code", "payment_method"]
    disputed = links.where(F.col("payment_id").isNotNull()).groupBy("chargebacks_id").agg(
        F.min(F.struct("payment_id", *codes)).alias("first")).groupBy(*(F.col("first")[c].alias(c) for c in codes)).agg(
        F.count(F.lit(1)).alias("chargebacks"))
    paid = wh.read("fact_payments").groupBy(*codes).agg(F.count(F.lit(1)).alias("payments"))
    paid = _with_code(_with_code(paid, wh, DIM_GATEWAY), wh, DIM_METHOD)
    same = F.lit(True)
    for c in codes:
        same = same & paid[c].eqNullSafe(disputed[c])
    n = F.coalesce(disputed["chargebacks"], F.lit(0))
    return paid.join(disputed, same, "left").select(
        *(paid[c] for c in codes), "payments", n.alias("chargebacks"), (n / F.col("payments")).alias("disputed_share"))


def write_links(wh: Warehouse) -> DataFrame:
    """Write the links and the rates under the warehouse and return the links."""
    path = wh.path("chargeback_payment_links")
    chargeback_payment_links(wh).write.mode("overwrite").parquet(path)
    links = wh.spark.read.parquet(path)
    dispute_rates(wh, links).write.mode("overwrite").parquet(wh.path("dispute_rates"))
    return links
