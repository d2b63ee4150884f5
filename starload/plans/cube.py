"""The payments cube: payments, customers and amounts at twelve levels, per currency.

The levels are every combination of a period (all, year, month), one gateway or all, and one
method or all. Customers cannot be added up over groups or batches, so each load adds to a
group only the customers that no earlier load had there. Every part of the cube is then a
plain sum: a load writes a small part of its own, and readers add the parts.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import maybe_broadcast
from starload.plans.reports import decoded_payments
from starload.plans.star import amount_decimal, as_amount, key_partitions
from starload.plans.warehouse import Warehouse

TABLE = "payments_cube"
GROUP = ["currency_code", "period_level", "anio", "mes", "all_gateways", "gateway_code", "all_methods", "payment_method"]
PERIODS = [[], ["anio"], ["anio", "mes"]]
LEVELS = [[*period, *gateway, *method]
          for period, gateway, method in product(PERIODS, [[], ["gateway_code"]], [[], ["payment_method"]])]


def _level(kept: list[str]) -> Column:
    """A row's group at a level that tells the columns ``kept`` apart and totals over the others.
    A null code is a group of its own: the flags tell it from a total."""
    period = "month" if "mes" in kept else "year" if "anio" in kept else "all"
    value = {c: F.col(c) if c in kept else F.lit(None) for c in ("anio", "mes", "gateway_code", "payment_method")}
    return F.struct(
        F.lit(period).alias("period_level"), value["anio"].cast("long").alias("anio"),
        value["mes"].cast("long").alias("mes"), F.lit("gateway_code" not in kept).alias("all_gateways"),
        value["gateway_code"].cast("string").alias("gateway_code"),
        F.lit("payment_method" not in kept).alias("all_methods"),
        value["payment_method"].cast("string").alias("payment_method"))


# Rows per task when customers are counted: each counts once at every level
ROWS_PER_TASK = 250_000


def cube_part(new: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """What the rows ``new`` add to a cube that holds the rows ``seen``.

    Both are decoded payments. Rows are first reduced to one per customer and smallest group,
    so neither a large group nor a frequent customer fills a task. A customer's rows are then
    brought together once, and all levels are counted where they are."""
    columns = ["currency_code", "anio", "mes", "gateway_code", "payment_method", "token_customer"]
    rows = new.select(*columns, amount_decimal().alias("amount"), F.lit(True).alias("is_new"))
    if seen is not None:
        tokens = new.select("token_customer").where(F.col("token_customer").isNotNull()).distinct()
        known = seen.join(maybe_broadcast(tokens), "token_customer", "left_semi").select(*columns).distinct()
        rows = rows.unionByName(known.withColumn("is_new", F.lit(False)), allowMissingColumns=True)
    smallest = rows.groupBy(*columns).agg(
        F.count_if("is_new").alias("payments"), F.sum("amount").alias("amount"), F.every("is_new").alias("first_seen"))
    customer = ["currency_code", "token_customer"]
    tasks = key_partitions(new.sparkSession, rows.count(), ROWS_PER_TASK)
    # the groups below hold these two columns, so the rows do not move again
    by_level = smallest.repartition(tasks, *customer).select(
        *customer, "payments", "amount", "first_seen", F.inline(F.array(*map(_level, LEVELS))))
    per_customer = by_level.groupBy(*GROUP, "token_customer").agg(
        F.sum("payments").alias("payments"), F.sum("amount").alias("amount"), F.every("first_seen").alias("first_seen"))
    return per_customer.groupBy(*GROUP).agg(
        F.sum("payments").alias("payments"),
        F.count_if(F.col("first_seen") & F.col("token_customer").isNotNull()).alias("customers"),
        as_amount(F.sum("amount")).alias("amount_total"),
    ).where(F.col("payments") > 0)


def update_cube(wh: Warehouse) -> None:
    """Bring the cube up to date with the batches committed since its last part.

    The part is written under the last of these batches, whose commit it shares. Until it is
    in place readers find the cube as it was, and a run that stopped is simply repeated."""
    done = wh.read(TABLE).agg(F.max("batch_id")).first()[0]
    last = wh.commits().orderBy(F.col("batch_id").desc()).first()
    if last is None or done is not None and last.batch_id <= done:
        return
    payments = decoded_payments(wh)
    if done is None:
        part = cube_part(payments)
    else:
        part = cube_part(payments.where(F.col("batch_id") > done), payments.where(F.col("batch_id") <= done))
    wh.write(TABLE, part, last.batch_id, last.attempt)


def payments_cube(wh: Warehouse) -> DataFrame:
    """The cube over all loads it has been brought up to date with."""
    return wh.read(TABLE).groupBy(*GROUP).agg(
        F.sum("payments").alias("payments"), F.sum("customers").alias("customers"),
        as_amount(F.sum("amount_total")).alias("amount_total"))
