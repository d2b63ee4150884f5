"""Row-level steps of the load, each as a DataFrame → DataFrame function.

These are the single operations the star load is composed of, exposed so each
can be run and checked on its own: projections, filters, the debit sentinel,
date parsing, code encodings, distinct values and the date-key joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import (
    date_parts,
    int_date_text,
    literal_key,
    parse_int_date,
    role_date,
    sentinel_default,
)
from starload.model import DIM_DATE, FACT_PAYMENTS, CodeDimension
from starload.operators.joins import key_lookup, maybe_broadcast


def project_columns(payments: DataFrame) -> DataFrame:
    """Payment columns in fact column order, without the source id."""
    cols = [c for c in FACT_PAYMENTS.schema.fieldNames() if c not in ("payment_id", "source_id")]
    return payments.select(*cols)


def filter_not_null(payments: DataFrame) -> DataFrame:
    """Payments that have a gateway code (an empty string is a value, not a null)."""
    return payments.where(F.col("gateway_code").isNotNull()).select(
        "payment_id", "gateway_code", "currency_code"
    )


def filter_compare(chargebacks: DataFrame) -> DataFrame:
    """Chargebacks split on ``debit_date = 0`` / ``<> 0``; a null passes neither test."""
    zero = chargebacks.where(F.col("debit_date") == 0).withColumn("branch", F.lit("zero"))
    nonzero = chargebacks.where(F.col("debit_date") != 0).withColumn("branch", F.lit("nonzero"))
    return zero.unionByName(nonzero).select("chargebacks_id", "debit_date", "branch")


def sentinel_rows(chargebacks: DataFrame) -> DataFrame:
    return chargebacks.select("chargebacks_id", sentinel_default("debit_date").alias("debit_date"))


def cast_to_text(chargebacks: DataFrame) -> DataFrame:
    return chargebacks.select(
        "chargebacks_id", "payment_date", int_date_text("payment_date").alias("payment_date_text")
    )


def parse_dates(payments: DataFrame) -> DataFrame:
    fecha = parse_int_date("payment_date")
    return payments.select(
        "payment_id",
        "payment_date",
        fecha.alias("fecha"),
        (F.col("payment_date").isNotNull() & fecha.isNull()).alias("bad"),
    )


def distinct_dates_with_parts(payments: DataFrame) -> DataFrame:
    """Each distinct readable payment date once, with year, month and day."""
    d = payments.select(parse_int_date("payment_date").alias("fecha")).where(
        F.col("fecha").isNotNull()
    ).distinct()
    return d.withColumns(date_parts("fecha"))


def encode(payments: DataFrame, column: str, dim: CodeDimension, out: str) -> DataFrame:
    """The literal key of one payment code column."""
    return payments.select("payment_id", column, literal_key(column, dim.reserved).alias(out))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, compared exactly; null counts as one value."""
    return df.select(column).distinct()


def union_distinct(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Chargeback currencies ∪ currencies of payments that have a gateway (set union)."""
    return (
        chargebacks.select("currency_code")
        .union(payments.where(F.col("gateway_code").isNotNull()).select("currency_code"))
        .distinct()
    )


def date_members(listing: DataFrame) -> DataFrame:
    """(id_tiempo, fecha) of the date members of a (dimension, member_key, member_value)
    listing, the value read as yyyy-MM-dd."""
    return listing.where(F.col("dimension") == DIM_DATE.member).select(
        F.col("member_key").alias(DIM_DATE.key),
        F.try_to_date("member_value", "yyyy-MM-dd").alias(DIM_DATE.value),
    )


def date_key_join(payments: DataFrame, dates: DataFrame) -> DataFrame:
    """Inner join of payments with the date members on the parsed payment date.

    Applied as written: a date held by several members gives one row per member.
    The member table is broadcast when proven small.
    """
    d = maybe_broadcast(dates.where(F.col(DIM_DATE.value).isNotNull()))
    p = payments.withColumn("_fecha", parse_int_date("payment_date"))
    return p.join(d, p["_fecha"] == d[DIM_DATE.value], "inner").select(
        "payment_id", "file_name", DIM_DATE.key
    )


def role_date_keys(chargebacks: DataFrame, dates: DataFrame) -> DataFrame:
    """The payment, notification and debit date keys of each chargeback, from its own
    dates; a date held by several members uses the smallest key."""
    lookup = maybe_broadcast(key_lookup(dates, DIM_DATE.value, DIM_DATE.key))
    out = chargebacks
    for src, name in (
        ("payment_date", "payment_key"),
        ("notification_date", "notification_key"),
        ("debit_date", "debit_key"),
    ):
        tmp = f"_{name}_fecha"
        look = lookup.select(F.col(DIM_DATE.value).alias(tmp), F.col(DIM_DATE.key).alias(name))
        out = out.withColumn(tmp, role_date(src, zero_is_sentinel=src == "debit_date")).join(
            look, tmp, "left"
        ).drop(tmp)
    return out.select("chargebacks_id", "payment_key", "notification_key", "debit_key")
