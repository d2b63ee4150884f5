"""Member discovery for the four dimensions and their member listings.

Candidates are distinct values of valid, width-cut feed rows: a partial and a
final hash aggregate, so even a hot value is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import date_parts, role_date
from starload.model import (
    DEBIT_SENTINEL,
    DIM_DATE,
    CodeDimension,
    DateDimension,
)


def date_candidates(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Distinct dates of the chargeback payment, notification and debit dates (0 read
    as 1900-01-01) and of the payment dates; nulls dropped. One scan per feed."""
    cb = chargebacks.select(
        F.explode(
            F.array(
                role_date("payment_date"),
                role_date("notification_date"),
                role_date("debit_date", zero_is_sentinel=True),
            )
        ).alias(DIM_DATE.value)
    )
    p = payments.select(role_date("payment_date").alias(DIM_DATE.value))
    return cb.unionByName(p).where(F.col(DIM_DATE.value).isNotNull()).distinct()


def code_candidates(payments: DataFrame, dim: CodeDimension) -> DataFrame:
    """Distinct non-null values of one payment code column."""
    return payments.select(dim.value).where(F.col(dim.value).isNotNull()).distinct()


def with_date_parts(df: DataFrame, dim: DateDimension = DIM_DATE) -> DataFrame:
    return df.withColumns(date_parts(dim.value)).select(*dim.schema.fieldNames())


def members_from_listing(listing: DataFrame, dim: CodeDimension | DateDimension) -> DataFrame:
    """Rows of one dimension table from a (dimension, member_key, member_value) listing,
    kept exactly: repeated values and null members included."""
    rows = listing.where(F.col("dimension") == dim.member)
    if isinstance(dim, DateDimension):
        rows = rows.select(
            F.col("member_key").alias(dim.key),
            F.try_to_date(F.col("member_value"), "yyyy-MM-dd").alias(dim.value),
        )
        return with_date_parts(rows, dim)
    return rows.select(F.col("member_key").alias(dim.key), F.col("member_value").alias(dim.value))


def as_listing(table: DataFrame, dim: CodeDimension | DateDimension) -> DataFrame:
    """A dimension table as (dimension, member_key, member_value), dates as yyyy-MM-dd."""
    value = (
        F.date_format(dim.value, "yyyy-MM-dd")
        if isinstance(dim, DateDimension)
        else F.col(dim.value)
    )
    extra = [c for c in table.columns if c == "is_new"]
    return table.select(
        F.lit(dim.member).alias("dimension"),
        F.col(dim.key).alias("member_key"),
        value.alias("member_value"),
        *extra,
    )


# -- all four dimensions at once ---------------------------------------------
#
# A load discovers members of every dimension in one pass per feed: each row
# contributes (dimension, code, fecha) pairs, exploded and reduced by a single
# distinct. Codes carry ``code``, dates carry ``fecha``.

MEMBER_SCHEMA = "dimension string, code string, fecha date"


def _ymd_pair(dimension: str, code: str = "NULL", ymd: str = "NULL") -> str:
    return (f"named_struct('dimension', '{dimension}', 'code', CAST({code} AS STRING), "
            f"'ymd', CAST({ymd} AS BIGINT))")


def member_candidates(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Distinct (dimension, code, fecha) members seen in valid, width-cut feed rows:
    chargeback dates (debit 0 as 1900-01-01) and currencies; payment dates,
    gateways, methods, and currencies of payments that have a gateway.

    Dates travel as their yyyyMMdd integers and are parsed after the distinct,
    once per value rather than once per row.
    """
    from starload.functions import parse_int_date
    from starload.model import DIM_CURRENCY, DIM_GATEWAY, DIM_METHOD

    cb = (
        _ymd_pair(DIM_DATE.member, ymd="payment_date"),
        _ymd_pair(DIM_DATE.member, ymd="notification_date"),
        _ymd_pair(DIM_DATE.member, ymd=f"CASE WHEN debit_date = 0 THEN {DEBIT_SENTINEL} ELSE debit_date END"),
        _ymd_pair(DIM_CURRENCY.member, code="currency_code"),
    )
    p = (
        _ymd_pair(DIM_DATE.member, ymd="payment_date"),
        _ymd_pair(DIM_CURRENCY.member, code="CASE WHEN gateway_code IS NOT NULL THEN currency_code END"),
        _ymd_pair(DIM_GATEWAY.member, code="gateway_code"),
        _ymd_pair(DIM_METHOD.member, code="payment_method"),
    )
    found = chargebacks.selectExpr(f"inline(array({', '.join(cb)}))").union(
        payments.selectExpr(f"inline(array({', '.join(p)}))"))
    distinct = found.where("code IS NOT NULL OR ymd IS NOT NULL").distinct()
    return distinct.select("dimension", "code", parse_int_date("ymd").alias("fecha")).where(
        "code IS NOT NULL OR fecha IS NOT NULL")


def existing_members(tables: dict[str, DataFrame]) -> DataFrame:
    """(dimension, key, code, fecha) of the existing members of each dimension table."""
    from starload.model import DIMENSIONS_BY_MEMBER

    out = None
    for member, t in tables.items():
        dim = DIMENSIONS_BY_MEMBER[member]
        if isinstance(dim, DateDimension):
            part = t.select(F.lit(member).alias("dimension"), F.col(dim.key).alias("key"),
                            F.lit(None).cast("string").alias("code"), F.col(dim.value).alias("fecha"))
        else:
            part = t.select(F.lit(member).alias("dimension"), F.col(dim.key).alias("key"),
                            F.col(dim.value).alias("code"), F.lit(None).cast("date").alias("fecha"))
        out = part if out is None else out.unionByName(part)
    return out
