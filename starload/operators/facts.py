"""Fact rows: feed values swapped for dimension keys by broadcast lookups.

The date key of a fact's own payment date is an inner join on its yyyyMMdd
integer (a row whose date is not a member is dropped; rows reaching here have
passed the date rule, so every non-null date names a real day); every other key is a left join, so a code that
is not a member gives a null key and no row is lost or multiplied (lookups hold
one key per value). Keys can also be the literal code-list keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import literal_key
from starload.model import DEBIT_SENTINEL, DIM_DATE, FACT_CHARGEBACKS, FACT_PAYMENTS, FactSpec

LINEAGE_COLUMNS = ("file_name",)


class Lookups:
    """Value → key tables for each dimension, from a (dimension, key, code, fecha)
    listing of all members.

    One key per value (the smallest where an existing warehouse holds several) is
    computed once and materialised; the result is counted, and when proven small
    every lookup is broadcast, otherwise Spark chooses the join. ``one_key_each`` says that the
    listing is materialised and has one key per value already. Codes are looked up as they
    are, or in the form that ``code_form`` gives them.
    """

    def __init__(self, members: DataFrame, code_form: Callable[[Column], Column] | None = None,
                 one_key_each: bool = False):
        from starload.model import CODE_DIMENSIONS
        from starload.operators.joins import MAX_BROADCAST_ROWS

        table = members.where(F.col("code").isNotNull() | F.col("fecha").isNotNull())
        if not one_key_each:
            table = table.groupBy("dimension", "code", "fecha").agg(F.min("key").alias("key")).checkpoint(eager=True)
        small = table.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS

        def ship(df: DataFrame) -> DataFrame:
            return F.broadcast(df) if small else df

        # dates are looked up by their yyyyMMdd integer, the form the feeds carry
        self.date = ship(table.where(F.col("dimension") == DIM_DATE.member).select(
            (F.year("fecha") * 10_000 + F.month("fecha") * 100 + F.dayofmonth("fecha"))
            .cast("long").alias("_ymd"),
            F.col("key").alias(DIM_DATE.key),
        ))
        self.codes = {}
        self.code_form = code_form or (lambda code: code)
        for dim in CODE_DIMENSIONS:
            self.codes[dim.member] = ship(table.where(F.col("dimension") == dim.member).select(
                self.code_form(F.col("code")).alias(dim.value), F.col("key").alias(dim.key)
            ))


def _keyed(df: DataFrame, spec: FactSpec, lookups: Lookups | None, static: bool) -> DataFrame:
    """The fact's columns, each code and date swapped for its key, plus lineage."""
    out = df
    values = {"source_id": f"CAST({spec.feed.id_column} AS BIGINT)"}
    for c, dim in spec.code_keys.items():
        if static:
            out = out.withColumn(f"_k_{c}", literal_key(c, dim.reserved))
        else:
            codes = lookups.codes[dim.member].selectExpr(f"{dim.value} AS _v_{c}", f"{dim.key} AS _k_{c}")
            out = out.join(codes, lookups.code_form(F.col(c)) == F.col(f"_v_{c}"), "left")
        values[c] = f"_k_{c}"
    for i, c in enumerate(spec.date_keys):
        ymd = f"CASE WHEN {c} = 0 THEN {DEBIT_SENTINEL} ELSE {c} END" if c == "debit_date" else c
        dates = lookups.date.selectExpr(f"_ymd AS _v_{c}", f"{DIM_DATE.key} AS _k_{c}")
        out = out.join(dates, F.expr(f"{ymd} = _v_{c}"), "left" if i else "inner")
        values[c] = f"_k_{c}"
    columns = [c for c in spec.schema.fieldNames() if c != spec.key]
    return out.selectExpr(*[f"{values.get(c, c)} AS {c}" for c in (*columns, *LINEAGE_COLUMNS)])


def payment_fact_rows(valid_dated: DataFrame, lookups: Lookups, static: bool = False) -> DataFrame:
    """Fact columns of fact_payments (all but the surrogate key) plus lineage."""
    return _keyed(valid_dated, FACT_PAYMENTS, lookups, static)


def chargeback_fact_rows(valid_dated: DataFrame, lookups: Lookups) -> DataFrame:
    """Fact columns of fact_chargebacks (all but the surrogate key) plus lineage."""
    return _keyed(valid_dated, FACT_CHARGEBACKS, lookups, static=False)


def key_order(spec: FactSpec) -> list[str]:
    """Order in which fact rows are numbered: source id first, then every value."""
    cols = [c for c in spec.schema.fieldNames() if c != spec.key]
    return [*cols, *LINEAGE_COLUMNS]
