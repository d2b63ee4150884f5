"""Dates of the feeds: yyyyMMdd integers, the debit sentinel and UTC calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.model import DEBIT_SENTINEL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_date_text(c: str | Column) -> Column:
    """A long written in base ten: no exponent, separators or decimal point."""
    return _col(c).cast("long").cast("string")


def parse_int_date(c: str | Column) -> Column:
    """A yyyyMMdd long as a date; null unless it has eight digits and names a real day.

    The range test keeps negative and short values out, since the pattern parser
    accepts a leading minus as a negative year.
    """
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
                      f"THEN try_to_date(CAST(CAST({c} AS BIGINT) AS STRING), 'yyyyMMdd') END")
    return F.when(
        c.between(10_000_000, 99_999_999), F.try_to_date(int_date_text(c), "yyyyMMdd")
    )


def sentinel_default(c: str | Column) -> Column:
    """Debit date 0 (not yet debited) becomes 19000101; null and other values stay."""
    c = _col(c)
    return F.when(c == 0, F.lit(DEBIT_SENTINEL).cast("long")).otherwise(c)


def role_date(c: str | Column, zero_is_sentinel: bool = False) -> Column:
    """The calendar date a feed date column names, reading 0 as the sentinel if asked."""
    c = _col(c)
    return parse_int_date(sentinel_default(c) if zero_is_sentinel else c)


def date_parts(fecha: str | Column) -> dict[str, Column]:
    """Year, month and day of a date, as 64-bit integers."""
    d = _col(fecha)
    return {
        "anio": F.year(d).cast("long"),
        "mes": F.month(d).cast("long"),
        "dia": F.dayofmonth(d).cast("long"),
    }


def _unix_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_unix_seconds(ts) / 86_400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(_unix_seconds(ts) / 3_600) * 3_600)


def utc_month_start(ts: str | Column) -> Column:
    """The first day of the instant's UTC month."""
    return F.trunc(utc_date(ts), "month")
