"""Lookup joins against dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped to every task. Dimensions of
# the star stay far below it (dates are bounded by the calendar, codes by the
# code lists); a larger table falls back to a shuffled join chosen by Spark.
MAX_BROADCAST_ROWS = 2_000_000


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when the table is proven small by counting it, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def key_lookup(dim: DataFrame, value: str, key: str) -> DataFrame:
    """One (value, key) row per non-null value; a value held by several keys uses the
    smallest, so a lookup never multiplies fact rows."""
    return (
        dim.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.min(key).alias(key))
    )
