"""Small helpers for column expressions over long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text between words: ASCII white space
BLANK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row. Without this, an expression
    that is used inside a higher-order function is computed again for each element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` as column ``name``, computed once per row also when a later
    filter reads it: Spark moves filters, and a copy of what they read, below a projection
    but not below explode."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def word_list(text: Column) -> Column:
    """The words of a text as an array; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK), "")


def int_range(first: Column, last: Column) -> Column:
    """first .. last, empty when last is smaller."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def row_key(df: DataFrame) -> Column:
    """A key for each row's doc_id and text together. Rows may share a doc_id, or have none;
    only rows that are equal in both share a key."""
    return F.xxhash64(df["doc_id"].isNull(), df["doc_id"], df["text"].isNull(), df["text"])
