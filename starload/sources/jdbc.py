"""Relational tables over JDBC: append staged rows, read them back in parallel.

The caller gives the connection URL and properties (user, password, driver);
nothing here opens a connection of its own. Writes go in batches from every
task; reads split the table into ranges of a numeric column so each task
reads one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``, creating it on first use (Spark's JDBC writer maps
    the DataFrame's types to the database's)."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


def read_table(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
               partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` ranges of ``column`` between ``lower`` and
    ``upper``; rows outside the bounds go to the first and last ranges, so every
    row is read exactly once."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def roundtrip(df: DataFrame, url: str, table: str, column: str, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Append ``df`` and read the table back split on ``column``; the bounds come
    from one aggregate over ``df``."""
    append_table(df, url, table, properties)
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    lo = int(lo) if lo is not None else 0
    hi = int(hi) if hi is not None else 0
    return read_table(df.sparkSession, url, table, column, lo, max(hi, lo + 1), partitions,
                      properties)
