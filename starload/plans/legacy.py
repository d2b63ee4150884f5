"""Repairs a star whose date dimension holds the same date under several keys.

An older loader joined payments to such dates as they stood, so each of those payments is in
the fact once per key. The repair keeps the smallest key of each date, records which key
stands for which removed one, and leaves each payment once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.model import DIM_DATE
from starload.operators.joins import maybe_broadcast


def replaced_keys(dates: DataFrame) -> DataFrame:
    """(removed_key, surviving_key) of dates held by several members. Members without a
    readable date stand for themselves."""
    survivors = dates.where(F.col(DIM_DATE.value).isNotNull()).groupBy(DIM_DATE.value).agg(
        F.min(DIM_DATE.key).alias("surviving_key"))
    return dates.join(survivors, DIM_DATE.value).where(F.col(DIM_DATE.key) != F.col("surviving_key")).select(
        F.col(DIM_DATE.key).alias("removed_key"), "surviving_key")


def repaired_dates(dates: DataFrame, replaced: DataFrame) -> DataFrame:
    """The date members that stay."""
    return dates.join(maybe_broadcast(replaced), F.col(DIM_DATE.key) == F.col("removed_key"), "left_anti")


def repaired_fact(fact: DataFrame, replaced: DataFrame) -> DataFrame:
    """The fact with every row once and pointing to a surviving key.

    A payment loaded under k keys of its date left one row per key. Payments that are equal
    themselves left several rows per key, and as many of them stay as one key had. Rows of
    other dates pass through; only the repeated ones are counted.
    """
    concerned = maybe_broadcast(replaced.select(
        F.explode(F.array("removed_key", "surviving_key")).alias("_key"), "surviving_key").distinct())
    rows = fact.join(concerned, fact[DIM_DATE.key] == F.col("_key"), "left")
    fine = rows.where(F.col("_key").isNull()).select(*fact.columns)
    values = [c for c in fact.columns if c != DIM_DATE.key]
    copies = rows.where(F.col("_key").isNotNull()).groupBy(*values, "surviving_key", "_key").agg(
        F.count(F.lit(1)).alias("_n")).groupBy(*values, "surviving_key").agg(F.max("_n").alias("_n"))
    once = copies.select(*values, F.col("surviving_key").alias(DIM_DATE.key),
                         F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))).select(*fact.columns)
    return fine.unionByName(once)


def repair_star(fact: DataFrame, dates: DataFrame, path: str) -> DataFrame:
    """Write the repaired date dimension, the replaced keys and the repaired fact into the new
    folder ``path``, and return the fact."""
    spark = fact.sparkSession
    replaced_keys(dates).write.parquet(f"{path}/replaced_keys")
    replaced = spark.read.parquet(f"{path}/replaced_keys")
    repaired_dates(dates, replaced).write.parquet(f"{path}/{DIM_DATE.table}")
    repaired_fact(fact, replaced).write.parquet(f"{path}/fact_payments")
    return spark.read.parquet(f"{path}/fact_payments")
