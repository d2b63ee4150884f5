"""Typed feed tables and the routing of both feeds into one input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.model import CHARGEBACKS, FEEDS, LINEAGE, PAYMENTS, FeedSpec, staged_schema


def typed_feed(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """The feed's declared columns in feed order, plus file lineage, cast to their types."""
    cols = [F.col(c).cast(t).alias(c) for c, t in (*feed.columns, *LINEAGE)]
    return df.select(*cols)


def read_feed_table(spark: SparkSession, path: str, feed: FeedSpec) -> DataFrame:
    """A staged feed stored as Parquet, read with only the columns the loader uses."""
    return typed_feed(spark.read.parquet(path), feed)


def empty_feed(spark: SparkSession, feed: FeedSpec) -> DataFrame:
    return spark.createDataFrame([], staged_schema(feed))


def read_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """payments and chargebacks from ``{tables_dir}/{feed}.parquet``; a feed without a
    table has no rows."""

    def read(feed: FeedSpec) -> DataFrame:
        table = f"{tables_dir.rstrip('/')}/{feed.name}.parquet"
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
        there = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
        return read_feed_table(spark, table, feed) if there else empty_feed(spark, feed)

    return tuple(read(f) for f in FEEDS)


def route_feeds(payments: DataFrame | None, chargebacks: DataFrame | None,
                spark: SparkSession | None = None) -> DataFrame:
    """Both feeds as one input: every row tagged with its feed and staging target.

    A missing feed contributes no rows. Shared columns keep their names; the
    feed's id becomes ``source_id``.
    """
    parts = []
    for df, feed in ((payments, PAYMENTS), (chargebacks, CHARGEBACKS)):
        if df is None:
            if spark is None:
                continue
            df = empty_feed(spark, feed)
        parts.append(
            df.select(
                F.lit(feed.name).alias("feed"),
                F.lit(feed.staging_table).alias("target"),
                F.col(feed.id_column).cast("long").alias("source_id"),
                "currency_code",
                "token_customer",
                "amount",
                "file_name",
                "arrived_at",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
