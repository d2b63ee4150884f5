"""Feeds without a declared schema: their width and types are taken from their own lines.

All files of a feed are judged together, so a column has one type however its files differ.
Lines are parsed once; counts, typed rows and refused lines all read that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions import null_tokens
from starload.operators.joins import maybe_broadcast
from starload.plans.star import _commit
from starload.plans.warehouse import Warehouse
from starload.session import new_work_dir
from starload.sources.lines import DECIMAL, delimited

LINEAGE = ["path", "line_no", "arrived_at"]


def feed_widths(parsed: DataFrame) -> DataFrame:
    """Each feed's most frequent field count, the smaller one of two."""
    return parsed.groupBy("feed", "n_fields").count().groupBy("feed").agg(
        F.max(F.struct("count", (-F.col("n_fields")).alias("less"), "n_fields"))["n_fields"].alias("width"))


def classified(lines: DataFrame) -> DataFrame:
    """Every line with its values (missing-value tokens null) and what it is: ``data``,
    ``header`` for a first line with nothing but words, or ``refused`` for another width."""
    parsed = delimited(lines)
    value = F.transform("fields", lambda f: null_tokens(f))
    rows = parsed.join(maybe_broadcast(feed_widths(parsed)), "feed").withColumn("fields", value)
    words = F.forall("fields", lambda f: F.coalesce(~f.rlike(DECIMAL), F.lit(False)))
    kind = F.when(F.col("n_fields") != F.col("width"), "refused").when((F.col("line_no") == 1) & words, "header")
    return rows.withColumn("kind", F.coalesce(kind, F.lit("data")))


def inferred_columns(rows: DataFrame) -> DataFrame:
    """Per feed and position: data rows, nulls, numbers, and the narrowest type that holds
    every value."""
    cells = rows.where("kind = 'data'").select("feed", F.posexplode("fields").alias("at", "value"))
    number = F.col("value").rlike(DECIMAL)
    whole = number & ~F.col("value").contains(".") & F.col("value").try_cast("long").isNotNull()
    filled = F.col("data_rows") - F.col("nulls")
    found = cells.groupBy("feed", (F.col("at") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("data_rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(number).alias("numbers"), F.count_if(whole).alias("whole"))
    kind = F.when((filled == 0) | (F.col("numbers") < filled), "string").when(F.col("whole") == filled, "bigint")
    # a feed of headers and refused lines alone still has its columns
    widths = rows.select("feed", "width").distinct().select(
        "feed", F.explode(F.sequence(F.lit(1), "width")).alias("position"))
    counts = ["data_rows", "nulls", "numbers"]
    return widths.join(found, ["feed", "position"], "left").select(
        "feed", "position", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.when(F.col("data_rows").isNull(), "string").otherwise(F.coalesce(kind, F.lit("double"))).alias("inferred_type"))


def staging_path(wh: Warehouse, feed: str) -> str:
    return wh.path(f"undeclared/{feed}")


def stage_undeclared(wh: Warehouse, lines: DataFrame, batch_id: int = 1) -> DataFrame:
    """Stage each feed's data lines under its inferred types, in columns c1, c2 and so on, keep
    refused lines with their text, and return the inferred columns."""
    spark, path = wh.spark, new_work_dir(wh.spark, "undeclared")
    classified(lines).write.parquet(f"{path}/lines")
    rows = spark.read.parquet(f"{path}/lines")
    inferred_columns(rows).write.parquet(f"{path}/columns")
    columns = spark.read.parquet(f"{path}/columns")
    types: dict[str, list[str]] = {}
    for c in columns.orderBy("feed", "position").collect():  # one row per column of a feed
        types.setdefault(c.feed, []).append(c.inferred_type)
    for feed, kinds in types.items():
        values = [F.get("fields", F.lit(i)).try_cast(kind).alias(f"c{i + 1}") for i, kind in enumerate(kinds)]
        rows.where((F.col("feed") == feed) & (F.col("kind") == "data")).select(*LINEAGE, *values).write.mode(
            "overwrite").parquet(staging_path(wh, feed))
    attempt = wh.new_attempt()
    refused = rows.where("kind = 'refused'").withColumn("reason", F.lit("field_count"))
    wh.write("bad_lines", refused, batch_id, attempt)
    files = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in ("kind", "feed", "name")]))
    _commit(wh, batch_id, attempt, [], files)
    return columns
