"""Which periodic triggers have work: a run loads only when some file arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trigger_decisions(feeds: Sequence[DataFrame], first: str, last: str,
                      every_seconds: int) -> DataFrame:
    """Per trigger slot from ``first`` to ``last`` (inclusive, ISO instants): the rows of
    all feeds that arrived within [slot, slot + interval) and whether the slot loads.

    Rows are bucketed by arithmetic on the arrival instant and counted with a
    grouped aggregate; the slot calendar, one row per trigger, is joined to those
    counts by slot.
    """
    spark = feeds[0].sparkSession
    start = F.unix_seconds(F.lit(first).cast("timestamp"))
    end = F.unix_seconds(F.lit(last).cast("timestamp"))
    slots = spark.range(1).select(
        F.explode(F.sequence(start, end, F.lit(every_seconds).cast("long"))).alias("slot")
    )
    arrived = None
    for df in feeds:
        part = df.select(
            (F.floor(F.unix_seconds("arrived_at") / every_seconds) * every_seconds)
            .cast("long").alias("slot")
        )
        arrived = part if arrived is None else arrived.unionByName(part)
    counts = arrived.groupBy("slot").agg(F.count(F.lit(1)).alias("rows_staged"))
    return slots.join(counts, "slot", "left").select(
        F.timestamp_seconds("slot").alias("slot_start"),
        F.coalesce("rows_staged", F.lit(0)).cast("long").alias("rows_staged"),
        (F.coalesce("rows_staged", F.lit(0)) > 0).alias("loaded"),
    )
