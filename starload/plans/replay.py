"""Quarantined rows loaded after all, once a rule has been relaxed.

The quarantine table keeps each row as it arrived. A replay is a batch of its own whose
input is that table: rows that pass the new rules load like any others, and the rest is the
quarantine from then on. One commit moves them, so no reader sees a row twice or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.model import FEEDS, FeedSpec
from starload.operators.quality import flag, is_valid
from starload.plans.star import load_batch
from starload.plans.warehouse import Warehouse


def with_width(feeds: Sequence[FeedSpec], column: str, width: int) -> tuple[FeedSpec, ...]:
    """The feeds' declarations with another width for a text column."""
    from dataclasses import replace

    return tuple(replace(f, widths=f.widths | {column: width}) if column in f.widths else f for f in feeds)


def quarantined(wh: Warehouse, feed: FeedSpec) -> DataFrame:
    """The quarantined rows of a feed as they arrived."""
    rows = wh.read("quarantine").where(F.col("feed") == feed.name)
    return rows.select(F.from_json("record", feed.schema).alias("r"), "file_name", "arrived_at").select(
        "r.*", "file_name", "arrived_at")


def replay_quarantine(wh: Warehouse, rules: Sequence[FeedSpec], batch_id: int | None = None) -> int | None:
    """Load the quarantined rows that break none of ``rules`` any more. Returns the batch, or
    None when there is nothing to release; nothing is written then."""
    rows = [flag(quarantined(wh, feed), rule) for feed, rule in zip(FEEDS, rules)]
    if all(df.where(is_valid()).isEmpty() for df in rows):
        return None
    if batch_id is None:
        batch_id = (wh.last_batch() or 0) + 1
    load_batch(wh, *(df.drop("violations") for df in rows), batch_id, on_violation="quarantine", rules=rules,
               replaced=["quarantine"], file_kind="replay")
    return batch_id


def outcome() -> Column:
    """Where a staged row went, from its violations and its payment date."""
    return F.when(~is_valid(), "quarantined").when(F.col("payment_date").isNull(), "rejected").otherwise("loaded")


def replay_report(wh: Warehouse, batch_id: int | None) -> DataFrame:
    """Every row that a replay took up, and where it is now. Without a replay, the quarantine."""
    columns = ["feed", "source_id", "file_name", "arrived_at", "status"]
    if batch_id is None:
        return wh.read("quarantine").withColumn("status", F.lit("quarantined")).select(*columns)
    out = None
    for feed in FEEDS:
        rows = wh.read(feed.staging_table).where(F.col("batch_id") == batch_id).select(
            F.lit(feed.name).alias("feed"), F.col(feed.id_column).alias("source_id"), "file_name", "arrived_at",
            outcome().alias("status"))
        out = rows if out is None else out.unionByName(rows)
    return out
