"""Merges the small files that frequent loads leave behind.

Every batch adds a few files to each table. ``compact`` copies the rows of all batches that
still have files of their own into a new merged folder, in files of a useful size, and then
records which batches it holds. That record is the commit: readers see a batch's rows in its
own files before it and in the merged folder after it, never in both. Only then are the
small files dropped. Folders merged earlier stay as they are, so no row is copied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.model import FACTS, STAR_TABLES
from starload.plans.star import amount_sum, together
from starload.plans.warehouse import MERGEABLE, MERGES, Warehouse

FILE_BYTES = 128 << 20
BATCH = ["batch_id", "attempt"]


def data_files(wh: Warehouse, table: str) -> tuple[int, int]:
    """Number and total size of the data files in a table's own and merged folders."""
    n = size = 0
    for folder in (wh.path(table), wh.merged_path(table)):
        path, fs = wh._fs_path(folder)
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                f = files.next()
                if f.getPath().getName().startswith("part-"):
                    n, size = n + 1, size + f.getLen()
    return n, size


def _drop_merged(wh: Warehouse, table: str) -> None:
    """Write a table's own folder anew without the batches that a merged folder holds."""
    if wh.stored(table).join(wh.merges().where(F.col("table_name") == table), BATCH, "left_semi").isEmpty():
        return
    empty = wh.spark.createDataFrame([], wh.schema(table))
    empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(
        wh.path(table))


def compact(wh: Warehouse, tables: tuple[str, ...] = MERGEABLE, file_bytes: int = FILE_BYTES) -> None:
    """Merge the tables' small files. Readers that opened a table earlier must open it anew.

    Run between loads, like any writer. If it stops before its record is written, the copies
    are never read; if it stops after, the next run drops the small files that are left.
    """
    merge_id = uuid.uuid4().hex
    commits = wh.commits_now()

    def merge(table: str) -> bool:
        rows = wh.stored(table).join(commits, BATCH, "left_semi")
        if wh.exists("merges"):
            rows = rows.join(wh.merges().where(F.col("table_name") == table), BATCH, "left_anti")
        if rows.isEmpty():
            return False
        path, fs = wh._fs_path(wh.path(table))
        files = 1 + fs.getContentSummary(path).getLength() // file_bytes
        rows.select(*wh.schema(table).fieldNames()).coalesce(int(files)).write.parquet(
            f"{wh.merged_path(table)}/merge_id={merge_id}")
        return True

    there = [table for table in tables if wh.exists(table)]
    copied = [table for table, some in together({t: lambda t=t: merge(t) for t in there}).items() if some]
    if not copied:
        return
    names = wh.spark.createDataFrame([(t, merge_id) for t in copied], "table_name string, merge_id string")
    held = names.crossJoin(commits)
    if wh.exists("merges"):
        held = held.join(wh.merges(), ["table_name", *BATCH], "left_anti")
    held.select(*MERGES.fieldNames()).coalesce(1).write.mode("append").parquet(wh.path("merges"))
    together({t: lambda t=t: _drop_merged(wh, t) for t in there})


def rows_by_batch(wh: Warehouse) -> DataFrame:
    """Rows and amount of each star table per batch, as any reader finds them."""
    facts = {f.table for f in FACTS}
    out = None
    for table in STAR_TABLES:
        amount = amount_sum() if table in facts else F.first(F.lit(None).cast("decimal(18,2)"))
        part = wh.read(table).groupBy(F.lit(table).alias("table_name"), "batch_id").agg(
            F.count(F.lit(1)).alias("row_count"), amount.alias("amount_total"))
        out = part if out is None else out.unionByName(part)
    return out
