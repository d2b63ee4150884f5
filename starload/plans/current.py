"""One current row per payment, kept up to date batch by batch.

Feeds send payments again: whole files, corrected rows, plain repeats. The table
``current_payments`` has, for each batch, the latest row of every payment id that the batch
holds and how many valid rows it saw. Such parts merge in any order, so a batch costs what it
brings and never rewrites the table; readers merge the parts of an id. Once ``FOLD_AFTER``
parts have piled up, the next batch writes the merged table anew and replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import cut_to_width, parse_int_date
from starload.model import LINEAGE, PAYMENTS
from starload.operators.quality import flag, is_valid
from starload.plans.feed_reports import repeated_ids
from starload.plans.star import _commit, amount_decimal, as_amount
from starload.plans.warehouse import Warehouse

TABLE = "current_payments"
FOLD_AFTER = 16
COLUMNS = [*PAYMENTS.column_names, *(c for c, _ in LINEAGE)]
# The latest arrival wins; of several rows that arrived then, the greatest by these columns
ORDER = ["arrived_at", *(c for c in COLUMNS if c not in (PAYMENTS.id_column, "arrived_at"))]


def _alone_and_repeated(rows: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose payment id is not among the repeated ones, and those whose id is. Most
    payments are sent once: their rows need no comparison, and so need not be moved."""
    same = F.col(PAYMENTS.id_column).eqNullSafe(F.col("_id"))
    return rows.join(repeated, same, "left_anti"), rows.join(repeated, same, "left_semi")


def _latest(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The greatest row of each payment, and rows seen. Parts of an id are merged within each
    task first, so an id that fills much of a feed does not land in one task."""
    alone, several = _alone_and_repeated(rows.select(*COLUMNS, "rows_seen"), repeated)
    return alone.unionByName(several.groupBy(PAYMENTS.id_column).agg(
        F.max(F.struct(*ORDER)).alias("row"), F.sum("rows_seen").alias("rows_seen")).select(
        PAYMENTS.id_column, *(F.col("row")[c].alias(c) for c in COLUMNS[1:]), "rows_seen"))


def latest_rows(payments: DataFrame) -> DataFrame:
    """The current row of every payment among the valid rows given."""
    valid = flag(payments, PAYMENTS).where(is_valid())
    return _latest(valid.withColumn("rows_seen", F.lit(1).cast("long")), repeated_ids(payments))


def current_payments(wh: Warehouse) -> DataFrame:
    """One row per payment id over all committed batches, with the number of rows seen."""
    rows = wh.read(TABLE)
    return _latest(rows, repeated_ids(rows))


def update_current(wh: Warehouse, payments: DataFrame, batch_id: int, fold_after: int = FOLD_AFTER) -> None:
    """Bring a batch of payments into the table. A committed batch changes nothing."""
    if wh.is_committed(batch_id):
        return
    attempt = wh.new_attempt()
    rows = latest_rows(payments)
    parts = wh.read(TABLE).select("batch_id").distinct().count()
    if parts >= fold_after:
        # at least half of the parts are new since the last time, so this stays cheap on average
        rows = wh.read(TABLE).select(*COLUMNS, "rows_seen").unionByName(rows)
        rows = _latest(rows, repeated_ids(rows))
        wh.reset([TABLE], batch_id, attempt)
    wh.write(TABLE, rows, batch_id, attempt)
    files = wh.spark.createDataFrame([], "kind string, feed string, name string")
    _commit(wh, batch_id, attempt, [{"kind": "table", "name": TABLE}], files)


def close_of_month(date: Column) -> Column:
    """The instant at which a date's month closes: the eighth of the next month, 00:00 UTC."""
    first = F.add_months(F.trunc(date, "month"), 1)
    return F.timestamp_seconds((F.unix_date(first).cast("long") + 7) * 86_400)


def restated_month_totals(payments: DataFrame) -> DataFrame:
    """Each month's payments and amount as they stood when it closed, and as they stand now.

    A version of a payment is current from its arrival to that of the next one. So the row
    that arrived next tells whether a version was the current one at its own month's close,
    and one pass over the payments gives both totals.
    """
    valid = flag(payments, PAYMENTS).where(is_valid())
    alone, several = _alone_and_repeated(valid, repeated_ids(payments))
    # of the rows that arrive at one instant only the greatest is ever current
    versions = several.groupBy(PAYMENTS.id_column, "arrived_at").agg(F.max(F.struct(*ORDER)).alias("row"))
    following = F.lead("arrived_at").over(Window.partitionBy(PAYMENTS.id_column).orderBy("arrived_at"))
    values = ["payment_date", "amount", "currency_code"]
    versions = versions.select("arrived_at", following.alias("following"), *(f"row.{c}" for c in values)).unionByName(
        alone.select("arrived_at", F.lit(None).cast("timestamp").alias("following"), *values))
    rows = versions.select("arrived_at", "following", parse_int_date("payment_date").alias("fecha"), "amount",
                           cut_to_width("currency_code", PAYMENTS.widths["currency_code"]).alias("currency_code"))
    close = close_of_month(F.col("fecha"))
    sets = rows.where(F.col("fecha").isNotNull()).select(
        F.year("fecha").cast("long").alias("anio"), F.month("fecha").cast("long").alias("mes"), "currency_code",
        amount_decimal().alias("amount"), F.col("following").isNull().alias("now"),
        ((F.col("arrived_at") < close) & F.coalesce(F.col("following") >= close, F.lit(True))).alias("then"))

    def total(which: str) -> Column:
        return F.coalesce(as_amount(F.sum(F.when(F.col(which), F.col("amount")))), F.lit(0).cast("decimal(18,2)"))

    return sets.where("now or then").groupBy("anio", "mes", "currency_code").agg(
        F.count_if("then").alias("payments_at_close"), F.count_if("now").alias("payments_now"),
        total("then").alias("amount_at_close"), total("now").alias("amount_now"))
