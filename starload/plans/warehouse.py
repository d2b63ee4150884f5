"""The warehouse on storage: path-based Parquet tables with a commit log.

Every table is partitioned by ``batch_id`` and every row carries the ``attempt``
that wrote it. A batch becomes visible only when its commit row lands in the
audit table, which is written last. Readers keep rows of committed
(batch_id, attempt) pairs, so a failed attempt's files are never read, and a
retry under the same batch id writes with dynamic partition overwrite, which
replaces what the failed attempt left. A committed batch is never loaded again,
so replaying a batch changes nothing. One writer per warehouse.

Two small tables let committed rows give way to others without being touched. A row in
``resets`` says that a batch holds a whole table anew: readers then pass over the rows of
earlier batches, from the moment that batch commits. A row in ``merges`` says that a batch's
rows of a table now stand in a merged folder, where few large files hold many batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.model import (
    CHARGEBACKS,
    FACT_CHARGEBACKS,
    FACT_PAYMENTS,
    PAYMENTS,
    STAR_TABLES,
    staged_schema,
    struct,
)
from starload.session import STORED, new_work_dir

LONG, STRING, DOUBLE, TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()
AMOUNT = T.DecimalType(18, 2)

VIOLATION = T.ArrayType(
    T.StructType([T.StructField("column_name", STRING), T.StructField("rule", STRING)])
)

QUARANTINE = struct(
    ("feed", STRING), ("source_id", LONG), ("file_name", STRING), ("arrived_at", TS),
    ("amount", DOUBLE), ("violations", VIOLATION), ("record", STRING),
)
REJECTS = struct(
    ("feed", STRING), ("source_id", LONG), ("file_name", STRING), ("arrived_at", TS),
    ("amount", DOUBLE), ("reason", STRING), ("record", STRING),
)
BAD_LINES = struct(
    ("path", STRING), ("line_no", LONG), ("arrived_at", TS), ("feed", STRING),
    ("reason", STRING), ("line", STRING),
)
AUDIT = struct(
    ("kind", STRING), ("feed", STRING), ("name", STRING), ("rows_read", LONG),
    ("rows_loaded", LONG), ("row_count", LONG), ("amount_total", AMOUNT),
    ("key_high", LONG), ("seconds", DOUBLE), ("arrived_at", TS), ("recorded_at", TS),
)


def _as_stored(schema: T.StructType) -> T.StructType:
    """A fact with its source file and, where the warehouse keeps customers, their key."""
    return T.StructType([*schema.fields, T.StructField("file_name", STRING), T.StructField("id_customer", LONG)])


def _with_violations(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("violations", VIOLATION)])


TABLES: dict[str, T.StructType] = {
    **STAR_TABLES,
    FACT_PAYMENTS.table: _as_stored(FACT_PAYMENTS.schema),
    FACT_CHARGEBACKS.table: _as_stored(FACT_CHARGEBACKS.schema),
    PAYMENTS.staging_table: _with_violations(staged_schema(PAYMENTS)),
    CHARGEBACKS.staging_table: _with_violations(staged_schema(CHARGEBACKS)),
    "quarantine": QUARANTINE,
    "rejects": REJECTS,
    "bad_lines": BAD_LINES,
    "load_audit": AUDIT,
    "commit_log": struct(("committed_at", TS)),
    "resets": struct(("table_name", STRING)),
    "current_payments": struct(*((f.name, f.dataType) for f in staged_schema(PAYMENTS)), ("rows_seen", LONG)),
    "customer_dim": struct(
        ("id_customer", LONG), ("token_customer", STRING), ("first_date", T.DateType()),
        ("last_date", T.DateType()), ("payments", LONG), ("chargebacks", LONG),
    ),
    "merged_codes": struct(
        ("dimension", STRING), ("key", LONG), ("code", STRING), ("kept_code", STRING),
        ("kept_key", LONG), ("fact_rows", LONG),
    ),
    "payments_cube": struct(
        ("currency_code", STRING), ("period_level", STRING), ("anio", LONG), ("mes", LONG),
        ("all_gateways", T.BooleanType()), ("gateway_code", STRING), ("all_methods", T.BooleanType()),
        ("payment_method", STRING), ("payments", LONG), ("customers", LONG), ("amount_total", AMOUNT),
    ),
    "daily_totals": struct(
        ("fecha", T.DateType()), ("currency_code", STRING), ("payments", LONG),
        ("amount_total", AMOUNT),
    ),
    "staged_counts": struct(
        ("feed", STRING), ("arrival_hour", TS), ("files", LONG), ("row_count", LONG),
    ),
}

STAGED_FEEDS = {PAYMENTS.staging_table: PAYMENTS, CHARGEBACKS.staging_table: CHARGEBACKS}

# Tables of which a batch may hold a new version
RESETTABLE = (*STAR_TABLES, "quarantine", "current_payments", "payments_cube")
# Tables whose small files can be merged: all that keep the rows of every batch
MERGEABLE = (*STAR_TABLES, "customer_dim", "quarantine", "rejects", "bad_lines", "load_audit", "commit_log")
MERGES = struct(("table_name", STRING), ("merge_id", STRING), ("batch_id", LONG), ("attempt", STRING))

BATCH_COLUMNS = (T.StructField("attempt", STRING), T.StructField("batch_id", LONG))


class Warehouse:
    """A star warehouse rooted at ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- storage ---------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs_path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(p)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, table: str) -> bool:
        path, fs = self._fs_path(self.path(table))
        return bool(fs.exists(path))

    def schema(self, table: str) -> T.StructType:
        return T.StructType([*TABLES[table].fields, *BATCH_COLUMNS])

    def create(self, table: str) -> bool:
        """Create the table with its declared schema when absent; True if created."""
        if self.exists(table):
            return False
        # an empty folder is an empty table: readers always apply the declared schema
        path, fs = self._fs_path(self.path(table))
        fs.mkdirs(path)
        return True

    def stored(self, table: str) -> DataFrame:
        """The rows in a table's own folder."""
        if not self.exists(table):
            return self.spark.createDataFrame([], self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))

    def read_all(self, table: str) -> DataFrame:
        """Every row on storage, committed or not, wherever it stands."""
        rows = self.stored(table)
        if table not in MERGEABLE or not self.exists("merges"):
            return rows
        merges = self.merges().where(F.col("table_name") == table).drop("table_name")
        batch = ["batch_id", "attempt"]
        merged = self.spark.read.schema(
            T.StructType([*self.schema(table).fields, T.StructField("merge_id", STRING)])
        ).parquet(self.merged_path(table)) if self.exists(f"merged/{table}") else None
        rows = rows.join(merges.select(*batch), batch, "left_anti").select(*rows.columns)
        if merged is None:
            return rows
        return rows.unionByName(
            merged.join(merges, ["merge_id", *batch], "left_semi").select(*rows.columns))

    def merges(self) -> DataFrame:
        """(table_name, merge_id, batch_id, attempt) of the rows that merged folders hold."""
        return self.spark.read.schema(MERGES).parquet(self.path("merges"))

    def merged_path(self, table: str) -> str:
        return self.path(f"merged/{table}")

    def write(self, table: str, df: DataFrame, batch_id: int, attempt: str,
              only_generation: bool = False) -> None:
        """Write ``df`` as the rows of one batch, replacing that batch's partition, or with
        ``only_generation`` all that the table held."""
        cols = TABLES[table].fieldNames()
        if table in STAGED_FEEDS and "violations" not in df.columns:
            from starload.operators.quality import flag

            # rules are evaluated once, as rows are staged, and kept with them
            df = flag(df, STAGED_FEEDS[table])
        out = df.select(*cols).withColumn("attempt", F.lit(attempt))
        if only_generation:
            out.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").options(
                **STORED, partitionOverwriteMode="static").partitionBy("batch_id").parquet(self.path(table))
        else:
            # all rows are of one partition: written to its folder, they need no sorting into any
            out.write.mode("overwrite").options(**STORED).parquet(f"{self.path(table)}/batch_id={batch_id}")

    def reset(self, tables: list[str], batch_id: int, attempt: str) -> None:
        """Have the batch's rows of ``tables`` replace all earlier ones once it commits."""
        names = self.spark.createDataFrame([(t,) for t in tables], TABLES["resets"])
        self.write("resets", names, batch_id, attempt)

    # -- commit log ------------------------------------------------------------
    def commits(self) -> DataFrame:
        """(batch_id, attempt) of committed batches: one row per batch. The log is its
        own table, one row per batch, so readers never scan the audit rows."""
        return self.read_all("commit_log").select("batch_id", "attempt")

    def commits_now(self) -> DataFrame:
        """The committed batches of this moment as a small local table, for a caller that reads
        several tables against them: the log is then read once."""
        return self.spark.createDataFrame(self.commits().toArrow())

    def write_commit(self, batch_id: int, attempt: str) -> None:
        """Make a batch visible: written after every other table of the batch."""
        row = self.spark.range(0, 1, numPartitions=1).select(F.current_timestamp().alias("committed_at"))
        self.write("commit_log", row, batch_id, attempt)

    def committed_batches(self) -> list[int]:
        return sorted(r.batch_id for r in self.commits().select("batch_id").collect())

    def last_batch(self) -> int | None:
        v = self.commits().agg(F.max("batch_id")).first()[0]
        return None if v is None else int(v)

    def is_committed(self, batch_id: int) -> bool:
        return self.commits().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def read(self, table: str, upto: int | None = None, commits: DataFrame | None = None) -> DataFrame:
        """Committed rows of a table, optionally only of batches up to ``upto``, or of those
        that ``commits_now`` gave.

        The commit log has one row per batch; Spark broadcasts it from its file
        statistics while it stays under the broadcast threshold, which also lets
        it prune the batch partitions the log does not name.
        """
        commits = self.commits() if commits is None else commits
        if upto is not None:
            commits = commits.where(F.col("batch_id") <= upto)
        rows = self.read_all(table)
        if table in RESETTABLE and self.exists("resets"):
            resets = self.stored("resets").where(F.col("table_name") == table)
            since = resets.join(commits, ["batch_id", "attempt"], "left_semi").agg(F.max("batch_id")).first()[0]
            if since is not None:
                rows = rows.where(F.col("batch_id") >= since)
        return rows.join(commits, ["batch_id", "attempt"], "left_semi")

    def key_high(self, table: str) -> int:
        """Largest surrogate key handed out for a table by committed batches."""
        return self.key_highs([table])[table]

    def key_highs(self, tables: list[str], commits: DataFrame | None = None) -> dict[str, int]:
        """The same for several tables, 0 for one without a key."""
        audit = self.read("load_audit", commits=commits).where(
            (F.col("kind") == "table") & F.col("name").isin(*tables))
        high = audit.agg(*[F.max(F.when(F.col("name") == t, F.col("key_high"))) for t in tables]).first()
        return {t: int(v or 0) for t, v in zip(tables, high)}

    def new_attempt(self) -> str:
        return uuid.uuid4().hex

    # -- staging views ---------------------------------------------------------
    def pending(self, staging_table: str) -> DataFrame:
        """Staged rows whose batch has not been committed yet (latest write only)."""
        committed = self.commits().select("batch_id")
        return self.read_all(staging_table).join(committed, "batch_id", "left_anti")

    def processed(self, staging_table: str) -> DataFrame:
        """Staged rows of the last committed load: the one processed generation kept."""
        committed = set(self.committed_batches())
        last = max((b for t in STAGED_FEEDS for b in self.staged_batches(t) if b in committed), default=None)
        if last is None:
            return self.spark.createDataFrame([], self.schema(staging_table))
        return self.read(staging_table).where(F.col("batch_id") == last)

    def staged_batches(self, staging_table: str) -> list[int]:
        """Batches that a staging table holds on storage."""
        path, fs = self._fs_path(self.path(staging_table))
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.split("=")[1]) for n in names if n.startswith("batch_id="))

    def retire_staging(self) -> None:
        """Leave only the last committed batch, and any not committed yet, in staging.

        Earlier batches go whichever run staged them. What stays is copied aside first, so
        that the table can be written anew; a table with nothing to retire is not touched.
        """
        last = self.last_batch()
        if last is None:
            return
        for table in STAGED_FEEDS:
            if not any(b < last for b in self.staged_batches(table)):
                continue
            aside = new_work_dir(self.spark, "staging-kept")
            self.stored(table).where(F.col("batch_id") >= last).write.parquet(aside)
            kept = self.spark.read.schema(self.schema(table)).parquet(aside)
            kept.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
                "batch_id").parquet(self.path(table))
