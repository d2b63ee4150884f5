"""The batch load: stage, transform, validate, load dimensions and facts, commit.

``load_batch`` is the whole run for one batch of both feeds, and is what
a file stream calls from ``foreachBatch``. Its order makes a failure at any point
harmless: staging and star partitions are written under a fresh attempt id, the
audit rows and the commit row go last, and readers see only committed attempts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions import sentinel_default
from starload.model import (
    CHARGEBACKS,
    CODE_DIMENSIONS,
    DIM_DATE,
    FACT_CHARGEBACKS,
    FACT_PAYMENTS,
    FACTS,
    FEEDS,
    PAYMENTS,
    STAR_TABLES,
    CodeDimension,
    DateDimension,
    FactSpec,
    FeedSpec,
)
from starload.operators.dimensions import existing_members, member_candidates, with_date_parts
from starload.operators.facts import Lookups, chargeback_fact_rows, key_order, payment_fact_rows
from starload.operators.keys import dense_keys, max_key, member_keys
from starload.operators.quality import VIOLATIONS, cut_widths, flag, is_valid
from starload.plans import customers as customer_dim
from starload.plans import variants
from starload.plans.warehouse import AMOUNT, Warehouse
from starload.session import new_work_dir


class ViolationError(RuntimeError):
    """A batch holds rows that break a declared rule and violations were set to fail."""


def amount_decimal(c: str = "amount"):
    """An amount as decimal(18,2) for summing; NaN and out-of-range values are null."""
    return F.col(c).try_cast(AMOUNT)


def as_amount(total):
    """A summed amount as decimal(18,2); a total too large for it is an error."""
    too_large = F.raise_error(F.lit("an amount total does not fit decimal(18,2)"))
    return F.coalesce(total.try_cast(AMOUNT), F.when(total.isNotNull(), too_large).cast(AMOUNT))


def amount_sum(c: str = "amount"):
    return as_amount(F.sum(amount_decimal(c)))


@dataclass
class BatchResult:
    batch_id: int
    attempt: str | None
    skipped: bool
    tables: dict[str, tuple[int, object]] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)


def transform_to_cube(wh: Warehouse, chargebacks: DataFrame) -> DataFrame:
    """Create the six star tables when absent; return chargebacks with debit date 0
    replaced by the 19000101 sentinel (null and every other value unchanged)."""
    for table in STAR_TABLES:
        wh.create(table)
    return chargebacks.withColumn("debit_date", sentinel_default("debit_date"))


def _record(feed: FeedSpec) -> F.Column:
    return F.expr(f"to_json(struct({', '.join(feed.column_names)}))")


def quarantine_rows(flagged: DataFrame, feed: FeedSpec) -> DataFrame:
    return flagged.where(~is_valid()).select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.id_column).alias("source_id"),
        "file_name",
        "arrived_at",
        "amount",
        F.col(VIOLATIONS).alias("violations"),
        _record(feed).alias("record"),
    )


def member_rows(new: DataFrame, dim: CodeDimension | DateDimension) -> DataFrame:
    """The table rows of one dimension's new members."""
    rows = new.where(F.col("dimension") == dim.member)
    if isinstance(dim, DateDimension):
        return with_date_parts(rows.select(F.col("key").alias(dim.key), F.col("fecha").alias(dim.value)))
    return rows.select(F.col("key").alias(dim.key), F.col("code").alias(dim.value))


def undated_rows(valid: DataFrame, feed: FeedSpec) -> DataFrame:
    """Valid rows without a payment date: rejected, never failing the batch."""
    return valid.where(F.col("payment_date").isNull()).select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.id_column).alias("source_id"),
        "file_name",
        "arrived_at",
        "amount",
        F.lit("no_payment_date").alias("reason"),
        _record(feed).alias("record"),
    )


def file_audit(flagged: DataFrame, feed: FeedSpec) -> DataFrame:
    """Rows read and rows loaded per file of the batch (one grouped aggregate)."""
    loaded = is_valid() & F.col("payment_date").isNotNull()
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(loaded, F.lit(1))).alias("rows_loaded"),
    ).select(
        F.lit("file").alias("kind"),
        F.lit(feed.name).alias("feed"),
        F.col("file_name").alias("name"),
        "rows_read",
        "rows_loaded",
    )


# Rows per range partition when numbering facts: about 200 MB of fact rows.
ROWS_PER_KEY_PARTITION = 1_000_000
# Fact rows that one task sorts sooner than several can agree on ranges.
ROWS_IN_ONE_TASK = 100_000


def key_partitions(spark, rows: int, rows_each: int = ROWS_PER_KEY_PARTITION) -> int:
    """Partitions for ``rows`` rows, by default fact rows to number: enough that each holds
    about ``rows_each`` rows, never fewer than the session's shuffle partitions."""
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(default, -(-rows // rows_each))


def consumed_rows(consumed: DataFrame) -> DataFrame:
    """Audit rows naming the source files a batch took, each with its arrival."""
    return consumed.select(F.lit("consumed").alias("kind"), "feed", "name", "arrived_at")


class _Timer:
    def __init__(self):
        self.seconds: dict[str, float] = {}

    def stage(self, name: str):
        timer = self

        class _Ctx:
            def __enter__(self):
                self.t0 = time.perf_counter()

            def __exit__(self, *exc):
                timer.seconds[name] = timer.seconds.get(name, 0.0) + time.perf_counter() - self.t0

        return _Ctx()


def _write_observed(wh: Warehouse, table: str, df: DataFrame, batch_id: int, attempt: str,
                    has_amount: bool, only_generation: bool = False) -> tuple[int, object]:
    obs = Observation(f"{table}_{attempt[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if has_amount:
        metrics.append(F.sum(amount_decimal()).alias("amount"))
    wh.write(table, df.observe(obs, *metrics), batch_id, attempt, only_generation)
    got = obs.get
    amount = got.get("amount")
    if amount is not None and abs(amount) >= 10 ** (AMOUNT.precision - AMOUNT.scale):
        raise OverflowError(f"the amount total of {table} does not fit {AMOUNT.simpleString()}")
    return int(got.get("rows", 0) or 0), amount


def together(steps: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Results of steps that do not depend on each other, run side by side: the jobs of a
    small batch are too short to fill a cluster one by one."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        running = {name: pool.submit(step) for name, step in steps.items()}
        return {name: result.result() for name, result in running.items()}


def load_batch(
    wh: Warehouse,
    payments: DataFrame,
    chargebacks: DataFrame,
    batch_id: int,
    *,
    on_violation: str = "fail",
    key_mode: str = "lookup",
    consumed: DataFrame | None = None,
    bad_lines: DataFrame | None = None,
    rules: Sequence[FeedSpec] = FEEDS,
    replaced: Sequence[str] = (),
    file_kind: str = "file",
    customers: bool = False,
) -> BatchResult:
    """Load one batch of both feeds into the warehouse.

    ``payments`` and ``chargebacks`` hold the feed columns plus ``file_name`` and
    ``arrived_at``; an empty DataFrame stands for a missing feed. ``on_violation``
    is ``"fail"`` (raise before any star write) or ``"quarantine"`` (divert the
    rows that break a rule and load the rest). ``key_mode`` ``"lookup"`` joins
    the dimensions; ``"static"`` gives payments the literal code-list keys.
    A batch already committed is skipped, and so is a batch in which neither feed
    has a row. ``consumed`` lists (feed, name, arrived_at) of the source files the batch took and
    ``bad_lines`` the lines refused from them; both are committed with the batch, also
    when no line became a row. Staging holds only the batch being loaded, whichever run
    staged the one before.

    ``rules`` are the feeds' declarations that the rows are held to, the payments' first.
    ``replaced`` names tables whose earlier rows the batch's own replace, and ``file_kind`` the
    kind of the audit rows that count its rows per file.

    ``customers`` starts a customer dimension in a new warehouse; every later load keeps it.
    """
    if on_violation not in ("fail", "quarantine"):
        raise ValueError(f"on_violation must be 'fail' or 'quarantine', not {on_violation!r}")
    if key_mode not in ("lookup", "static"):
        raise ValueError(f"key_mode must be 'lookup' or 'static', not {key_mode!r}")
    if wh.is_committed(batch_id):
        return BatchResult(batch_id, None, skipped=True)
    if not wh.exists(customer_dim.TABLE) and customers:
        if wh.last_batch() is not None:
            raise ValueError("the warehouse holds facts without customers; start them with its first batch")
        wh.create(customer_dim.TABLE)
    attempt = wh.new_attempt()
    scratch = new_work_dir(wh.spark, "batch")
    timer = _Timer()
    tables: dict[str, tuple[int, object]] = {}

    with timer.stage("extract"):
        tables |= together({
            feed.staging_table: lambda feed=feed, df=df: _write_observed(
                wh, feed.staging_table, flag(df, feed), batch_id, attempt, True, only_generation=True)
            for feed, df in zip(rules, (payments, chargebacks))
        } | {"commits": wh.commits_now})
        commits = tables.pop("commits")

        def staged(feed: FeedSpec) -> DataFrame:
            return wh.read_all(feed.staging_table).where(
                (F.col("batch_id") == batch_id) & (F.col("attempt") == attempt)
            )

        stg_p, stg_c = staged(PAYMENTS), staged(CHARGEBACKS)

    if tables[PAYMENTS.staging_table][0] + tables[CHARGEBACKS.staging_table][0] == 0:
        # no row arrived: no transform and no load; files without one are still consumed
        if consumed is not None:
            if bad_lines is not None:
                wh.write("bad_lines", bad_lines, batch_id, attempt)
            _commit(wh, batch_id, attempt, [], consumed_rows(consumed))
        return BatchResult(batch_id, attempt, skipped=True, tables=tables, seconds=timer.seconds)

    with timer.stage("transform"):
        # quarantined rows keep the values they arrived with
        bad = quarantine_rows(stg_p, PAYMENTS).unionByName(quarantine_rows(stg_c, CHARGEBACKS))
        fp, fc = stg_p, transform_to_cube(wh, stg_c)
        if on_violation == "fail" and bad.limit(1).count() > 0:
            raise ViolationError(
                f"batch {batch_id} has rows that break declared rules; "
                "load with on_violation='quarantine' to divert them"
            )
        vp = cut_widths(fp.where(is_valid()), rules[0])
        vc = cut_widths(fc.where(is_valid()), rules[1])
        rejects = undated_rows(vp, PAYMENTS).unionByName(undated_rows(vc, CHARGEBACKS))
        specs = {DIM_DATE.member: DIM_DATE, **{d.member: d for d in CODE_DIMENSIONS}}
        merged = wh.exists(variants.TABLE) and not wh.read(variants.TABLE, commits=commits).isEmpty()

        def existing() -> DataFrame:
            old = existing_members({m: wh.read(d.table, commits=commits) for m, d in specs.items()})
            if merged:  # keys of merged members stay taken
                old = old.unionByName(
                    variants.replaced_keys(wh).select("dimension", "key"), allowMissingColumns=True)
            return old.checkpoint(eager=True)

        def files() -> DataFrame:
            return file_audit(fp, PAYMENTS).unionByName(file_audit(fc, CHARGEBACKS)).withColumn(
                "kind", F.lit(file_kind)).checkpoint(eager=True)

        # all that the staged rows tell by themselves
        steps = {
            "quarantine": lambda: _write_observed(wh, "quarantine", bad, batch_id, attempt, True),
            "rejects": lambda: _write_observed(wh, "rejects", rejects, batch_id, attempt, True),
            "existing": existing,
            "found": lambda: member_candidates(vp, vc).checkpoint(eager=True),
            "bases": lambda: wh.key_highs([spec.table for spec in FACTS], commits),
            "files": files,
        }
        if bad_lines is not None:
            steps["bad_lines"] = lambda: wh.write("bad_lines", bad_lines, batch_id, attempt)
        done = together(steps)
        tables |= {t: done[t] for t in ("quarantine", "rejects")}

    with timer.stage("load"):
        found, code_form = done["found"], None
        if merged:  # spellings of one code share a member here
            found, code_form = variants.one_per_spelling(wh, found, done["existing"]), variants.spelling
        members_now = member_keys(
            found, done["existing"], {d.member: d.reserved for d in CODE_DIMENSIONS},
            scratch=f"{scratch}/members",
        ).checkpoint(eager=True)
        new = members_now.where("is_new")
        grown = {r.dimension for r in new.select("dimension").distinct().collect()}
        tables |= {dim.table: (0, None) for dim in specs.values()}
        lookups = Lookups(members_now, code_form, one_key_each=True)

        dated_p = vp.where(F.col("payment_date").isNotNull())
        dated_c = vc.where(F.col("payment_date").isNotNull())
        bases = done["bases"]
        members = None
        if wh.exists(customer_dim.TABLE):
            part = customer_dim.batch_customers(wh, dated_p, dated_c, f"{scratch}/{customer_dim.TABLE}")
            tables[customer_dim.TABLE] = _write_observed(wh, customer_dim.TABLE, part, batch_id, attempt, False)
            members = wh.stored(customer_dim.TABLE).where((F.col("batch_id") == batch_id) & (F.col("attempt") == attempt))

        def load_fact(spec: FactSpec, dated: DataFrame, rows: DataFrame) -> tuple[int, object]:
            staged_rows = tables[spec.feed.staging_table][0]
            if not staged_rows:
                return 0, None
            if members is None:
                rows = rows.withColumn(customer_dim.KEY, F.lit(None).cast("long"))
            else:
                rows = customer_dim.with_customer_key(rows, members)
            # not more tasks, and files, than can each have half as many rows as one task would take
            tasks = min(key_partitions(wh.spark, staged_rows), 2 * staged_rows // ROWS_IN_ONE_TASK)
            keyed = dense_keys(rows, key_order(spec), spec.key, base=bases[spec.table],
                               partitions=1 if staged_rows <= ROWS_IN_ONE_TASK else tasks,
                               scratch=f"{scratch}/{spec.table}", ids=dated.select(spec.feed.id_column))
            return _write_observed(wh, spec.table, keyed, batch_id, attempt, True)

        tables |= together({
            FACT_PAYMENTS.table: lambda: load_fact(
                FACT_PAYMENTS, dated_p, payment_fact_rows(dated_p, lookups, static=key_mode == "static")),
            FACT_CHARGEBACKS.table: lambda: load_fact(
                FACT_CHARGEBACKS, dated_c, chargeback_fact_rows(dated_c, lookups)),
        } | {
            specs[m].table: lambda dim=specs[m]: _write_observed(
                wh, dim.table, member_rows(new, dim), batch_id, attempt, False)
            for m in specs if m in grown
        })
        key_high = {t: base + tables[t][0] for t, base in bases.items()}
        if members is not None:
            key_high[customer_dim.TABLE] = max(wh.key_high(customer_dim.TABLE), max_key(members, customer_dim.KEY))

    with timer.stage("audit"):
        audit_rows = [
            {"kind": "table", "name": t, "row_count": n,
             "amount_total": amt, "key_high": key_high.get(t)}
            for t, (n, amt) in tables.items()
        ]
        audit_rows += [
            {"kind": "stage", "name": s, "seconds": float(sec)} for s, sec in timer.seconds.items()
        ]
        audited = done["files"]
        if consumed is not None:
            audited = audited.unionByName(consumed_rows(consumed), allowMissingColumns=True)
        if replaced:
            wh.reset(list(replaced), batch_id, attempt)
        _commit(wh, batch_id, attempt, audit_rows, audited)
        # the numbered rows are in the fact tables now
        folder, fs = wh._fs_path(scratch)
        fs.delete(folder, True)
    return BatchResult(batch_id, attempt, skipped=False, tables=tables, seconds=timer.seconds)


def _commit(wh: Warehouse, batch_id: int, attempt: str, rows: list[dict], files: DataFrame):
    from starload.plans.warehouse import AUDIT

    small = wh.spark.createDataFrame(
        [tuple(r.get(f) for f in AUDIT.fieldNames() if f != "recorded_at")
         for r in [*rows, {"kind": "commit", "name": "batch"}]],
        T.StructType([f for f in AUDIT.fields if f.name != "recorded_at"]),
    ).coalesce(1)  # one small file, as every later load reads the audit of all batches
    per_file = files.select(
        *[F.col(f.name) if f.name in files.columns else F.lit(None).cast(f.dataType).alias(f.name)
          for f in AUDIT.fields if f.name != "recorded_at"]
    )
    audit = small.unionByName(per_file).withColumn("recorded_at", F.current_timestamp())
    wh.write("load_audit", audit, batch_id, attempt)
    wh.write_commit(batch_id, attempt)


def table_counts(wh: Warehouse, batch_ids: list[int] | None = None) -> DataFrame:
    """table_name, row_count and amount_total per written table, from the audit rows."""
    names = [*STAR_TABLES, "quarantine", "rejects"]
    audit = wh.read("load_audit").where(
        (F.col("kind") == "table") & F.col("name").isin(*names)
    )
    if batch_ids is not None:
        audit = audit.where(F.col("batch_id").isin(*batch_ids))
    return audit.groupBy(F.col("name").alias("table_name")).agg(
        F.sum("row_count").cast("long").alias("row_count"),
        as_amount(F.sum("amount_total")).alias("amount_total"),
    )
