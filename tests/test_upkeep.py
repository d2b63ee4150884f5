"""Jobs that keep a warehouse in order: against statements, in odd orders, and stopped midway."""

import datetime
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.model import FEEDS
from starload.plans import current, disputes, legacy, replay
from starload.plans.star import load_batch
from starload.plans.warehouse import Warehouse
from starload.session import new_work_dir
from starload.sources.feeds import read_feeds
from starload.sql import upkeep as S
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


def warehouse(spark):
    return Warehouse(spark, new_work_dir(spark, "test-warehouse"))


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", ["restated_month_totals", "legacy_star_repair", "quarantine_replay"])
def test_matches_statement(spark, tables, name):
    assert_same(getattr(jobs, name)(spark, tables), tables, S.BY_QUERY[name])


# -- current payments --------------------------------------------------------------


def test_current_payments_in_any_batches_and_order(spark, tables):
    payments, _ = read_feeds(spark, tables)
    part = F.pmod(F.xxhash64(*payments.columns), F.lit(5))
    wh = warehouse(spark)
    for batch, k in enumerate((3, 0, 4, 1, 2), 1):
        current.update_current(wh, payments.where(part == k), batch, fold_after=2)
        current.update_current(wh, payments, batch, fold_after=2)  # committed already
    assert_same(current.current_payments(wh), tables, S.CURRENT_PAYMENTS)
    assert wh.read(current.TABLE).select("batch_id").distinct().count() <= 2


def test_a_stopped_update_is_not_seen(spark, small):
    payments, _ = read_feeds(spark, small)
    wh = warehouse(spark)
    current.update_current(wh, payments, 1)
    attempt = wh.new_attempt()
    wh.reset([current.TABLE], 2, attempt)
    wh.write(current.TABLE, current.latest_rows(payments.limit(10)), 2, attempt)
    assert_same(current.current_payments(wh), small, S.CURRENT_PAYMENTS)


# -- staging and compaction --------------------------------------------------------


@pytest.fixture(scope="module")
def months(spark, small):
    """Both feeds' rows that arrived in three months of 2021."""
    return [[df.where(F.date_trunc("month", "arrived_at") == F.lit(f"2021-0{m}-01").cast("timestamp")) for df in
             read_feeds(spark, small)] for m in (2, 3, 4)]


def test_staging_keeps_one_generation_across_runs(spark, months):
    root = new_work_dir(spark, "runs")
    for k, feeds in enumerate(months, 1):
        wh = Warehouse(spark, root)  # as each run of a schedule makes its own
        load_batch(wh, *feeds, k, on_violation="quarantine")
        assert wh.staged_batches("stg_payments") == [k]
    assert wh.processed("stg_payments").count() == months[2][0].count() and not wh.pending("stg_payments").count()


def test_compacted_warehouse_matches_statement(spark, small):
    assert_same(jobs.compact_warehouse(spark, small), small, S.COMPACT_WAREHOUSE)


# -- a loaded star: replay and links --------------------------------------------------


def test_replay_moves_rows_once(spark, tables):
    wh = jobs.loaded_star(spark, tables)
    before, kept = rows(wh.read("fact_payments")), rows(wh.read("quarantine").select("record"))
    batch = replay.replay_quarantine(wh, replay.with_width(FEEDS, "gateway_code", 30))
    status = Counter(r.status for r in replay.replay_report(wh, batch).collect())
    after = rows(wh.read("fact_payments"))
    assert set(before) <= set(after) and len(after) - len(before) == status["loaded"] > 0
    left = rows(wh.read("quarantine").select("record"))
    assert len(left) == status["quarantined"] and not Counter(left) - Counter(kept)  # as they arrived
    new = wh.read("fact_payments").where(F.col("batch_id") == batch)
    assert new.join(wh.read("gateway_dim"), new.gateway_code == F.col("id_gateway"), "left_anti").count() == 0
    assert wh.read("load_audit").where("kind = 'replay'").count() > 0
    assert replay.replay_quarantine(wh, replay.with_width(FEEDS, "gateway_code", 30)) is None
    assert rows(wh.read("fact_payments")) == after and rows(wh.read("quarantine").select("record")) == left


def test_links_match_statement_and_rates_count_once(spark, tables):
    wh = jobs.loaded_star(spark, tables)
    links = disputes.write_links(wh)
    assert_same(links.drop("chargebacks_id", "payment_id"), tables, S.CHARGEBACK_PAYMENT_LINKS)
    assert links.select("chargebacks_id").distinct().count() == wh.read("fact_chargebacks").count()
    rates = spark.read.parquet(wh.path("dispute_rates"))
    linked = links.where("matches > 0").select("chargebacks_id").distinct().count()
    assert rates.agg(F.sum("chargebacks"), F.sum("payments")).first() == (linked, wh.read("fact_payments").count())


def test_links_spread_a_frequent_customer(spark):
    """Half of all rows belong to one customer; no task gets more than its share of them."""
    n = 20_000
    payments = spark.range(n).select(
        F.col("id").alias("payment_id"), F.when(F.col("id") % 2 == 0, "often").otherwise(F.concat(F.lit("c"), "id")).alias("token_customer"),
        (F.col("id") % 300).alias("payment_date"), F.lit(1).alias("currency_code"), (F.col("id") % 977 / 4).alias("amount"))
    sizes = payments.repartition(8, *disputes.SHARED).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert sizes < 1.2 * n / 8
    wh = warehouse(spark)
    for t in ("fact_payments", "fact_chargebacks"):
        wh.create(t)
    plan = disputes.chargeback_payment_links(wh)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(token_customer" in plan and plan.count("CartesianProduct") == 0


# -- feeds without a schema, and a star with repeated dates ---------------------------------


def plain_columns(parsed):
    tokens = set(",NA,N/A,n/a,NULL,null,NaN,nan,-NaN,-nan,None,<NA>,#NA,#N/A,#N/A N/A,1.#IND,-1.#IND,1.#QNAN,-1.#QNAN".split(","))
    out = []
    for feed in {r.feed for r in parsed}:
        lines = [(r.line_no, [None if f in tokens else f for f in r.fields]) for r in parsed if r.feed == feed]
        sizes = Counter(len(f) for _, f in lines)
        width = min(sizes, key=lambda n: (-sizes[n], n))

        def number(v):
            return v is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v) is not None

        data = [f for n, f in lines if len(f) == width and not (n == 1 and all(v is not None and not number(v) for v in f))]
        for i in range(width):
            values = [f[i] for f in data if f[i] is not None]
            numbers = [v for v in values if number(v)]
            whole = all(number(v) and "." not in v and -(2**63) <= int(v) < 2**63 for v in values)
            kind = "string" if not values or len(numbers) < len(values) else "bigint" if whole else "double"
            out.append((feed, i + 1, len(data), len(data) - len(values), len(numbers), kind))
    return sorted(out)


def test_repair_keeps_genuine_repeats_and_runs_twice(spark):
    day = datetime.date(2021, 5, 1)
    dates = spark.createDataFrame([(4, day), (9, day), (7, day), (5, datetime.date(2021, 5, 2)), (6, None), (8, None)],
                                  "id_tiempo long, fecha date")
    genuine = [(1, "a"), (1, "a"), (2, "a")]
    fact = spark.createDataFrame([(*r, k) for r in genuine for k in (4, 7, 9)] + [(3, "b", 5), (4, "b", 9)],
                                 "payment_id long, file_name string, id_tiempo long")
    path = new_work_dir(spark, "repair")
    got = legacy.repair_star(fact, dates, path)
    want = [(1, "a", 4), (1, "a", 4), (2, "a", 4), (3, "b", 5), (4, "b", 4)]
    assert sorted(map(tuple, got.collect())) == want
    assert sorted(map(tuple, spark.read.parquet(f"{path}/replaced_keys").collect())) == [(7, 4), (9, 4)]
    left = spark.read.parquet(f"{path}/tiempo_dim")
    assert sorted(r.id_tiempo for r in left.collect()) == [4, 5, 6, 8]
    again = legacy.repair_star(got, left, new_work_dir(spark, "repair"))
    assert sorted(map(tuple, again.collect())) == want


def test_tables_are_stored_compactly(spark):
    wh = Warehouse(spark, new_work_dir(spark, "stored"))
    wh.write_commit(1, wh.new_attempt())
    assert all(".zstd." in f for f in wh.stored("commit_log").inputFiles())


def test_payments_sent_once_are_not_moved(spark, small):
    rows = current.latest_rows(read_feeds(spark, small)[0])
    assert "LeftAnti" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_month_totals_compare_only_payments_sent_again(spark, small):
    totals = current.restated_month_totals(read_feeds(spark, small)[0])
    assert "LeftAnti" in totals._jdf.queryExecution().optimizedPlan().toString()
