"""The cube, the customer dimension and dispute vintages, from one load and from several."""

import pytest
from pyspark.sql import functions as F

from starload.plans import cube
from starload.plans.compact import compact
from starload.plans.customers import KEY, TABLE, customers
from starload.plans.star import load_batch
from starload.plans.warehouse import Warehouse
from starload.session import new_work_dir
from starload.sources.feeds import read_feeds
from starload.sql import analysis as S
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(spark, request):
    """A star loaded in two parts that share customers, its cube updated after each, and the
    keys that customers had after the first."""
    d = data_dir(request.param)
    feeds = read_feeds(spark, d)
    wh = Warehouse(spark, new_work_dir(spark, "two-loads"))
    keys = {}
    for batch in (1, 2):
        part = [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == batch - 1) for df in feeds]
        for _ in range(2):  # the second time changes nothing
            load_batch(wh, *part, batch, on_violation="quarantine", customers=True)
            cube.update_cube(wh)
        keys = keys or {r.token_customer: r[KEY] for r in customers(wh).collect()}
    return d, wh, keys


def test_cube_after_two_loads(loaded):
    d, wh, _ = loaded
    assert wh.staged_batches(cube.TABLE) == [1, 2]
    assert_same(cube.payments_cube(wh), d, S.PAYMENTS_CUBE)


def test_customers_keep_their_keys(loaded):
    d, wh, before = loaded
    assert_same(customers(wh).drop(KEY), d, S.CUSTOMERS)
    now = {r.token_customer: r[KEY] for r in customers(wh).collect()}
    assert before.items() <= now.items() and len(before) < len(now)
    assert sorted(now.values()) == list(range(1, len(now) + 1))


def test_facts_hold_the_key_of_their_customer(loaded):
    _, wh, _ = loaded
    members = customers(wh).select(KEY, F.col("token_customer").alias("member"))
    for fact in ("fact_payments", "fact_chargebacks"):
        rows = wh.read(fact).join(members, KEY, "left")
        assert rows.where(~F.col("member").eqNullSafe(F.col("token_customer"))).isEmpty()


def test_customers_start_with_the_first_load_only(spark, small):
    feeds = [df.limit(5) for df in read_feeds(spark, small)]
    wh = Warehouse(spark, new_work_dir(spark, "no-customers"))
    load_batch(wh, *feeds, 1, on_violation="quarantine")
    with pytest.raises(ValueError, match="first batch"):
        load_batch(wh, *feeds, 2, on_violation="quarantine", customers=True)
    assert not wh.exists(TABLE)


def test_compaction_keeps_customers(loaded):
    _, wh, _ = loaded
    before = sorted(map(str, customers(wh).collect()))
    compact(wh)
    assert sorted(map(str, customers(Warehouse(wh.spark, wh.root)).collect())) == before


def test_cube_moves_each_row_once_for_all_levels(spark):
    columns = "currency_code string, anio long, mes long, gateway_code string, payment_method string, " \
              "token_customer string, amount double"
    rows = [("BRL", 2021, m, None, "CARD", t, 1.5) for m in (1, 2) for t in ("a", "b", None)]
    part = cube.cube_part(spark.createDataFrame(rows, columns))
    total = part.where("period_level = 'all' and all_gateways and all_methods").first()
    assert (total.payments, total.customers, str(total.amount_total)) == (6, 2, "9.00")
    assert part.where("period_level = 'month' and not all_gateways and gateway_code is null").count() == 4
    # each row stands for a customer until the last shuffle; no shuffle carries a row per level and customer
    plan = part._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "token_customer" in line]
    assert len(moved) == 2 and not any("period_level" in line for line in moved)
