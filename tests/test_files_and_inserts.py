"""Feed lines with odd quotes, files that give no rows, and inserts into a used warehouse."""

import datetime

import pytest

from starload.model import CHARGEBACKS, PAYMENTS, staged_schema
from starload.operators import keys
from starload.operators.keys import assign_member_keys, dense_keys
from starload.plans.star import amount_sum, load_batch
from starload.plans.warehouse import Warehouse
from starload.session import new_work_dir
from starload.sources.feeds import empty_feed

# Payment lines made up for these tests
GOOD = "1;BRL;ADYEN;CASH;20220105;token;Y;N;1.5"
SCHEMA = "path string, line_no long, line string, arrived_at timestamp"
DAY = datetime.datetime(2022, 1, 6)


def _warehouse(spark):
    return Warehouse(spark, new_work_dir(spark, "test-warehouse"))


def test_rows_that_differ_in_where_a_null_stands_keep_their_keys(spark):
    rows = [(1, 5, None), (1, None, 5)]
    keys = [
        {(r.b, r.c): r.key for r in dense_keys(
            spark.createDataFrame(x, "a int, b int, c int").coalesce(1), ["a", "b", "c"], "key").collect()}
        for x in (rows, rows[::-1])
    ]
    assert keys[0] == keys[1]


def test_new_members_are_numbered_in_value_order_above_the_old(spark):
    members = "dimension string, code string, fecha date"
    new = spark.createDataFrame([("g", c, None) for c in "zbya"] + [("m", "k", None)], members)
    old = spark.createDataFrame([("g", 7, "a", None)], "dimension string, key long, code string, fecha date")
    got = assign_member_keys(new, old, {"g": ("y",), "m": ()})
    assert {(r.dimension, r.code): r.key for r in got.collect()} == {
        ("g", "y"): 1, ("g", "b"): 8, ("g", "z"): 9, ("m", "k"): 1}


def test_keys_do_not_depend_on_how_many_tasks_number_them(spark, monkeypatch):
    members = "dimension string, code string, fecha date"
    new = spark.createDataFrame([("g", c, None) for c in "zbyac"] + [("m", "k", None), ("m", "j", None)], members)
    old = spark.createDataFrame([("g", 1, "a", None), ("g", 9, "a", None), ("g", 4, None, None)],
                                "dimension string, key long, code string, fecha date")
    got = []
    for few in (keys.FEW_MEMBERS, 0):
        monkeypatch.setattr(keys, "FEW_MEMBERS", few)
        got.append({(r.dimension, r.code): (r.key, r.is_new) for r in keys.member_keys(
            new, old, {"g": ("y", "z"), "m": ()}).collect() if r.code})
    assert got[0] == got[1] == {("g", "a"): (1, False), ("g", "z"): (2, True), ("g", "b"): (10, True), ("g", "c"): (11, True),
                                ("g", "y"): (12, True), ("m", "j"): (1, True), ("m", "k"): (2, True)}
    rows = spark.createDataFrame([(i % 7, None if i % 3 else i) for i in range(50)], "a int, b int")
    one, four = ([tuple(r) for r in dense_keys(rows, ["a", "b"], "n", base=5, partitions=n).orderBy("n").collect()] for n in (1, 4))
    assert one == four and [r[-1] for r in one] == list(range(6, 56))


def test_a_small_batch_takes_few_jobs(spark):
    """Frequent loads are mostly small: what they cost is their number of jobs."""
    day = datetime.datetime(2021, 5, 1)
    wh, jobs = _warehouse(spark), []
    for k in (1, 2):
        # made-up payments
        rows = [(i, "BRL", "ADYEN", "PIX", 20210500 + k, f"t{i}", "Y", "N", 1.5, f"{k}.csv", day) for i in range(9)]
        load_batch(wh, spark.createDataFrame(rows, staged_schema(PAYMENTS)), empty_feed(spark, CHARGEBACKS), k)
        jobs.append(max(spark.sparkContext.statusTracker().getJobIdsForGroup()))
    assert jobs[1] - jobs[0] < 45
    assert sorted(r.payment_id for r in wh.read("fact_payments").collect()) == list(range(1, 19))


def test_a_total_that_does_not_fit_is_an_error(spark):
    big = spark.createDataFrame([(9e15,), (9e15,)], "amount double")
    with pytest.raises(Exception, match="does not fit"):
        big.agg(amount_sum()).collect()
    assert big.limit(0).agg(amount_sum()).first()[0] is None
