"""Physical plans: no Python evaluation, no pair-producing joins, lookups broadcast,
columns pruned at the scan."""

import pytest

from starload import jobs
from starload.sources.feeds import read_feeds

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, small):
    return jobs.loaded_star(spark, small)


def test_fact_lookups_are_broadcast_hash_joins(spark, small):
    from pyspark.sql import functions as F

    from starload.model import CODE_DIMENSIONS, PAYMENTS
    from starload.operators.dimensions import member_candidates
    from starload.operators.facts import Lookups, payment_fact_rows
    from starload.operators.keys import assign_member_keys
    from starload.operators.quality import cut_widths, flag, is_valid

    p, c = read_feeds(spark, small)
    vp = cut_widths(flag(p, PAYMENTS).where(is_valid()), PAYMENTS)
    from starload.model import CHARGEBACKS

    vc = cut_widths(flag(c, CHARGEBACKS).where(is_valid()), CHARGEBACKS)
    empty = spark.createDataFrame([], "dimension string, key long, code string, fecha date")
    new = assign_member_keys(member_candidates(vp, vc), empty,
                             {d.member: d.reserved for d in CODE_DIMENSIONS})
    rows = payment_fact_rows(vp.where(F.col("payment_date").isNotNull()), Lookups(new))
    text = plan(rows)
    assert text.count("BroadcastHashJoin") == 4
    assert "Exchange hashpartitioning" not in text
    assert not any(f in text for f in FORBIDDEN)


def test_projection_reaches_the_scan(spark, small):
    df = jobs.filter_not_null(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payment_id:bigint,currency_code:string,gateway_code:string>" in text \
        or "struct<payment_id:bigint,currency_code:string,gateway_code:string>" in text
    assert "IsNotNull(gateway_code)" in text
