"""Reports on one loaded star against their DuckDB statements (keys decoded)."""

import pytest

from starload import jobs
from starload import sql as S
from starload.plans.star import table_counts
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def star(spark, request):
    d = data_dir(request.param)
    return d, jobs.loaded_star(spark, d)


def test_rejects_match_statement(star):
    d, wh = star
    df = wh.read("rejects").select("feed", "source_id", "file_name", "arrived_at", "amount",
                                   "reason")
    assert_same(df, d, S.UNDATED_REJECTS)


def test_replaying_a_committed_batch_changes_nothing(spark, star):
    d, wh = star
    before = sorted(table_counts(wh).collect())
    from starload.plans.star import load_batch
    from starload.sources.feeds import read_feeds

    p, c = read_feeds(spark, d)
    result = load_batch(wh, p, c, 1, on_violation="quarantine")
    assert result.skipped
    assert sorted(table_counts(wh).collect()) == before


def test_fact_keys_are_dense_and_unique(star):
    _, wh = star
    for table, key in (("fact_payments", "payment_id"), ("fact_chargebacks", "chargebacks_id")):
        f = wh.read(table)
        n = f.count()
        agg = f.agg({key: "min"}).first()[0], f.agg({key: "max"}).first()[0]
        assert f.select(key).distinct().count() == n
        assert agg == (1, n)


def test_no_orphan_keys(star):
    from pyspark.sql import functions as F

    _, wh = star
    fp = wh.read("fact_payments")
    checks = [("payment_date", "tiempo_dim", "id_tiempo"), ("currency_code", "divisa_dim",
              "id_currency"), ("gateway_code", "gateway_dim", "id_gateway"),
              ("payment_method", "metodopago_dim", "id_paymentmethod")]
    for col, dim, key in checks:
        keys = wh.read(dim).select(F.col(key).alias(col))
        assert fp.where(F.col(col).isNotNull()).join(keys, col, "left_anti").count() == 0
