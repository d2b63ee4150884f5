"""A two-batch load worked out by hand, with every key checked.

The feed rows below are made up for the test; they cover unknown codes, a
currency seen only without a gateway, missing gateway and method, an undated
payment, and zero and missing debit dates.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.model import CHARGEBACKS, PAYMENTS, staged_schema
from starload.plans.star import ViolationError, load_batch
from starload.plans.warehouse import Warehouse
from starload.session import new_work_dir

T0 = dt.datetime(2022, 3, 1, tzinfo=dt.timezone.utc)

BATCH1_PAYMENTS = [
    (1, "BRL", "ADYEN", "CREDIT_CARD", 20220105, "cust_a", "Y", "N", 100.50),
    (2, "ARS", "WALLET", "CASH", 20220106, "cust_b", "N", "Y", 20.00),
    (3, "UYP", None, "TRANSFER", 20220105, "cust_c", "Y", "N", 7.25),
    (4, "COP", "NEW_GATEWAY", "PIX", 20220228, "cust_a", "Y", "N", 300.00),
    (5, "MXN", None, None, 20220106, "cust_d", "N", "Y", 1.00),
    (6, "BRL", "KALA", "BONO", None, "cust_e", "Y", "N", 9.99),
]
BATCH1_CHARGEBACKS = [
    (10, 20220105, 20220120, 20220201, "BRL", "cust_a", 100.50, "Y"),
    (11, 20220105, 20220125, 0, "UYP", "cust_c", 7.25, "N"),
    (12, 20220106, 20220120, None, "ARS", "cust_b", 20.00, "N"),
]
BATCH2_PAYMENTS = [
    (7, "BRL", "ADYEN", "CASH", 20220105, "cust_f", "Y", "N", 5.00),
    (8, "CLP", "WOMPI", "CASH", 20211231, "cust_f", "N", "Y", 6.00),
]


def feed(spark, rows, spec, name):
    return spark.createDataFrame([(*r, name, T0) for r in rows], staged_schema(spec))


@pytest.fixture(scope="module")
def wh(spark):
    w = Warehouse(spark, new_work_dir(spark, "golden"))
    load_batch(w, feed(spark, BATCH1_PAYMENTS, PAYMENTS, "p1.csv"),
               feed(spark, BATCH1_CHARGEBACKS, CHARGEBACKS, "c1.csv"), 1)
    load_batch(w, feed(spark, BATCH2_PAYMENTS, PAYMENTS, "p2.csv"),
               feed(spark, [], CHARGEBACKS, "c2.csv"), 2)
    return w


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_date_dimension(wh):
    got = rows(wh.read("tiempo_dim"), "id_tiempo", "fecha", "batch_id")
    d = dt.date
    assert got == [
        (1, d(1900, 1, 1), 1), (2, d(2022, 1, 5), 1), (3, d(2022, 1, 6), 1),
        (4, d(2022, 1, 20), 1), (5, d(2022, 1, 25), 1), (6, d(2022, 2, 1), 1),
        (7, d(2022, 2, 28), 1), (8, d(2021, 12, 31), 2),
    ]


def test_code_dimensions(wh):
    assert rows(wh.read("divisa_dim"), "id_currency", "currency_code") == [
        (1, "BRL"), (2, "UYP"), (3, "ARS"), (4, "COP"), (5, "CLP")]
    assert rows(wh.read("gateway_dim"), "id_gateway", "gateway_code") == [
        (4, "WOMPI"), (5, "ADYEN"), (6, "KALA"), (8, "WALLET"), (10, "NEW_GATEWAY")]
    assert rows(wh.read("metodopago_dim"), "id_paymentmethod", "payment_method") == [
        (2, "TRANSFER"), (5, "BONO"), (6, "CASH"), (9, "CREDIT_CARD"), (13, "PIX")]


def test_payment_facts(wh):
    got = rows(wh.read("fact_payments"), "payment_id", "source_id", "currency_code",
               "gateway_code", "payment_method", "payment_date", "batch_id")
    assert got == [
        (1, 1, 1, 5, 9, 2, 1), (2, 2, 3, 8, 6, 3, 1), (3, 3, 2, None, 2, 2, 1),
        (4, 4, 4, 10, 13, 7, 1), (5, 5, None, None, None, 3, 1),
        (6, 7, 1, 5, 6, 2, 2), (7, 8, 5, 4, 6, 8, 2),
    ]


def test_chargeback_facts(wh):
    got = rows(wh.read("fact_chargebacks"), "chargebacks_id", "source_id", "payment_date",
               "notification_date", "debit_date", "currency_code")
    assert got == [(1, 10, 2, 4, 6, 1), (2, 11, 2, 5, 1, 2), (3, 12, 3, 4, None, 3)]


def test_undated_payment_is_rejected_not_lost(wh):
    assert rows(wh.read("rejects"), "feed", "source_id", "reason") == [
        ("payments", 6, "no_payment_date")]


def test_static_keys_leave_unknown_codes_null(spark):
    w = Warehouse(spark, new_work_dir(spark, "golden-static"))
    load_batch(w, feed(spark, BATCH1_PAYMENTS, PAYMENTS, "p1.csv"),
               feed(spark, BATCH1_CHARGEBACKS, CHARGEBACKS, "c1.csv"), 1, key_mode="static")
    got = rows(w.read("fact_payments"), "source_id", "currency_code", "gateway_code",
               "payment_method")
    assert got == [(1, 1, 5, 9), (2, 3, 8, 6), (3, 2, None, 2), (4, None, None, None),
                   (5, None, None, None)]


def test_violation_fails_by_default_and_quarantines_on_request(spark):
    # a made-up row with an impossible date and an over-long currency
    bad = BATCH1_PAYMENTS + [(9, "BRLX", "ADYEN", "CASH", 20220230, "cust_z", "Y", "N", 1.0)]
    w = Warehouse(spark, new_work_dir(spark, "golden-bad"))
    with pytest.raises(ViolationError):
        load_batch(w, feed(spark, bad, PAYMENTS, "p.csv"), feed(spark, [], CHARGEBACKS, "c"), 1)
    assert not w.is_committed(1)
    load_batch(w, feed(spark, bad, PAYMENTS, "p.csv"), feed(spark, [], CHARGEBACKS, "c"), 1,
               on_violation="quarantine")
    q = w.read("quarantine").collect()
    assert [r.source_id for r in q] == [9]
    assert sorted(v.rule for v in q[0].violations) == ["date", "length"]
    assert w.read("fact_payments").where(F.col("source_id") == 9).count() == 0


def test_empty_batch_is_skipped_without_commit(spark):
    w = Warehouse(spark, new_work_dir(spark, "golden-empty"))
    result = load_batch(w, feed(spark, [], PAYMENTS, "p"), feed(spark, [], CHARGEBACKS, "c"), 1)
    assert result.skipped
    assert not w.is_committed(1)
    assert w.read("fact_payments").count() == 0
