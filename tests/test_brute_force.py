"""Queries without a fixed statement, checked against plain-Python versions or by the
rules their keys must follow."""

import csv
import io
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.model import CHARGEBACKS, CURRENCY_CODES, GATEWAY_CODES, METHOD_CODES, NULL_TOKENS, PAYMENTS
from tests.compare import duck, norm

TAKEN = re.compile(r"^(payments|chargebacks)/[^/_.][^/]*\.csv$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def _python_typed(raw: pd.DataFrame):
    """Typed rows and refused lines, the slow obvious way."""
    typed, refused = Counter(), Counter()
    for r in raw.itertuples(index=False):
        if not TAKEN.match(r.path):
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        feed = PAYMENTS if r.path.startswith("payments/") else CHARGEBACKS
        fields = next(csv.reader(io.StringIO(text), delimiter=";", quotechar='"'))
        if len(fields) != feed.width:
            refused[(r.path, r.line_no, feed.name, "field_count")] += 1
            continue
        vals = [None if f in NULL_TOKENS else f for f in fields]
        ok = True
        out = []
        for (name, dtype), v in zip(feed.columns, vals):
            kind = dtype.typeName()
            if v is None:
                out.append(None)
            elif kind == "long":
                ok &= bool(INTEGER.match(v)) and -2**63 <= int(v) < 2**63
                out.append(int(v) if ok else None)
            elif kind == "double":
                ok &= bool(DECIMAL.match(v))
                out.append(float(v) if ok else None)
            else:
                out.append(v)
        if ok:
            typed[(feed.name, r.path, r.line_no, *[norm(x) for x in out])] += 1
        else:
            refused[(r.path, r.line_no, feed.name, "cast")] += 1
    return typed, refused


def test_resent_files_match_pandas(spark, small):
    out = {(r.source, r.name): (r.arrivals, r.same_content)
           for r in jobs.resent_file_report(spark, small).collect()}
    want = {}
    for source, table, name, skip in (("payments", "payments", "file_name", "arrived_at"),
                                      ("chargebacks", "chargebacks", "file_name", "arrived_at"),
                                      ("feed_lines", "feed_lines", "path", "arrived_at")):
        pdf = pd.read_parquet(f"{small}/{table}.parquet")
        content = [c for c in pdf.columns if c not in (skip,)]
        for key, g in pdf.groupby(name, dropna=False):
            arrivals = g[skip].nunique()
            if arrivals < 2:
                continue
            bags = [Counter(tuple(norm(x) for x in row)
                            for row in a[content].astype(object).itertuples(index=False))
                    for _, a in g.groupby(skip)]
            want[(source, key)] = (arrivals, all(b == bags[0] for b in bags))
    assert out == want


@pytest.fixture(scope="module")
def star(spark, small):
    return jobs.loaded_star(spark, small)


def test_code_dimensions_follow_the_key_rules(spark, small, star):
    _, rows = duck(small, "WITH " + __import__("starload.sql", fromlist=["x"])._STAR_CTES.strip()
                   + " SELECT currency_code FROM currencies")
    currencies = {r[0] for r in rows}
    for table, key, value, codes, members in (
        ("divisa_dim", "id_currency", "currency_code", CURRENCY_CODES, currencies),
        ("gateway_dim", "id_gateway", "gateway_code", GATEWAY_CODES, None),
        ("metodopago_dim", "id_paymentmethod", "payment_method", METHOD_CODES, None),
    ):
        got = {r[value]: r[key] for r in star.read(table).collect()}
        assert len(set(got.values())) == len(got)
        if members is not None:
            assert set(got) == members
        for code, k in got.items():
            if code in codes:
                assert k == codes.index(code) + 1
            else:
                assert k > len(codes)


def test_date_dimension_has_each_date_once(star):
    rows = star.read("tiempo_dim").collect()
    assert len({r.fecha for r in rows}) == len(rows) == len({r.id_tiempo for r in rows})
    assert all(r.anio == r.fecha.year and r.mes == r.fecha.month and r.dia == r.fecha.day
               for r in rows)


def test_chargeback_facts_decode_to_their_own_dates(spark, small, star):
    from starload import sql as S

    d = star.read("tiempo_dim").select("id_tiempo", "fecha")
    c = star.read("divisa_dim").select("id_currency", "currency_code")
    f = star.read("fact_chargebacks")
    dec = (f.join(d.withColumnsRenamed({"id_tiempo": "payment_date", "fecha": "p"}),
                  "payment_date", "left")
           .join(d.withColumnsRenamed({"id_tiempo": "notification_date", "fecha": "n"}),
                 "notification_date", "left")
           .join(d.withColumnsRenamed({"id_tiempo": "debit_date", "fecha": "dd"}),
                 "debit_date", "left")
           .join(c.select(F.col("id_currency").alias("currency_code"),
                          F.col("currency_code").alias("code")), "currency_code", "left")
           .select("source_id", "p", "n", "dd", "code", "token_customer", "amount", "is_fraud"))
    p = S._parse
    sql = ("WITH " + S._STAR_CTES.strip() + f""" SELECT chargebacks_id, {p('payment_date')},
           {p('notification_date')},
           {p('CASE WHEN debit_date = 0 THEN 19000101 ELSE debit_date END')}, currency_code,
           token_customer, amount, is_fraud FROM fc""")
    _, want = duck(small, sql)
    got = [tuple(norm(x) for x in r) for r in dec.collect()]
    assert Counter(got) == Counter(want)


def test_static_fact_keys_are_the_literal_codes(spark, small):
    from starload import sql as S

    f = jobs.fact_payments_static(spark, small)
    got = Counter((r.source_id, r.currency_code, r.gateway_code, r.payment_method)
                  for r in f.collect())
    sql = ("WITH " + S._STAR_CTES.strip()
           + f""" SELECT payment_id, {S._case('currency_code', CURRENCY_CODES)},
           {S._case('gateway_code', GATEWAY_CODES)}, {S._case('payment_method', METHOD_CODES)}
           FROM fp""")
    _, want = duck(small, sql)
    assert got == Counter(want)


def test_member_merge_keeps_existing_and_adds_new_values(spark, small):
    merged = jobs.dimension_member_merge(spark, small)
    existing = spark.read.parquet(f"{small}/dim_members.parquet")
    old = Counter((r.dimension, r.member_key, r.member_value) for r in existing.collect())
    rows = merged.collect()
    kept = Counter((r.dimension, r.member_key, r.member_value) for r in rows if not r.is_new)
    assert kept == old
    new = [r for r in rows if r.is_new]
    old_values = {(d, v) for d, _, v in old}
    reserved = {"divisa": CURRENCY_CODES, "gateway": GATEWAY_CODES, "metodopago": METHOD_CODES}
    for dim in ("tiempo", "divisa", "gateway", "metodopago"):
        keys = [r.member_key for r in rows if r.dimension == dim]
        assert len(keys) == len(set(keys))
        high = max([k for d, k, _ in old if d == dim] + [0])
        for r in (x for x in new if x.dimension == dim):
            assert (dim, r.member_value) not in old_values
            codes = reserved.get(dim, ())
            if r.member_value in codes:
                assert r.member_key == codes.index(r.member_value) + 1
            else:
                assert r.member_key > max(high, len(codes))


def test_surrogate_keys_continue_the_gateway_dimension(spark, small):
    out = jobs.surrogate_keys(spark, small).collect()
    existing = spark.read.parquet(f"{small}/dim_members.parquet").where(
        F.col("dimension") == "gateway").collect()
    assert {(r.member_value, r.member_key) for r in existing} == {
        (r.gateway_code, r.id_gateway) for r in out if not r.is_new}
    assert len({r.id_gateway for r in out}) == len(out)
    high = max([r.member_key for r in existing] + [9])
    for r in out:
        if r.is_new and r.gateway_code not in GATEWAY_CODES:
            assert r.id_gateway > high


def test_insert_by_column_list_leaves_other_columns_null(spark, small):
    out = jobs.star_create_and_insert(spark, small).collect()
    dates = {r.fecha for r in jobs.dim_date(spark, small).collect()}
    assert {r.fecha for r in out} == dates
    assert len({r.id_tiempo for r in out}) == len(out)
    assert all(r.id_tiempo > 0 and r.anio is None and r.mes is None and r.dia is None
               for r in out)
