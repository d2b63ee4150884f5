"""Merging members that are spellings of one code."""

import pytest
from pyspark.sql import functions as F

from starload import jobs
from starload.model import CHARGEBACKS, PAYMENTS
from starload.plans.variants import replaced_keys
from starload.sql.analysis import MERGED_CODES
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_statement(spark, folder):
    d = data_dir(folder)
    assert_same(jobs.merge_code_variants(spark, d), d, MERGED_CODES)


def feeds(spark, gateways, currencies=()):
    """Payments by gateway code and chargebacks by currency, made up for the test."""
    def table(spec, values):
        rows = [{**v, "is_credit": "Y", "is_debit": "N", "is_fraud": "N", "payment_date": 20230105, "amount": 1.0,
                 spec.id_column: k} for k, v in enumerate(values)]
        names = [*spec.column_names, "file_name"]
        df = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows],
                                   spec.schema.add("file_name", "string"))
        return df.withColumn("arrived_at", F.timestamp_seconds(F.lit(0)))

    return (table(PAYMENTS, [{"gateway_code": g, "currency_code": "USD"} for g in gateways]),
            table(CHARGEBACKS, [{"currency_code": c} for c in currencies]))
