"""Row-level operators, rule checks and feed reports against their DuckDB statements."""

import os

import pytest

from starload import jobs
from starload import sql as S
from tests.compare import assert_same
from tests.conftest import data_dir

FAST = [
    "project_columns", "filter_not_null", "filter_compare", "sentinel_default", "cast_to_text",
    "parse_int_date", "date_parts", "derive_columns", "encode_currency", "encode_gateway",
    "encode_method", "distinct_values", "union_distinct", "date_key_join", "role_date_keys",
    "feed_routing", "transform_to_cube", "feed_violations", "check_not_null", "check_length",
    "check_primary_key", "check_foreign_keys", "legacy_dim_audit", "late_row_report",
    "repeated_id_versions", "duplicate_line_report", "skip_empty_batch", "staging_append",
    "field_count_check", "quarantine_summary", "chargeback_payment_match",
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", FAST)
def test_matches_statement(spark, name, tables):
    d = data_dir(tables)
    if not os.path.isdir(d):
        pytest.skip(f"no {tables} tables")
    assert_same(getattr(jobs, name)(spark, d), d, S.BY_QUERY[name])
