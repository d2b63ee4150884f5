"""Column expressions: dates, codes and text rules, all built-in Spark functions."""

from starload.functions.codes import literal_key
from starload.functions.dates import (
    date_parts,
    int_date_text,
    parse_int_date,
    role_date,
    sentinel_default,
    utc_date,
    utc_hour,
    utc_month_start,
)
from starload.functions.text import cut_to_width, exceeds_width, null_tokens

__all__ = [
    "cut_to_width",
    "date_parts",
    "exceeds_width",
    "int_date_text",
    "literal_key",
    "null_tokens",
    "parse_int_date",
    "role_date",
    "sentinel_default",
    "utc_date",
    "utc_hour",
    "utc_month_start",
]
