"""Literal code keys: the fixed numbering of the known code lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_key(c: str | Column, codes: Sequence[str]) -> Column:
    """1-based position of the code in ``codes``; null for any other value or null.

    Matching is exact and case-sensitive. Written as a CASE chain so it is
    constant-folded and stays inside whole-stage code generation.
    """
    if isinstance(c, str) and codes and all("'" not in code and "\\" not in code for code in codes):
        # one statement for the whole chain: built call by call it takes longer than a small job
        cases = " ".join(f"WHEN '{code}' THEN {i}" for i, code in enumerate(codes, start=1))
        return F.expr(f"CAST(CASE {c} {cases} END AS BIGINT)")
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, code in enumerate(codes, start=1):
        expr = (F.when(c == code, F.lit(i)) if expr is None else expr.when(c == code, F.lit(i)))
    return expr.cast("long")
