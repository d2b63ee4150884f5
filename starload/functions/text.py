"""Text rules of the declared schema: missing-value tokens and character widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.model import NULL_TOKENS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for a field that is exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def exceeds_width(c: str | Column, width: int) -> Column:
    """True when the value still has more than ``width`` characters once trailing
    spaces beyond the width are cut (only spaces are cut, as a VARCHAR store does)."""
    return F.length(F.rtrim(_col(c))) > width


def cut_to_width(c: str | Column, width: int) -> Column:
    """The stored value: trailing spaces beyond the width cut, anything else unchanged."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN length({c}) > {width} AND NOT length(rtrim({c})) > {width} "
                      f"THEN substring({c}, 1, {width}) ELSE {c} END")
    c = _col(c)
    return F.when(
        (F.length(c) > width) & ~exceeds_width(c, width), F.substring(c, 1, width)
    ).otherwise(c)
