"""Declared rules of the star as DataFrame checks.

Each check returns the offending rows; none of them collects anything to the
driver. ``violations`` builds, in one narrow projection, the list of rules a row
breaks, so a load can split valid rows from quarantined ones without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import cut_to_width, exceeds_width, literal_key
from starload.model import CHARGEBACKS, CODE_DIMENSIONS, FACT_PAYMENTS, PAYMENTS, FeedSpec

VIOLATIONS = "violations"


def _rule(broken: str, column: str, rule: str) -> str:
    return f"CASE WHEN {broken} THEN named_struct('column_name', '{column}', 'rule', '{rule}') END"


def _names_a_day(c: str) -> str:
    """Whether a yyyyMMdd integer names a real day. Only the last days of a month need a calendar."""
    return (f"{c} BETWEEN 10000000 AND 99999999 AND ("
            f"{c} % 100 BETWEEN 1 AND 28 AND {c} % 10000 BETWEEN 101 AND 1299 OR "
            f"try_to_date(CAST(CAST({c} AS BIGINT) AS STRING), 'yyyyMMdd') IS NOT NULL)")


def violations(feed: FeedSpec) -> Column:
    """Array of (column_name, rule) structs for every declared rule the row breaks.

    Rules: ``not_null`` for a missing required flag, ``length`` for text that does
    not fit its width once trailing spaces beyond it are cut, ``date`` for a
    non-null date that is not eight digits naming a real day (debit date 0, the
    "not yet debited" value, is allowed). The list is put together only for a row that breaks one.
    """
    checks = [(f"{c} IS NULL", c, "not_null") for c in feed.required]
    checks += [(f"length(rtrim({c})) > {width}", c, "length") for c, width in feed.widths.items()]
    for c in feed.date_columns:
        zero = f" AND {c} != 0" if c in feed.zero_allowed else ""
        checks.append((f"{c} IS NOT NULL AND NOT ({_names_a_day(c)}){zero}", c, "date"))
    broken = f"filter(array({', '.join(_rule(*check) for check in checks)}), x -> x IS NOT NULL)"
    none = "CAST(array() AS ARRAY<STRUCT<column_name: STRING, rule: STRING>>)"
    return F.expr(f"CASE WHEN {' OR '.join(f'({check[0]})' for check in checks)} THEN {broken} ELSE {none} END")


def flag(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """The rows with their list of broken rules attached."""
    return df.withColumn(VIOLATIONS, violations(feed))


def is_valid() -> Column:
    return F.expr(f"size({VIOLATIONS}) = 0")


def cut_widths(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Store text as a VARCHAR column would: trailing spaces beyond the width cut."""
    return df.withColumns({c: cut_to_width(c, w) for c, w in feed.widths.items()})


def _tagged(df: DataFrame, feed: FeedSpec) -> DataFrame:
    return df.withColumn("feed", F.lit(feed.name)).withColumn(
        "source_id", F.col(feed.id_column).cast("long")
    )


def feed_violations(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """One row per (input row, broken rule) over both feeds."""
    out = None
    for df, feed in ((payments, PAYMENTS), (chargebacks, CHARGEBACKS)):
        part = (
            _tagged(df, feed)
            .select("feed", "source_id", "file_name", "arrived_at",
                    F.explode(violations(feed)).alias("v"))
            .select("feed", "source_id", "file_name", "arrived_at",
                    F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_not_null(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Rows missing a required value; flags block a load, a payment currency is reported."""
    out = None
    for df, feed in ((payments, PAYMENTS), (chargebacks, CHARGEBACKS)):
        checked = [(c, True) for c in feed.required] + [(c, False) for c in feed.blocking_report_only]
        arr = F.filter(
            F.array(*[
                F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                   F.lit(b).alias("blocking")))
                for c, b in checked
            ]),
            lambda x: x.isNotNull(),
        )
        part = _tagged(df, feed).select(
            "feed", "source_id", "file_name", F.explode(arr).alias("v")
        ).select("feed", "source_id", "file_name", "v.column_name", "v.blocking")
        out = part if out is None else out.unionByName(part)
    return out


def check_length(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Values longer than their width: 'cut' when only spaces lie beyond it, else 'too_long'."""
    out = None
    for df, feed in ((payments, PAYMENTS), (chargebacks, CHARGEBACKS)):
        arr = F.filter(
            F.array(*[
                F.when(
                    F.length(c) > w,
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("value"),
                        F.when(~exceeds_width(c, w), F.substring(c, 1, w)).alias("stored_value"),
                        F.when(exceeds_width(c, w), F.lit("too_long"))
                        .otherwise(F.lit("cut")).alias("status"),
                    ),
                )
                for c, w in feed.widths.items()
            ]),
            lambda x: x.isNotNull(),
        )
        part = _tagged(df, feed).select("feed", "source_id", F.explode(arr).alias("v")).select(
            "feed", "source_id", "v.column_name", "v.value", "v.stored_value", "v.status"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_primary_key(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Source ids held by more than one row of a feed, and the null id if present.

    A grouped count with map-side partial aggregation: a hot id collapses to one
    row per task before the shuffle.
    """
    ids = _tagged(payments, PAYMENTS).select("feed", "source_id").unionByName(
        _tagged(chargebacks, CHARGEBACKS).select("feed", "source_id")
    )
    return (
        ids.groupBy("feed", "source_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where((F.col("occurrences") > 1) | F.col("source_id").isNull())
    )


def literal_code_keys(df: DataFrame, cut: bool = True) -> DataFrame:
    """The payment's currency, gateway and method as the literal keys of the code lists."""
    cols = {}
    for col_name, dim in FACT_PAYMENTS.code_keys.items():
        src = cut_to_width(col_name, PAYMENTS.widths[col_name]) if cut else F.col(col_name)
        cols[f"{col_name}_key"] = literal_key(src, dim.reserved)
    return df.withColumns(cols)


def check_foreign_keys(payments: DataFrame, members: DataFrame) -> DataFrame:
    """Literal-coded payment keys that name no member of their dimension.

    ``members`` is a (dimension, member_key) listing of an existing warehouse;
    its distinct keys are a small table joined by broadcast when its size allows.
    """
    from starload.operators.joins import maybe_broadcast

    keyed = literal_code_keys(payments, cut=False)
    pairs = F.array(*[
        F.struct(F.lit(dim.member).alias("constraint_name"),
                 F.col(f"{c}_key").alias("key_value"))
        for c, dim in FACT_PAYMENTS.code_keys.items()
    ])
    exploded = keyed.select("payment_id", "file_name", F.explode(pairs).alias("k")).select(
        "payment_id", "file_name", "k.constraint_name", "k.key_value"
    ).where(F.col("key_value").isNotNull())
    dims = [d.member for d in CODE_DIMENSIONS]
    known = (
        members.where(F.col("dimension").isin(*dims) & F.col("member_key").isNotNull())
        .select(F.col("dimension").alias("constraint_name"), F.col("member_key").alias("key_value"))
        .distinct()
    )
    return exploded.join(
        maybe_broadcast(known), ["constraint_name", "key_value"], "left_anti"
    ).select("payment_id", "file_name", "constraint_name", "key_value")
