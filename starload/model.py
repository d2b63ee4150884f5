"""Declarations of the payments star: feeds, code lists, dimensions and star tables.

Everything generic in the package takes these specs as arguments, so the loader
itself never mentions a currency or a gateway.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()


def struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class FeedSpec:
    """One input feed: its positional columns, rules and staging target."""

    name: str
    id_column: str
    columns: tuple[tuple[str, T.DataType], ...]
    date_columns: tuple[str, ...]
    required: tuple[str, ...]
    widths: dict[str, int]
    zero_allowed: tuple[str, ...] = ()
    blocking_report_only: tuple[str, ...] = ()

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def schema(self) -> T.StructType:
        return struct(*self.columns)

    @property
    def numeric_columns(self) -> list[str]:
        return [c for c, t in self.columns if not isinstance(t, T.StringType)]


PAYMENTS = FeedSpec(
    name="payments",
    id_column="payment_id",
    columns=(
        ("payment_id", LONG),
        ("currency_code", STRING),
        ("gateway_code", STRING),
        ("payment_method", STRING),
        ("payment_date", LONG),
        ("token_customer", STRING),
        ("is_credit", STRING),
        ("is_debit", STRING),
        ("amount", DOUBLE),
    ),
    date_columns=("payment_date",),
    required=("is_credit", "is_debit"),
    widths={
        "currency_code": 3,
        "gateway_code": 20,
        "payment_method": 20,
        "token_customer": 50,
        "is_credit": 1,
        "is_debit": 1,
    },
    blocking_report_only=("currency_code",),
)

CHARGEBACKS = FeedSpec(
    name="chargebacks",
    id_column="chargebacks_id",
    columns=(
        ("chargebacks_id", LONG),
        ("payment_date", LONG),
        ("notification_date", LONG),
        ("debit_date", LONG),
        ("currency_code", STRING),
        ("token_customer", STRING),
        ("amount", DOUBLE),
        ("is_fraud", STRING),
    ),
    date_columns=("payment_date", "notification_date", "debit_date"),
    required=("is_fraud",),
    widths={"currency_code": 3, "token_customer": 50, "is_fraud": 1},
    zero_allowed=("debit_date",),
)

FEEDS = (PAYMENTS, CHARGEBACKS)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

# Lineage columns every staged feed row carries next to its positional columns.
LINEAGE = (("file_name", STRING), ("arrived_at", TIMESTAMP))

# Text tokens that the feed files use for a missing value, matched exactly and
# case-sensitively (the defaults of the pandas CSV reader the feeds were made for).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The value a debit date of 0 ("not yet debited") is loaded as, yyyyMMdd.
DEBIT_SENTINEL = 19000101

# Known codes of the coded lookups; a code's reserved key is its 1-based position.
CURRENCY_CODES = ("BRL", "UYP", "ARS")
GATEWAY_CODES = (
    "SLOPE_PROVIDER", "SPREEDLY_PAYU", "SPREEDLY_ADYEN", "WOMPI", "ADYEN", "KALA",
    "GOD-PAY", "WALLET", "PAYMENT",
)
METHOD_CODES = (
    "ADJUSTMENT", "TRANSFER", "TRANSFER_LINK", "CREDIT", "BONO", "CASH", "REFUND",
    "SMART_LINK", "CREDIT_CARD", "BOLETO_BANCARIO", "LENDING", "ANNULMENT",
)


@dataclass(frozen=True)
class CodeDimension:
    """A dimension of text codes with reserved keys for the known codes."""

    member: str  # short name used in member listings
    table: str
    key: str
    value: str
    reserved: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return struct((self.key, LONG), (self.value, STRING))


@dataclass(frozen=True)
class DateDimension:
    member: str = "tiempo"
    table: str = "tiempo_dim"
    key: str = "id_tiempo"
    value: str = "fecha"

    @property
    def schema(self) -> T.StructType:
        return struct(
            (self.key, LONG), (self.value, DATE), ("anio", LONG), ("mes", LONG), ("dia", LONG)
        )


DIM_DATE = DateDimension()
DIM_CURRENCY = CodeDimension("divisa", "divisa_dim", "id_currency", "currency_code", CURRENCY_CODES)
DIM_GATEWAY = CodeDimension("gateway", "gateway_dim", "id_gateway", "gateway_code", GATEWAY_CODES)
DIM_METHOD = CodeDimension(
    "metodopago", "metodopago_dim", "id_paymentmethod", "payment_method", METHOD_CODES
)
CODE_DIMENSIONS = (DIM_CURRENCY, DIM_GATEWAY, DIM_METHOD)


@dataclass(frozen=True)
class FactSpec:
    table: str
    feed: FeedSpec
    key: str
    schema: T.StructType
    code_keys: dict[str, CodeDimension] = field(default_factory=dict)
    date_keys: tuple[str, ...] = ()


FACT_PAYMENTS = FactSpec(
    table="fact_payments",
    feed=PAYMENTS,
    key="payment_id",
    schema=struct(
        ("payment_id", LONG), ("source_id", LONG), ("currency_code", LONG),
        ("gateway_code", LONG), ("payment_method", LONG), ("payment_date", LONG),
        ("token_customer", STRING), ("is_credit", STRING), ("is_debit", STRING),
        ("amount", DOUBLE),
    ),
    code_keys={
        "currency_code": DIM_CURRENCY,
        "gateway_code": DIM_GATEWAY,
        "payment_method": DIM_METHOD,
    },
    date_keys=("payment_date",),
)

FACT_CHARGEBACKS = FactSpec(
    table="fact_chargebacks",
    feed=CHARGEBACKS,
    key="chargebacks_id",
    schema=struct(
        ("chargebacks_id", LONG), ("source_id", LONG), ("payment_date", LONG),
        ("notification_date", LONG), ("debit_date", LONG), ("currency_code", LONG),
        ("token_customer", STRING), ("amount", DOUBLE), ("is_fraud", STRING),
    ),
    code_keys={"currency_code": DIM_CURRENCY},
    date_keys=("payment_date", "notification_date", "debit_date"),
)

FACTS = (FACT_PAYMENTS, FACT_CHARGEBACKS)

# The six tables of the star, in load order.
STAR_TABLES = {
    DIM_DATE.table: DIM_DATE.schema,
    DIM_CURRENCY.table: DIM_CURRENCY.schema,
    DIM_GATEWAY.table: DIM_GATEWAY.schema,
    DIM_METHOD.table: DIM_METHOD.schema,
    FACT_PAYMENTS.table: FACT_PAYMENTS.schema,
    FACT_CHARGEBACKS.table: FACT_CHARGEBACKS.schema,
}

DIMENSIONS_BY_MEMBER = {
    DIM_DATE.member: DIM_DATE,
    DIM_CURRENCY.member: DIM_CURRENCY,
    DIM_GATEWAY.member: DIM_GATEWAY,
    DIM_METHOD.member: DIM_METHOD,
}

# Feed table schemas as the loader stages them (positional columns plus lineage).
def staged_schema(feed: FeedSpec) -> T.StructType:
    return struct(*feed.columns, *LINEAGE)
