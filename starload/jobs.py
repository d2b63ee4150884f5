"""Jobs over a folder of feed tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``payments.parquet``, ``chargebacks.parquet``,
``feed_lines.parquet`` and ``dim_members.parquet``. Jobs that load a star write
a fresh warehouse under the session's checkpoint folder and return a lazy
DataFrame over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.plans import reports
from starload.plans.star import load_batch, table_counts
from starload.plans.warehouse import Warehouse
from starload.session import new_work_dir
from starload.sources.feeds import read_feeds


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def loaded_star(spark: SparkSession, tables_dir: str, **options) -> Warehouse:
    """All payments and chargebacks loaded as one batch into a new, empty warehouse,
    rows that break a rule quarantined."""
    payments, chargebacks = read_feeds(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "star"))
    options.setdefault("on_violation", "quarantine")
    load_batch(wh, payments, chargebacks, 1, **options)
    return wh


def star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount per written table after loading both feeds as one batch."""
    return table_counts(loaded_star(spark, tables_dir))


def payments_by_month_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payments_by_month_currency(loaded_star(spark, tables_dir))


def chargebacks_by_month_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.chargebacks_by_month_currency(loaded_star(spark, tables_dir))


def payments_by_gateway_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payments_by_gateway_method(loaded_star(spark, tables_dir))


def chargeback_ratio_by_month_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.chargeback_ratio_by_month_currency(loaded_star(spark, tables_dir))


def notification_lag_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.notification_lag_by_currency(loaded_star(spark, tables_dir))


def dispute_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dispute_vintages(loaded_star(spark, tables_dir))


def payments_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, customers and amounts at every level of period, gateway and method."""
    from starload.plans import cube

    wh = loaded_star(spark, tables_dir)
    cube.update_cube(wh)
    return cube.payments_cube(wh)


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers of both facts of a star that keeps them."""
    from starload.plans.customers import customers

    return customers(loaded_star(spark, tables_dir, customers=True))


def debit_status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.debit_status_by_month(loaded_star(spark, tables_dir))


def top_customers_by_chargeback_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers_by_chargeback_amount(loaded_star(spark, tables_dir))


def decode_fact_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.decode_fact_payments(loaded_star(spark, tables_dir))


def staging_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.staging_fact_reconciliation(loaded_star(spark, tables_dir))


# -- the stages of a run ------------------------------------------------------


def transform_to_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged chargebacks with debit date 0 read as 19000101; creates the star tables."""
    from starload.plans.star import transform_to_cube as transform

    _, chargebacks = read_feeds(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "cube"))
    return transform(wh, chargebacks)


def _seeded(spark: SparkSession, tables_dir: str) -> Warehouse:
    from starload.plans.stages import seed_members

    wh = Warehouse(spark, new_work_dir(spark, "cube"))
    seed_members(wh, _table(spark, tables_dir, "dim_members"))
    return wh


def load_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both feeds against the members of an existing warehouse."""
    from starload.plans.stages import load_cube as load

    payments, chargebacks = read_feeds(spark, tables_dir)
    return load(_seeded(spark, tables_dir), payments, chargebacks, 1)


def dimension_member_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of an existing warehouse plus those a load of both feeds adds."""
    from starload.plans.stages import load_cube as load
    from starload.plans.stages import member_listing

    payments, chargebacks = read_feeds(spark, tables_dir)
    wh = _seeded(spark, tables_dir)
    load(wh, payments, chargebacks, 1)
    return member_listing(wh, new_after=0)


def fact_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans.stages import snapshot_facts

    wh = loaded_star(spark, tables_dir)
    snapshot_facts(wh)
    return snapshot_facts(wh)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans.stages import file_audit_report

    return file_audit_report(loaded_star(spark, tables_dir))


def feed_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.sources.feeds import route_feeds

    payments, chargebacks = read_feeds(spark, tables_dir)
    return route_feeds(payments, chargebacks, spark)


def staging_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments staged in two batches split at 2022-07-01 00:00 UTC."""
    from pyspark.sql import functions as F

    from starload.plans.stages import stage

    payments, _ = read_feeds(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "staging"))
    cut = F.lit("2022-07-01T00:00:00Z").cast("timestamp")
    for b, cond in ((1, F.col("arrived_at") < cut), (2, F.col("arrived_at") >= cut)):
        stage(wh, "stg_payments", payments.where(cond), b)
    return wh.read_all("stg_payments").select(
        "batch_id", *[c for c in payments.columns if c != "arrived_at"]
    )


def staging_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments staged and loaded month by month of arrival; the staging left visible."""
    from pyspark.sql import functions as F

    from starload.functions import utc_date
    from starload.plans.stages import load_in_order, staging_state

    payments, chargebacks = read_feeds(spark, tables_dir)
    month = F.year(utc_date("arrived_at")) * 100 + F.month(utc_date("arrived_at"))
    wh = Warehouse(spark, new_work_dir(spark, "rotation"))
    load_in_order(wh, payments, chargebacks.limit(0), month)
    return staging_state(wh, "stg_payments").select("status", "batch_id", "payment_id")


def star_create_and_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tiempo_dim created when absent, its distinct valid dates inserted by column list."""
    from starload.operators.dimensions import date_candidates
    from starload.operators.quality import cut_widths, flag, is_valid
    from starload.model import CHARGEBACKS, PAYMENTS
    from starload.plans.stages import insert_by_columns

    payments, chargebacks = read_feeds(spark, tables_dir)
    vp = cut_widths(flag(payments, PAYMENTS).where(is_valid()), PAYMENTS)
    vc = cut_widths(flag(chargebacks, CHARGEBACKS).where(is_valid()), CHARGEBACKS)
    wh = Warehouse(spark, new_work_dir(spark, "insert"))
    wh.create("tiempo_dim")
    insert_by_columns(wh, "tiempo_dim", date_candidates(vp, vc), "id_tiempo")
    wh.create("tiempo_dim")
    return wh.read("tiempo_dim").select("id_tiempo", "fecha", "anio", "mes", "dia")


def skip_empty_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 15-minute trigger of January 2021: rows that arrived and whether it loads."""
    from starload.streaming.triggers import trigger_decisions

    payments, chargebacks = read_feeds(spark, tables_dir)
    return trigger_decisions(
        [payments, chargebacks], "2021-01-01T00:00:00Z", "2021-01-31T23:45:00Z", 15 * 60
    )


def dense_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_payments rows numbered 1..n across yearly batches of arrival."""
    from pyspark.sql import functions as F

    from starload.functions import utc_date
    from starload.model import PAYMENTS
    from starload.plans.stages import number_batches, payment_fact_values

    payments, _ = read_feeds(spark, tables_dir)
    rows = payment_fact_values(payments).withColumn(
        "batch_id", (F.year(utc_date("arrived_at")) - 2020).cast("long")
    )
    batch_ids = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    order = ["source_id", *PAYMENTS.column_names, "file_name", "arrived_at"]
    keyed = number_batches(rows, "batch_id", batch_ids, "payment_key", order, keep=["batch_id", "source_id"])
    return keyed.select("batch_id", "source_id", "payment_key")


# -- dimensions and facts of a loaded star -----------------------------------


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = loaded_star(spark, tables_dir)
    return wh.read("tiempo_dim").select("id_tiempo", "fecha", "anio", "mes", "dia")


def dim_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_star(spark, tables_dir).read("divisa_dim").select("id_currency", "currency_code")


def dim_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_star(spark, tables_dir).read("gateway_dim").select("id_gateway", "gateway_code")


def dim_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_star(spark, tables_dir).read("metodopago_dim").select(
        "id_paymentmethod", "payment_method"
    )


def _fact(wh: Warehouse, table: str) -> DataFrame:
    from starload.model import STAR_TABLES

    return wh.read(table).select(*STAR_TABLES[table].fieldNames())


def fact_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(loaded_star(spark, tables_dir), "fact_payments")


def fact_chargebacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(loaded_star(spark, tables_dir), "fact_chargebacks")


def fact_payments_static(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(loaded_star(spark, tables_dir, key_mode="static"), "fact_payments")


def undated_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_star(spark, tables_dir).read("rejects").select(
        "feed", "source_id", "file_name", "arrived_at", "amount", "reason"
    )


# -- row-level steps on the feeds ---------------------------------------------


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    return columns.project_columns(read_feeds(spark, tables_dir)[0])


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    return columns.filter_not_null(read_feeds(spark, tables_dir)[0])


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    return columns.filter_compare(read_feeds(spark, tables_dir)[1])


def sentinel_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    return columns.sentinel_rows(read_feeds(spark, tables_dir)[1])


def cast_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    return columns.cast_to_text(read_feeds(spark, tables_dir)[1])


def parse_int_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    return columns.parse_dates(read_feeds(spark, tables_dir)[0])


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    return columns.distinct_dates_with_parts(read_feeds(spark, tables_dir)[0])


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.model import DIM_DATE
    from starload.operators.dimensions import members_from_listing

    return members_from_listing(_table(spark, tables_dir, "dim_members"), DIM_DATE)


def encode_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.model import DIM_CURRENCY
    from starload.operators import columns

    return columns.encode(read_feeds(spark, tables_dir)[0], "currency_code", DIM_CURRENCY,
                          "currency_key")


def encode_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.model import DIM_GATEWAY
    from starload.operators import columns

    return columns.encode(read_feeds(spark, tables_dir)[0], "gateway_code", DIM_GATEWAY,
                          "gateway_key")


def encode_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.model import DIM_METHOD
    from starload.operators import columns

    return columns.encode(read_feeds(spark, tables_dir)[0], "payment_method", DIM_METHOD,
                          "method_key")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    return columns.distinct_values(read_feeds(spark, tables_dir)[0], "currency_code")


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    return columns.union_distinct(*read_feeds(spark, tables_dir))


def date_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    dates = columns.date_members(_table(spark, tables_dir, "dim_members"))
    return columns.date_key_join(read_feeds(spark, tables_dir)[0], dates)


def role_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import columns

    dates = columns.date_members(_table(spark, tables_dir, "dim_members"))
    return columns.role_date_keys(read_feeds(spark, tables_dir)[1], dates)


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of new gateway members continuing an existing gateway dimension."""
    from pyspark.sql import functions as F

    from starload.model import DIM_GATEWAY, PAYMENTS
    from starload.operators.dimensions import code_candidates, members_from_listing
    from starload.operators.keys import new_member_keys
    from starload.operators.quality import cut_widths, flag, is_valid

    payments, _ = read_feeds(spark, tables_dir)
    valid = cut_widths(flag(payments, PAYMENTS).where(is_valid()), PAYMENTS)
    existing = members_from_listing(_table(spark, tables_dir, "dim_members"), DIM_GATEWAY)
    new = new_member_keys(
        code_candidates(valid, DIM_GATEWAY), existing, "gateway_code", "id_gateway",
        DIM_GATEWAY.reserved,
    )
    return existing.select("gateway_code", "id_gateway", F.lit(False).alias("is_new")).unionByName(
        new.select("gateway_code", "id_gateway", F.lit(True).alias("is_new"))
    )


# -- rule checks ---------------------------------------------------------------


def feed_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import quality

    return quality.feed_violations(*read_feeds(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import quality

    return quality.check_primary_key(*read_feeds(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import quality

    payments, _ = read_feeds(spark, tables_dir)
    return quality.check_foreign_keys(payments, _table(spark, tables_dir, "dim_members"))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import quality

    return quality.check_not_null(*read_feeds(spark, tables_dir))


def check_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import quality

    return quality.check_length(*read_feeds(spark, tables_dir))


# -- feed reports -------------------------------------------------------------


def legacy_dim_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans import feed_reports

    return feed_reports.legacy_dim_audit(_table(spark, tables_dir, "dim_members"))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans import feed_reports

    return feed_reports.late_row_report(*read_feeds(spark, tables_dir))


def repeated_id_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans import feed_reports

    return feed_reports.repeated_id_versions(read_feeds(spark, tables_dir)[0])


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans import feed_reports

    return feed_reports.duplicate_line_report(*read_feeds(spark, tables_dir))


def resent_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans import feed_reports

    payments, chargebacks = read_feeds(spark, tables_dir)
    return feed_reports.resent_file_report(
        payments, chargebacks, _table(spark, tables_dir, "feed_lines")
    )


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans import feed_reports

    return feed_reports.approx_distinct_customers_by_month(read_feeds(spark, tables_dir)[0])


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans import feed_reports

    return feed_reports.approx_amount_quantiles(read_feeds(spark, tables_dir)[0])


# -- raw feed lines -------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "feed_lines").select("path", "line_no", "line", "arrived_at")


def csv_delimited_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.sources import lines

    return lines.delimited(_lines(spark, tables_dir)).select(
        "path", "line_no", "arrived_at", "n_fields", "fields"
    )


def csv_typed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payment rows from the payment lines; refused lines go to a quarantine table."""
    from starload.model import PAYMENTS
    from starload.plans.extract import classified_once
    from starload.sources import lines

    classified = classified_once(_lines(spark, tables_dir))
    wh = Warehouse(spark, new_work_dir(spark, "typed"))
    wh.write("bad_lines", lines.bad_from(classified), 1, wh.new_attempt())
    return lines.typed_from(classified, PAYMENTS)


def field_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.sources import lines

    return lines.field_count_violations(_lines(spark, tables_dir))


def bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused lines written to the quarantine table of bad lines, read back."""
    from pyspark.sql import functions as F

    from starload.sources import lines

    wh = Warehouse(spark, new_work_dir(spark, "badlines"))
    attempt = wh.new_attempt()
    wh.write("bad_lines", lines.bad_lines(_lines(spark, tables_dir)), 1, attempt)
    return wh.read_all("bad_lines").where(F.col("attempt") == attempt).select(
        "path", "line_no", "arrived_at", "feed", "reason", "line"
    )


def per_file_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.sources import lines

    return lines.inferred_types(_lines(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.operators import quality
    from starload.plans import feed_reports

    return feed_reports.quarantine_summary(quality.feed_violations(*read_feeds(spark, tables_dir)))


def chargeback_payment_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    from starload.plans import feed_reports

    return feed_reports.chargeback_payment_match(*read_feeds(spark, tables_dir))


def file_arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a feed had no file."""
    from starload.plans.feed_reports import file_arrival_gaps as gaps

    return gaps(*read_feeds(spark, tables_dir))


# -- upkeep of a warehouse ---------------------------------------------------------


def current_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per payment, brought up to date by one batch per year of arrival."""
    from pyspark.sql import functions as F

    from starload.functions import utc_date
    from starload.plans import current
    from starload.plans.stages import in_batches

    wh = Warehouse(spark, new_work_dir(spark, "current"))
    payments, _ = read_feeds(spark, tables_dir)
    for batch_id, (rows,) in in_batches([payments], F.year(utc_date("arrived_at"))):
        current.update_current(wh, rows, batch_id)
    return current.current_payments(wh)


def restated_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and amounts per month as they stood when it closed, and as they stand now."""
    from starload.plans import current

    return current.restated_month_totals(read_feeds(spark, tables_dir)[0])


def compact_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds loaded year by year of arrival, the small files then merged; what each batch
    left in each star table, as read afterwards."""
    from pyspark.sql import functions as F

    from starload.functions import utc_date
    from starload.plans.compact import compact, rows_by_batch
    from starload.plans.stages import load_in_order

    wh = Warehouse(spark, new_work_dir(spark, "compacted"))
    load_in_order(wh, *read_feeds(spark, tables_dir), F.year(utc_date("arrived_at")))
    compact(wh)
    return rows_by_batch(wh)


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows after gateway codes of up to 30 characters have been allowed."""
    from starload.model import FEEDS
    from starload.plans import replay

    wh = loaded_star(spark, tables_dir)
    return replay.replay_report(wh, replay.replay_quarantine(wh, replay.with_width(FEEDS, "gateway_code", 30)))


def chargeback_payment_link_in_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargebacks fact rows linked to the payments fact rows that they repeat."""
    from starload.plans.disputes import write_links

    return write_links(loaded_star(spark, tables_dir))


def undeclared_feed_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of feeds without a declared schema, staged under the types inferred."""
    from starload.plans.undeclared import stage_undeclared

    return stage_undeclared(Warehouse(spark, new_work_dir(spark, "undeclared")), _lines(spark, tables_dir))


def merge_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members of a loaded star and the codes that they have after variants are merged."""
    from starload.plans.variants import merge_variants

    return merge_variants(loaded_star(spark, tables_dir))


def legacy_star_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments fact of an older warehouse without the rows that repeated dates caused."""
    from starload.operators import columns
    from starload.plans.legacy import repair_star

    dates = columns.date_members(_table(spark, tables_dir, "dim_members"))
    fact = columns.date_key_join(read_feeds(spark, tables_dir)[0], dates)
    return repair_star(fact, dates, new_work_dir(spark, "repaired"))
