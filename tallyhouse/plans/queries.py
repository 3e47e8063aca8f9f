"""Job entry points: each takes a session and the folder of raw source tables.

Every function reads the whole source tables it needs and returns a DataFrame; the
caller decides when to act on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_money
from tallyhouse.functions.times import time_literal
from tallyhouse.operators import documents, history, marts, reports, staging
from tallyhouse.operators.merge import pick_per_key
from tallyhouse.operators.quality import as_rejects
from tallyhouse.plans import jobs
from tallyhouse.plans.model import WarehouseModel
from tallyhouse.plans.warehouse import Warehouse, batch_name
from tallyhouse.session import scratch_path
from tallyhouse.sources.cursors import DELIVERY_CURSOR, DOCUMENT_CURSORS
from tallyhouse.sources.tables import SourceSet

LEDGER_AS_OF = dt.datetime(2024, 2, 10, 8, 30, 0)
SETTLEMENT_SINCE = dt.datetime(2022, 1, 1, 0, 0, 0)
SETTLEMENT_AS_OF = dt.datetime(2024, 7, 10, 8, 30, 0)
PAYDAYS = tuple(dt.datetime(2024, month, 10, 8, 30, 0) for month in range(2, 8))


def model_for(spark: SparkSession, folder: str) -> WarehouseModel:
    return WarehouseModel(SourceSet(spark, folder))


# ---- marts ----------------------------------------------------------------------------

def courier_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Pay for each delivery of the delivery fact, by the delivery's own rating tier."""
    m = model_for(spark, folder)
    return marts.courier_rewards(m.deliveries).select(
        "order_id", F.col("courier_id").cast("long"), "rate", "order_sum", "reward")


def courier_ledger(spark: SparkSession, folder: str, as_of: dt.datetime = LEDGER_AS_OF) -> DataFrame:
    """Monthly courier ledger for the calendar month before ``as_of``."""
    wh = _loaded(spark, folder, "dm_delivery")
    jobs.build_ledger(wh, as_of)
    return wh.read("cdm", "dm_courier_ledger").select(*marts.LEDGER_COLUMNS)


def courier_ledger_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Courier ledger for every courier and calendar month with deliveries."""
    return model_for(spark, folder).courier_ledger_all_months().select(*marts.LEDGER_COLUMNS)


def settlement_report(spark: SparkSession, folder: str, since: dt.datetime = SETTLEMENT_SINCE,
                      as_of: dt.datetime = SETTLEMENT_AS_OF) -> DataFrame:
    """Restaurant settlement over closed orders in ``(since, as_of]``; failing rows are not kept."""
    wh = _loaded(spark, folder, "fct_product_sales")
    jobs.build_settlement(wh, since, as_of)
    return wh.read("cdm", "dm_settlement_report").select(*marts.SETTLEMENT_COLUMNS)


def settlement_by_order_day(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement per restaurant and order day over all closed orders."""
    return model_for(spark, folder).settlement_by_order_day().select(*marts.SETTLEMENT_COLUMNS)


def mart_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every mart row (settlement by day, ledger by month) and each rule it breaks."""
    m = model_for(spark, folder)
    return (marts.mart_violations(m.settlement_by_order_day(), "settlement")
            .unionByName(marts.mart_violations(m.courier_ledger_all_months(), "courier_ledger")))


# ---- dimensions and facts -------------------------------------------------------------

def _loaded(spark: SparkSession, folder: str, *tables: str) -> Warehouse:
    """A new warehouse after one run that loads ``tables`` and what they are built from.

    Refused and unmatched rows are stored there too, and cursors have moved.
    """
    wh = new_warehouse(spark)
    jobs.load_for(wh, SourceSet(spark, folder), *tables)
    return wh


def dim_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder, "dm_restaurants").read("dds", "dm_restaurants")


def dim_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder, "dm_timestamps").read("dds", "dm_timestamps")


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder, "dm_users").read("dds", "dm_users")


def dim_couriers(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder, "dm_couriers").read("dds", "dm_couriers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder, "dm_products").read("dds", "dm_products")


def dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder, "dm_orders").read("dds", "dm_orders")


def fact_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder, "dm_delivery").read("dds", "dm_delivery")


def fact_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder, "fct_product_sales").read("dds", "fct_product_sales")


# ---- staging --------------------------------------------------------------------------

def _staged(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One staging table after a first run of its load, with rejects stored and its cursor moved."""
    wh = new_warehouse(spark)
    jobs.load_staging(wh, SourceSet(spark, folder), tables=[table])
    return wh.read("stg", table)


def stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "delivery").select(*staging.DELIVERY_COLUMNS)


def stage_couriers(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "couriers").select("courier_id", "courier_name")


def stage_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "ordersystem_orders")


def stage_restaurant_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "ordersystem_restaurants")


def stage_user_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "ordersystem_users")


def document_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order document row as (id, JSON payload, update time)."""
    return staging.document_envelope(SourceSet(spark, folder).order_docs, staging.ORDER_FIELDS)


def stage_outbox_events(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "bonussystem_events")


def stage_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "bonussystem_ranks")


def stage_bonus_users(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder, "bonussystem_users")


def stage_documents_capped(spark: SparkSession, folder: str, cap: int = 1000) -> DataFrame:
    """The oldest ``cap`` order versions after the cursor, ties on the last time included."""
    m = model_for(spark, folder)
    docs = m.sources.order_docs.where(F.col("update_ts") > time_literal(m.cursor("ordersystem_orders")))
    return staging.capped_versions(docs, cap).select(F.col("_id").alias("object_id"), "update_ts")


# ---- documents ------------------------------------------------------------------------

def _quarantine(spark: SparkSession, **rejects: DataFrame) -> Warehouse:
    """A new warehouse that holds the rows refused from each source."""
    wh = new_warehouse(spark)
    wh.ensure_tables(("stg",))
    for source, rows in rejects.items():
        jobs.write_rejects(wh, "stg", rows, batch_name(1), source)
    return wh


def normalize_legacy_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of every legacy document; unreadable ones are stored as rejects."""
    legacy = SourceSet(spark, folder).legacy_stage
    _quarantine(spark, legacy_stage=documents.unreadable_legacy(legacy))
    return documents.normalize_legacy_payloads(legacy).drop("payload", "update_ts")


def explode_menu(spark: SparkSession, folder: str) -> DataFrame:
    return documents.explode_menu(SourceSet(spark, folder).restaurant_docs).drop("restaurant_name")


def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    return documents.parse_orders(SourceSet(spark, folder).order_docs)


def explode_product_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Product payments of every readable transaction; unreadable ones are stored as rejects."""
    events = SourceSet(spark, folder).bonus_events
    _quarantine(spark, bonus_events=documents.unreadable_events(events))
    return documents.explode_product_payments(events)


def order_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    return documents.order_latest_version(SourceSet(spark, folder).order_docs)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return documents.order_status_history(SourceSet(spark, folder).order_docs)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return documents.product_price_history(SourceSet(spark, folder).restaurant_docs)


def restaurant_menu_current(spark: SparkSession, folder: str) -> DataFrame:
    return documents.restaurant_menu_current(SourceSet(spark, folder).restaurant_docs)


def conform_delivery_types(spark: SparkSession, folder: str) -> DataFrame:
    return staging.conform_deliveries(SourceSet(spark, folder).delivery_feed)


def user_bonus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus activity per payload user: transactions, lines and amounts from the outbox."""
    tx = documents.bonus_transactions(SourceSet(spark, folder).bonus_events).where("readable")
    per_tx = tx.select("event_id", "user_key", F.size(F.coalesce("payments", F.array())).alias("n"))
    lines = documents.explode_product_payments(SourceSet(spark, folder).bonus_events)
    line_sums = lines.groupBy("user_key").agg(
        F.sum(to_money(F.round(F.col("quantity") * F.col("price"), 6))).alias("total"),
        F.sum(to_money(F.col("bonus_payment"))).alias("paid"),
        F.sum(to_money(F.col("bonus_grant"))).alias("granted"))
    counts = per_tx.groupBy("user_key").agg(F.count(F.lit(1)).alias("transactions"),
                                            F.sum(F.greatest("n", F.lit(0))).alias("lines"))
    zero = F.lit(0).cast("decimal(14,2)")
    return counts.join(line_sums, "user_key", "left").select(
        F.col("user_key").alias("user_id"), F.col("transactions").cast("long"), F.col("lines").cast("long"),
        to_money(F.coalesce("total", zero)).alias("total_sum"),
        to_money(F.coalesce("paid", zero)).alias("bonus_payment_sum"),
        to_money(F.coalesce("granted", zero)).alias("bonus_grant_sum"))


def user_rank_standing(spark: SparkSession, folder: str) -> DataFrame:
    """The bonus rank each user has earned by spending, and the one last reported."""
    s = SourceSet(spark, folder)
    return history.rank_standing(s.bonus_users, staging.stage_ranks(s.bonus_ranks).rows,
                                 user_bonus_totals(spark, folder).select("user_id", "total_sum"), s.bonus_events)


def restaurant_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and sales per restaurant and month over current and legacy documents.

    Unreadable legacy documents and orders without a date or restaurant are stored as rejects.
    """
    s = SourceSet(spark, folder)
    orders = history.all_orders(s.order_docs, s.legacy_stage)
    _quarantine(spark, legacy_stage=documents.unreadable_legacy(s.legacy_stage),
                order_history=as_rejects(orders.rejected, "order_history", F.col("order_key")))
    return history.restaurant_months(orders.accepted, s.restaurant_docs)


# ---- data quality and reconciliation --------------------------------------------------

def delivery_feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_feed_violations(SourceSet(spark, folder).delivery_feed)


def menu_item_violations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.menu_item_violations(SourceSet(spark, folder).restaurant_docs)


def repeated_source_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = SourceSet(spark, folder)
    return reports.repeated_source_keys(s.order_docs, s.restaurant_docs, s.user_docs, s.courier_feed,
                                        s.delivery_feed, s.bonus_users)


def source_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = SourceSet(spark, folder)
    return reports.source_foreign_keys(s.order_docs, s.restaurant_docs, s.user_docs, s.courier_feed,
                                       s.delivery_feed, s.bonus_events, s.bonus_users)


def unmatched_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the model load left out because a dimension lookup found nothing, as it stored them."""
    wh = _loaded(spark, folder, "dm_delivery", "fct_product_sales")
    return wh.read("dds", "unmatched").select("target", "row_key", "missing")


def model_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every unique key and reference of the stored model, with the rows that break it."""
    wh = _loaded(spark, folder, *jobs.MODEL_TABLES)
    return reports.model_key_checks({table: wh.read("dds", table) for table in jobs.MODEL_TABLES})


def rejected_rows_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rejects counted per source table and rule broken."""
    m = model_for(spark, folder)
    rejects = (m.delivery_batch.rejects.unionByName(m.courier_batch.rejects)
               .unionByName(m.rank_batch.rejects))
    return (rejects.select(F.col("source").alias("table_name"), F.explode("rules").alias("rule"))
            .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows")))


def delivery_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = SourceSet(spark, folder)
    return reports.delivery_order_reconciliation(s.delivery_feed, s.order_docs)


def closed_orders_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = SourceSet(spark, folder)
    return reports.closed_orders_without_sales(s.order_docs, s.bonus_events)


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_transactions(SourceSet(spark, folder).bonus_events)


def user_login_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_login_conflicts(SourceSet(spark, folder).user_docs)


def courier_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.courier_name_changes(SourceSet(spark, folder).courier_feed)


def feed_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_repeat_report(SourceSet(spark, folder).delivery_feed)


def late_arrivals_behind_cursor(spark: SparkSession, folder: str) -> DataFrame:
    m = model_for(spark, folder)
    return reports.late_arrivals_behind_cursor(m.sources.delivery_feed, m.cursor(DELIVERY_CURSOR))


def timestamp_second_collisions(spark: SparkSession, folder: str) -> DataFrame:
    m = model_for(spark, folder)
    return reports.timestamp_second_collisions(m.order_heads, m.staged_deliveries)


def rows_since_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored cursor, how many source rows lie strictly after it."""
    m = model_for(spark, folder)
    s = m.sources
    counts = {name: s.table(src).select(F.col("update_ts").alias("t")) for name, src in DOCUMENT_CURSORS.items()}
    counts[DELIVERY_CURSOR] = reports.feed_order_times(s.delivery_feed)
    return reports.rows_since_cursor(m.cursors, counts)


def advance_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Cursors as one staging run leaves them: the largest value it staged, else the stored one."""
    wh = new_warehouse(spark)
    run = jobs.load_staging(wh, SourceSet(spark, folder), tables=["delivery", *jobs.DOCUMENT_TABLES])
    return wh.read_raw("stg", "srv_etl_settings").where(F.col("run") == run).select(
        F.col("workflow_settings").alias("cursor_name"), F.col("workflow_key").alias("cursor_value"))


# ---- stored runs ------------------------------------------------------------------------

def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in a fresh folder under the shared checkpoint area."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the sources, then ensure every layer: missing tables are created empty with
    their declared schema and existing ones keep their rows. Lists each table and its rows."""
    wh = new_warehouse(spark)
    jobs.load_staging(wh, SourceSet(spark, folder))
    listed = Warehouse(spark, wh.root).ensure_tables()
    counts = spark.createDataFrame(
        [(layer, table, wh.count(layer, table)) for layer, table, _ in listed.collect()],
        "layer string, table_name string, rows long")
    return listed.join(counts, ["layer", "table_name"])


def stage_load_run(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark)
    jobs.load_staging(wh, SourceSet(spark, folder))
    return jobs.table_counts(wh, [("stg", jobs.STAGING_TABLES)])


def model_load_run(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark)
    sources = SourceSet(spark, folder)
    jobs.load_staging(wh, sources)
    jobs.load_model(wh, sources)
    return jobs.table_counts(wh, [("dds", jobs.MODEL_TABLES)])


def mart_load_run(spark: SparkSession, folder: str) -> DataFrame:
    wh = new_warehouse(spark)
    jobs.run_warehouse(wh, SourceSet(spark, folder), LEDGER_AS_OF, SETTLEMENT_SINCE, SETTLEMENT_AS_OF)
    return jobs.table_counts(wh, [("cdm", jobs.MART_TABLES)])


def warehouse_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Sources to staging, model and marts in one run; returns the stored settlement."""
    wh = new_warehouse(spark)
    jobs.run_warehouse(wh, SourceSet(spark, folder), LEDGER_AS_OF, SETTLEMENT_SINCE, SETTLEMENT_AS_OF)
    return wh.read("cdm", "dm_settlement_report").select(*marts.SETTLEMENT_COLUMNS)


ALL_TABLES = [("stg", jobs.STAGING_TABLES), ("dds", jobs.MODEL_TABLES), ("cdm", jobs.MART_TABLES)]


def warehouse_replay_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole warehouse run twice on unchanged sources; table sizes after the second run."""
    wh = new_warehouse(spark)
    sources = SourceSet(spark, folder)
    for _ in range(2):
        jobs.run_warehouse(wh, sources, LEDGER_AS_OF, SETTLEMENT_SINCE, SETTLEMENT_AS_OF)
    return jobs.table_counts(wh, ALL_TABLES)


def warehouse_restart_run(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped after every data write (before any cursor moves), then run again."""
    wh = new_warehouse(spark)
    sources = SourceSet(spark, folder)
    jobs.run_warehouse(wh, sources, LEDGER_AS_OF, SETTLEMENT_SINCE, SETTLEMENT_AS_OF, move_cursors=False)
    jobs.run_warehouse(wh, sources, LEDGER_AS_OF, SETTLEMENT_SINCE, SETTLEMENT_AS_OF)
    return jobs.table_counts(wh, ALL_TABLES)


def append_batch_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The staged deliveries written twice under one batch id, read back: stored once."""
    wh = new_warehouse(spark)
    wh.ensure_tables(("stg",))
    rows = model_for(spark, folder).staged_deliveries
    for _ in range(2):
        wh.write_batch(rows, "stg", "delivery", batch_name(1))
    return wh.read("stg", "delivery").select(*staging.DELIVERY_COLUMNS)


def mart_period_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger for January, February, then January again; the stored ledger."""
    wh = new_warehouse(spark)
    sources = SourceSet(spark, folder)
    jobs.load_staging(wh, sources)
    jobs.load_model(wh, sources)
    wh.ensure_tables(("cdm",))
    for as_of in (LEDGER_AS_OF, dt.datetime(2024, 3, 10, 8, 30, 0), LEDGER_AS_OF):
        jobs.build_ledger(wh, as_of)
    return wh.read("cdm", "dm_courier_ledger").select(*marts.LEDGER_COLUMNS)


def legacy_stage_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Readable legacy documents re-staged as valid JSON envelopes; the others are stored as rejects."""
    legacy = SourceSet(spark, folder).legacy_stage
    _quarantine(spark, legacy_stage=documents.unreadable_legacy(legacy))
    parsed = documents.normalize_legacy_payloads(legacy)
    readable = parsed.where("readable")
    latest = pick_per_key(readable, ["collection", "object_id"], ["update_ts", "id"], latest=True,
                          keep=["update_ts", "id", "payload"])
    return latest.select("collection", "object_id", F.col("payload").alias("object_value"), "update_ts")


# ---- further reports --------------------------------------------------------------------

def courier_delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery durations per courier and month over the staged deliveries."""
    return reports.courier_delivery_times(model_for(spark, folder).staged_deliveries)


def order_payment_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Closed orders whose outbox sale lines do not add up to the order's cost."""
    s = SourceSet(spark, folder)
    return reports.order_payment_mismatches(s.order_docs, s.bonus_events)


# ---- payroll ------------------------------------------------------------------------------
