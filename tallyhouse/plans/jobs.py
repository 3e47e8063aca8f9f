"""The three warehouse jobs over stored tables: staging, model and marts.

Each load writes its data as one batch and only then moves its cursor. Batch ids
are run numbers, and a run's number only advances when the whole job finishes. A run
reads only cursors that earlier runs wrote. A job stopped anywhere and started again
therefore reads the same range, and what has arrived since, rewrites the same batches
and ends as one clean run. Loads compare against earlier batches only, so a replayed
batch never sees itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.times import DEFAULT_CURSOR, time_literal
from tallyhouse.operators import dimensions as dims
from tallyhouse.operators import facts, marts, staging
from tallyhouse.operators.lookups import Resolved
from tallyhouse.plans.warehouse import BATCH, Warehouse, batch_name
from tallyhouse.sources.cursors import DELIVERY_CURSOR, DOCUMENT_CURSORS, cursor_table
from tallyhouse.session import side_by_side, small_table, written_once
from tallyhouse.sources.tables import SourceSet

STAGING_TABLES = ["bonussystem_ranks", "bonussystem_users", "bonussystem_events", "ordersystem_orders",
                  "ordersystem_restaurants", "ordersystem_users", "couriers", "delivery", "srv_etl_settings"]
MODEL_TABLES = ["dm_restaurants", "dm_timestamps", "dm_users", "dm_products", "dm_orders", "dm_couriers",
                "dm_delivery", "fct_product_sales"]
MART_TABLES = ["dm_courier_ledger", "dm_settlement_report"]
DOCUMENT_TABLES = {"ordersystem_orders": ("ordersystem_orders", staging.ORDER_FIELDS),
                   "ordersystem_restaurants": ("ordersystem_restaurants", staging.RESTAURANT_FIELDS),
                   "ordersystem_users": ("ordersystem_users", staging.USER_FIELDS)}
PRODUCTS_CURSOR = "dm_products"
ARRIVAL_CURSOR = "delivery_arrival"
# What each model table is built from: staging tables, and model tables that it refers to.
BUILT_FROM = {"dm_restaurants": (["ordersystem_restaurants"], []),
              "dm_timestamps": (["ordersystem_orders", "delivery"], []),
              "dm_users": (["ordersystem_users"], []),
              "dm_couriers": (["couriers"], []),
              "dm_products": ([], ["dm_restaurants"]),
              "dm_orders": (["ordersystem_orders"], ["dm_users", "dm_restaurants", "dm_timestamps"]),
              "dm_delivery": (["delivery"], ["dm_couriers", "dm_timestamps"]),
              "fct_product_sales": (["bonussystem_events"], ["dm_products", "dm_orders"])}


def _source_cursors(sources: SourceSet) -> dict[str, dt.datetime]:
    """Cursor values stored by the source system (tiny table, one value per name)."""
    rows = cursor_table(sources.etl_cursors).groupBy("cursor_name").agg(F.max("cursor_value").alias("v")).collect()
    return {r["cursor_name"]: r["v"] for r in rows}


def _max_in_batch(wh: Warehouse, layer: str, table: str, batch: str, column: str):
    return (wh.read_raw(layer, table).where(F.col(BATCH) == batch)
            .agg(F.max(column).alias("m")).collect()[0]["m"])


def write_rejects(wh: Warehouse, layer: str, rejects: DataFrame | None, batch: str, source: str) -> None:
    """Store the rows that ``source`` had refused, less those that earlier runs stored.

    Equal rows of the source each count: of five copies, a run that finds three stored adds two.
    """
    if rejects is not None:
        earlier = wh.read_raw(layer, "rejects").where((F.col("source") == source) & (F.col(BATCH) < batch))
        found = rejects.where(F.col("source") == source)
        wh.write_batch(found.exceptAll(earlier.select(found.columns)), layer, "rejects", batch, source=source)


# ---- staging ----------------------------------------------------------------------------

def load_staging(wh: Warehouse, sources: SourceSet, move_cursors: bool = True,
                 document_cap: int | None = None, lookback: dt.timedelta | None = None,
                 tables: Collection[str] = STAGING_TABLES, by_arrival: bool = False) -> int:
    """Load the sources of ``tables`` (all eight) into staging; returns the run number.

    With ``move_cursors=False`` every load stops after its data write, as if the job
    had been stopped there; running the job again finishes the same run. With
    ``document_cap``, each document load takes only the oldest versions up to the cap
    (ties on the last time included), so a backlog is worked off over several runs.
    ``lookback`` reads the deliveries feed again that far behind its cursor, for rows the
    feed returned late. ``by_arrival`` reads deliveries that have arrived since the last run, however
    old their orders are; only the source system's own cursor leaves orders out.
    """
    wh.ensure_tables(("stg",))
    run = wh.last_run("stage") + 1
    batch = batch_name(run)
    stored = wh.cursors("stg", before_run=run)
    given = _source_cursors(sources)

    def cursor(name: str) -> dt.datetime:
        return stored.get(name) or given.get(name) or DEFAULT_CURSOR

    def advance(reached: dict[str, dt.datetime | None]) -> None:
        if move_cursors:
            wh.set_cursors("stg", {name: max(value or cursor(name), cursor(name)) for name, value in reached.items()}, run)

    if "bonussystem_ranks" in tables:
        ranks = staging.stage_ranks(sources.bonus_ranks, wh.read("stg", "bonussystem_ranks", batch))
        wh.write_batch(ranks.rows, "stg", "bonussystem_ranks", batch)
        write_rejects(wh, "stg", ranks.rejects, batch, "bonus_ranks")

    if "bonussystem_users" in tables:
        users = staging.stage_rekeyed_table(sources.bonus_users, wh.read("stg", "bonussystem_users", batch))
        wh.write_batch(users, "stg", "bonussystem_users", batch)

    if "bonussystem_events" in tables:
        events = staging.stage_outbox(sources.bonus_events, wh.read("stg", "bonussystem_events", batch))
        wh.write_batch(events, "stg", "bonussystem_events", batch)

    for name, source in DOCUMENT_CURSORS.items():
        table, fields = DOCUMENT_TABLES[name]
        if table not in tables:
            continue
        docs = staging.stage_documents(sources.table(source), fields, cursor(name), cap=document_cap)
        wh.write_batch(docs, "stg", table, batch)
        advance({name: _max_in_batch(wh, "stg", table, batch, "update_ts")})

    def load_couriers() -> None:
        couriers = staging.stage_couriers(sources.courier_feed, wh.read("stg", "couriers", batch))
        wh.write_batch(couriers.rows, "stg", "couriers", batch)
        write_rejects(wh, "stg", couriers.rejects, batch, "courier_feed")

    def load_deliveries() -> DataFrame:
        deliveries = staging.stage_deliveries(feed, mark, wh.read("stg", "delivery", batch), lookback)
        wh.write_batch(deliveries.rows, "stg", "delivery", batch)
        return deliveries.rejects

    loads = [load_couriers] if "couriers" in tables else []
    if "delivery" in tables:
        feed, mark = sources.delivery_feed, cursor(DELIVERY_CURSOR)
        if by_arrival:
            mark = given.get(DELIVERY_CURSOR) or DEFAULT_CURSOR
            # The last poll is read again: it may have been read while it was still arriving.
            feed = feed.where(F.col("fetched_at") >= time_literal(cursor(ARRIVAL_CURSOR)))
            loads.insert(0, lambda: feed.agg(F.max("fetched_at").alias("m")).collect()[0]["m"])
        loads.append(load_deliveries)
    done = side_by_side(wh.spark, *loads)
    if "delivery" in tables:
        # Both feeds' rejects go to one table, so these wait until the couriers' are written.
        _, last_order = side_by_side(wh.spark, lambda: write_rejects(wh, "stg", done[-1], batch, "delivery_feed"),
                                     lambda: _max_in_batch(wh, "stg", "delivery", batch, "order_ts"))
        advance({DELIVERY_CURSOR: last_order} | ({ARRIVAL_CURSOR: done[0]} if by_arrival else {}))

    if move_cursors:
        wh.finish_run("stage", run)
        wh.compact_changed("stg", run, tables)
    return run


# ---- model ------------------------------------------------------------------------------

def _new_staged(wh: Warehouse, table: str, after: str) -> DataFrame:
    """Rows staged in batches after ``after`` (the last staging run the model has read)."""
    return wh.read_raw("stg", table).where(F.col(BATCH) > F.lit(after)).drop(BATCH)


def _pending(wh: Warehouse, table: str, run: int) -> DataFrame:
    """Rows left unmatched by the previous model run."""
    return wh.read_raw("dds", table).where(F.col(BATCH) == batch_name(run - 1)).drop(BATCH)


def _store_unmatched(wh: Warehouse, built: dims.Built | Resolved, batch: str, target: str) -> DataFrame:
    """All rows that a load left unmatched; those that no earlier run found are stored with this one."""
    missed = written_once(built.unmatched.distinct(), "unmatched")
    earlier = wh.read_raw("dds", "unmatched").where((F.col("target") == target) & (F.col(BATCH) < batch))
    wh.write_batch(missed.join(earlier, ["target", "row_key", "missing"], "left_anti"), "dds", "unmatched", batch,
                   target=target)
    return missed


def _store_dimension(wh: Warehouse, table: str, built: dims.Built, batch: str) -> None:
    """Write the rows a load added or changed as this run's batch."""
    wh.write_batch(built.delta, "dds", table, batch)
    # The sales load refuses whole events as well as single lines.
    for source in (table, "bonus_events") if table == "fct_product_sales" else (table,):
        write_rejects(wh, "dds", built.rejects, batch, source)


def _product_versions(docs: DataFrame, mark: dt.datetime, before: DataFrame, now: DataFrame) -> DataFrame:
    """Restaurant versions after ``mark``, and earlier ones of restaurants that this run has added."""
    added = now.join(before, "restaurant_id", "left_anti").select(F.col("restaurant_id").alias("_id"))
    missed = docs.where(F.col("update_ts") <= time_literal(mark)).join(added, "_id", "left_semi")
    return docs.where(F.col("update_ts") > time_literal(mark)).unionByName(missed.select(docs.columns))


def load_model(wh: Warehouse, sources: SourceSet, move_cursors: bool = True,
               tables: Collection[str] = MODEL_TABLES) -> int:
    """Build dimensions and facts from newly staged rows, retrying earlier unmatched rows.

    A run marks all staged rows as read. Name fewer ``tables`` only in a warehouse that
    never needs the others, and name all that they refer to (see ``load_for``).
    """
    wh.ensure_tables(("dds",))
    run = wh.last_run("model") + 1
    batch = batch_name(run)
    seen = batch_name(wh.read_upto("model"))
    staged_upto = wh.last_run("stage")

    def before(table: str) -> DataFrame:
        return wh.read("dds", table, batch)

    def now(table: str) -> DataFrame:
        return wh.read("dds", table)

    def staged(table: str) -> DataFrame:
        return _new_staged(wh, table, seen)

    if "dm_orders" in tables:
        # Times and orders need a few fields of each payload; they are read from the JSON once.
        new_orders = written_once(dims.order_fields(staged("ordersystem_orders")), "order_fields")
    else:
        new_orders = staged("ordersystem_orders")

    if "dm_restaurants" in tables:
        built = dims.dim_restaurants(staged("ordersystem_restaurants"), before("dm_restaurants"))
        _store_dimension(wh, "dm_restaurants", built, batch)

    def load_timestamps() -> None:
        built = dims.dim_timestamps(new_orders, staged("delivery"), before("dm_timestamps"))
        _store_dimension(wh, "dm_timestamps", built, batch)

    def load_couriers() -> None:
        built = dims.dim_couriers(staged("couriers"), before("dm_couriers"))
        _store_dimension(wh, "dm_couriers", built, batch)

    # Couriers have no rejects, so the two loads write to different tables.
    side_by_side(wh.spark, *[load for table, load in (("dm_timestamps", load_timestamps), ("dm_couriers", load_couriers))
                   if table in tables])

    if "dm_users" in tables:
        built = dims.dim_users(staged("ordersystem_users"), before("dm_users"))
        _store_dimension(wh, "dm_users", built, batch)

    if "dm_products" in tables:
        products_mark = wh.cursors("dds", before_run=run).get(PRODUCTS_CURSOR) or DEFAULT_CURSOR
        versions = _product_versions(sources.restaurant_docs, products_mark, before("dm_restaurants"),
                                     now("dm_restaurants"))
        built = dims.dim_products(versions, now("dm_restaurants"), before("dm_products"),
                                  wh.read("stg", "ordersystem_restaurants"))
        _store_dimension(wh, "dm_products", built, batch)
        _store_unmatched(wh, built, batch, "dim_products")

    if "dm_orders" in tables:
        waiting = _pending(wh, "pending_orders", run)
        candidates = staged("ordersystem_orders").unionByName(waiting)
        users = now("dm_users").where("user_login is not null")
        built = dims.dim_orders(new_orders.unionByName(dims.order_fields(waiting)), users, now("dm_restaurants"), now("dm_timestamps"),
                                before("dm_orders"))
        _store_dimension(wh, "dm_orders", built, batch)
        missed = _store_unmatched(wh, built, batch, "dim_orders")
        wh.write_batch(candidates.join(missed.select(F.col("row_key").alias("object_id")).distinct(),
                                       "object_id", "left_semi"), "dds", "pending_orders", batch)

    if "dm_delivery" in tables:
        candidates = staged("delivery").unionByName(_pending(wh, "pending_deliveries", run))
        known = before("dm_delivery")
        resolved = facts.match_new_deliveries(candidates, now("dm_couriers"), now("dm_timestamps"), known)

        def keep_unmatched() -> None:
            missed = _store_unmatched(wh, resolved, batch, "fact_deliveries")
            wh.write_batch(candidates.join(missed.select(F.col("row_key").alias("order_id")).distinct(),
                                           "order_id", "left_semi"), "dds", "pending_deliveries", batch)

        side_by_side(wh.spark, keep_unmatched,
                     lambda: _store_dimension(wh, "dm_delivery", facts.number_deliveries(resolved, known), batch))

    if "fct_product_sales" in tables:
        candidates = staged("bonussystem_events").unionByName(_pending(wh, "pending_events", run))
        built = facts.fact_product_sales(candidates, now("dm_products"), now("dm_orders"),
                                         before("fct_product_sales"))
        _store_dimension(wh, "fct_product_sales", built, batch)
        missed = _store_unmatched(wh, built, batch, "fact_product_sales")
        waiting = missed.select(F.split("row_key", r"\|").getItem(0).cast("long").alias("id")).distinct()
        wh.write_batch(candidates.join(waiting, "id", "left_semi"), "dds", "pending_events", batch)

    if move_cursors:
        if "dm_products" in tables:
            newer = sources.restaurant_docs.where(F.col("update_ts") > time_literal(products_mark))
            wh.set_cursors("dds", {PRODUCTS_CURSOR: newer.agg(F.max("update_ts").alias("m")).collect()[0]["m"]}, run)
        wh.finish_run("model", run, read_upto=staged_upto)
        wh.compact_changed("dds", run, tables)
    return run


def load_for(wh: Warehouse, sources: SourceSet, *targets: str) -> None:
    """Stage and load the model tables ``targets`` and all that they are built from, in one run."""
    staged, tables, todo = set(), set(), list(targets)
    while todo:
        table = todo.pop()
        inputs, refers_to = BUILT_FROM[table]
        tables.add(table)
        staged.update(inputs)
        todo += refers_to
    load_staging(wh, sources, tables=staged)
    load_model(wh, sources, tables=tables)


# ---- marts ------------------------------------------------------------------------------

def build_marts(wh: Warehouse, ledger_as_of: dt.datetime, since: dt.datetime, as_of: dt.datetime) -> None:
    """Rebuild the ledger's month and the settlement's date; failing rows go to rejects."""
    build_ledger(wh, ledger_as_of)
    build_settlement(wh, since, as_of)


def build_ledger(wh: Warehouse, as_of: dt.datetime) -> None:
    """Store the ledger of the month before ``as_of``, with a digest of the facts it was computed from."""
    wh.ensure_tables(("cdm",))
    facts_of = [wh.read("dds", table) for table in ("dm_delivery", "dm_timestamps", "dm_couriers")]
    start, _ = marts.previous_month(as_of)
    period = f"{start.year:04d}-{start.month:02d}"
    inputs = Observation("ledger inputs")
    rows = written_once(marts.courier_ledger(*facts_of, as_of, inputs), "ledger")
    seen = small_table(wh.spark, [(inputs.get["facts"], inputs.get["digest"])], "facts long, digest decimal(38,0)")
    side_by_side(
        wh.spark,
        lambda: wh.write_batch(marts.check_mart(rows, "courier_ledger").accepted, "cdm", "dm_courier_ledger",
                               settlement_period=period),
        lambda: wh.write_batch(seen, "cdm", "ledger_inputs", settlement_period=period),
        lambda: wh.write_batch(marts.mart_violations(rows, "courier_ledger"), "cdm", "rejects", period,
                               source="dm_courier_ledger"))


def build_settlement(wh: Warehouse, since: dt.datetime, as_of: dt.datetime) -> None:
    wh.ensure_tables(("cdm",))
    rows = written_once(marts.settlement_report(
        wh.read("dds", "dm_orders"), wh.read("dds", "dm_timestamps"), wh.read("dds", "fct_product_sales"),
        wh.read("dds", "dm_restaurants"), since, as_of), "settlement")
    checked = marts.check_mart(rows, "settlement")
    day = as_of.date().isoformat()
    wh.write_batch(checked.accepted, "cdm", "dm_settlement_report", settlement_date=day)
    wh.write_batch(marts.mart_violations(rows, "settlement"), "cdm", "rejects", day, source="dm_settlement_report")


# ---- whole runs -------------------------------------------------------------------------

def run_warehouse(wh: Warehouse, sources: SourceSet, ledger_as_of: dt.datetime, since: dt.datetime,
                  as_of: dt.datetime, move_cursors: bool = True) -> None:
    load_staging(wh, sources, move_cursors)
    load_model(wh, sources, move_cursors)
    build_marts(wh, ledger_as_of, since, as_of)


def table_counts(wh: Warehouse, layers: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Row count of each stored table (only the counts reach the driver)."""
    rows = [(table, wh.count(layer, table)) for layer, tables in layers for table in tables]
    return small_table(wh.spark, rows, "table_name string, rows long")


# ---- what the runs did ------------------------------------------------------------------

def rejects_by_run(wh: Warehouse) -> DataFrame:
    """Stored rejects of staging, and unmatched rows of the model, per run and rule."""
    run = F.col(BATCH).cast("int").alias("run")
    refused = wh.read_raw("stg", "rejects").select(run, F.col("source").alias("table_name"), F.explode("rules").alias("rule"))
    missed = wh.read_raw("dds", "unmatched").select(run, F.col("target").alias("table_name"),
                                                    F.concat(F.lit("no_"), "missing").alias("rule"))
    return refused.unionByName(missed).groupBy("run", "table_name", "rule").agg(F.count(F.lit(1)).alias("rows"))


# Relational sources, the staging tables they go to, and where those keep the source's id.
RELATIONAL = {"bonus_events": ("bonussystem_events", "id"), "bonus_users": ("bonussystem_users", "source_id"),
              "bonus_ranks": ("bonussystem_ranks", "id")}


def load_relational(wh: Warehouse, sources: SourceSet) -> DataFrame:
    """Stage the rows that the relational sources have added since the last run.

    One row for each source: rows read and staged by this run, and the largest id staged by now.
    """
    run = load_staging(wh, sources, tables=[table for table, _ in RELATIONAL.values()])
    batch = batch_name(run)
    rows = []
    for source, (table, key) in RELATIONAL.items():
        staged = wh.read_raw("stg", table).agg(
            F.coalesce(F.max(F.when(F.col(BATCH) < batch, F.col(key))), F.lit(-1)).alias("mark"),
            F.count(F.when(F.col(BATCH) == batch, 1)).alias("added"), F.max(key).alias("last")).collect()[0]
        read = sources.table(source).where(F.col("id") > staged["mark"]).count()
        rows.append((source, run, read, staged["added"], staged["last"]))
    return small_table(wh.spark, rows, "table_name string, run int, rows_read long, rows_staged long, last_id long")
