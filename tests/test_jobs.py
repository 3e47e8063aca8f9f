"""Stored runs: a replay changes nothing, and a run stopped before its cursors moved
finishes as one clean run, table by table and row by row."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import dimensions as dims
from tallyhouse.operators import reports
from tallyhouse.plans import jobs
from tallyhouse.plans.queries import LEDGER_AS_OF, SETTLEMENT_AS_OF, SETTLEMENT_SINCE
from tallyhouse.plans.warehouse import Warehouse, batch_name
from tallyhouse.schemas import SOURCES
from tallyhouse.sources.tables import SourceSet

TABLES = [("stg", t) for t in jobs.STAGING_TABLES if t != "srv_etl_settings"] + \
         [("dds", t) for t in jobs.MODEL_TABLES] + [("cdm", t) for t in jobs.MART_TABLES]


def snapshot(wh: Warehouse) -> dict[str, list[tuple]]:
    out = {}
    for layer, table in TABLES:
        df = wh.read(layer, table)
        out[table] = sorted(tuple(r) for r in df.drop(*[c for c in df.columns if c.startswith("settlement_p")])
                            .collect())
    out["cursors"] = sorted(wh.cursors("stg").items())
    return out


def run(wh, sources, move_cursors=True):
    jobs.run_warehouse(wh, sources, LEDGER_AS_OF, SETTLEMENT_SINCE, SETTLEMENT_AS_OF, move_cursors)


def test_replay_and_restart_equal_one_run(spark, data_dir, tmp_path):
    sources = SourceSet(spark, os.path.join(data_dir, "sf0.001"))
    clean = Warehouse(spark, str(tmp_path / "clean"))
    run(clean, sources)
    expected = snapshot(clean)
    assert expected["dm_courier_ledger"] and expected["fct_product_sales"]

    run(clean, sources)
    assert snapshot(clean) == expected

    restarted = Warehouse(spark, str(tmp_path / "restarted"))
    run(restarted, sources, move_cursors=False)
    run(restarted, sources)
    assert snapshot(restarted) == expected


def test_capped_document_loads_work_off_a_backlog(spark, data_dir, tmp_path):
    sources = SourceSet(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "capped"))
    seen = []
    for _ in range(3):
        jobs.load_staging(wh, sources, document_cap=200)
        seen.append(wh.read("stg", "ordersystem_orders").count())
    assert seen[0] < seen[1] <= seen[2]
    full = Warehouse(spark, str(tmp_path / "full"))
    jobs.load_staging(full, sources)
    while wh.cursors("stg")["ordersystem_orders"] < full.cursors("stg")["ordersystem_orders"]:
        jobs.load_staging(wh, sources, document_cap=200)
    assert sorted(map(tuple, wh.read("stg", "ordersystem_orders").collect())) == \
        sorted(map(tuple, full.read("stg", "ordersystem_orders").collect()))


def test_ensuring_tables_keeps_existing_rows(spark, data_dir, tmp_path):
    sources = SourceSet(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.load_staging(wh, sources)
    before = wh.count("stg", "delivery")
    listed = {(r.layer, r.table_name) for r in Warehouse(spark, wh.root).ensure_tables().collect()}
    assert ("dds", "dm_orders") in listed and ("cdm", "dm_settlement_report") in listed
    assert wh.count("stg", "delivery") == before > 0
    assert wh.read("dds", "dm_orders").count() == 0


class Stopped(Exception):
    """Raised in place of a write, as if the job had been stopped there."""


def stop_after(wh, writes, monkeypatch):
    """Let the warehouse make so many more writes of any kind, then fail."""
    left = [writes]
    for name in ("write_batch", "set_cursors", "finish_run"):
        def once(*args, _write=getattr(wh, name), **named):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            return _write(*args, **named)
        monkeypatch.setattr(wh, name, once)


def part_of(sources, share):
    """The sources as they stood earlier: rows of the growing feeds and documents up to a time."""
    early = {}
    for name, column in (("order_docs", "update_ts"), ("user_docs", "update_ts"), ("delivery_feed", "fetched_at")):
        table = sources.table(name)
        times = sorted(r[0] for r in table.select(column).collect())
        early[name] = table.where(F.col(column) <= F.lit(times[int(share * len(times))]))
    return sources.replace(**early)


@pytest.mark.parametrize("writes", [7, 15])
def test_staging_stopped_after_any_write_loses_nothing(spark, data_dir, tmp_path, monkeypatch, writes):
    """Rows that arrive between the stop and the restart are staged with those read before."""
    sources = SourceSet(spark, os.path.join(data_dir, "sf0.001"))
    root = str(tmp_path / "stopped")
    wh = Warehouse(spark, root)
    stop_after(wh, writes, monkeypatch)
    with pytest.raises(Stopped):
        jobs.load_staging(wh, part_of(sources, 0.5))
    restarted, clean = Warehouse(spark, root), Warehouse(spark, str(tmp_path / "clean"))
    for wh in (restarted, clean):
        jobs.load_staging(wh, sources)
    for table in ("ordersystem_orders", "ordersystem_users", "delivery"):
        rows = [sorted(map(tuple, wh.read("stg", table).collect())) for wh in (restarted, clean)]
        assert rows[0] == rows[1] and rows[0]


def test_orders_of_a_user_who_changed_login_keep_one_id(spark, data_dir, tmp_path):
    sources = SourceSet(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    moved = sources.user_docs.withColumn("login", F.concat("login", F.lit("-new"))).withColumn(
        "update_ts", F.col("update_ts") + F.expr("INTERVAL 4000 DAYS"))
    for users, orders in ((sources.user_docs, part_of(sources, 0.5).order_docs),
                          (sources.user_docs.unionByName(moved), sources.order_docs)):
        now = sources.replace(user_docs=users, order_docs=orders)
        jobs.load_staging(wh, now)
        jobs.load_model(wh, now)
    stored = wh.read_raw("dds", "dm_orders")
    assert stored.groupBy("order_key", "_batch_id").count().where("count > 1").isEmpty()
    ids = sorted(r.id for r in wh.read("dds", "dm_orders").select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    once = Warehouse(spark, str(tmp_path / "once"))
    jobs.load_for(once, now, "dm_users")
    people = [sorted(tuple(r) for r in w.read("dds", "dm_users").drop("id").collect()) for w in (wh, once)]
    assert people[0] == people[1] and people[0]
    checks = reports.model_key_checks({t: wh.read("dds", t) for t in jobs.MODEL_TABLES})
    assert checks.count() == 19 and checks.where("violations > 0").isEmpty()


def test_a_login_passes_to_its_latest_holder(spark, tmp_path):
    """Made-up users: Bo takes Al's login, then Al comes back with another one and the id of before."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables(("dds",))
    seen = []
    for n, (user, login) in enumerate([("al", "x"), ("bo", "x"), ("cy", "y"), ("al", "z")], start=1):
        staged = spark.createDataFrame([(user, user.title(), login, dt.datetime(2024, 1, n))],
                                       "_id string, name string, login string, update_ts timestamp_ntz")
        built = dims.dim_users(staged, wh.read("dds", "dm_users", batch_name(n)))
        wh.write_batch(built.delta, "dds", "dm_users", batch_name(n))
        seen.append({r.user_login: (r.user_id, r.id) for r in wh.read("dds", "dm_users").collect()})
    # While Al has no login, the row stays: orders refer to it.
    assert seen == [{"x": ("al", 1)}, {"x": ("bo", 2), None: ("al", 1)},
                    {"x": ("bo", 2), "y": ("cy", 3), None: ("al", 1)}, {"x": ("bo", 2), "y": ("cy", 3), "z": ("al", 1)}]


def test_a_restaurant_accepted_later_gets_its_earlier_products(spark, data_dir, tmp_path):
    """The restaurant has no name at first, so its menus are left out until a version names it."""
    sources = SourceSet(spark, os.path.join(data_dir, "sf0.001"))
    docs = sources.restaurant_docs
    one = docs.agg(F.min("_id")).first()[0]
    unnamed = docs.withColumn("name", F.when(F.col("_id") != one, F.col("name")))
    last = docs.where(F.col("_id") == one).withColumn("update_ts", F.col("update_ts") + F.expr("INTERVAL 900 DAYS"))
    wh, once = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "once"))
    jobs.load_for(wh, sources.replace(restaurant_docs=unnamed), "dm_products")
    first = wh.read("dds", "dm_products").count()
    both = sources.replace(restaurant_docs=unnamed.unionByName(last))
    for w in (wh, once):
        jobs.load_for(w, both, "dm_products")
    rows = [sorted(tuple(r) for r in w.read("dds", "dm_products").drop("id", "restaurant_id").collect()) for w in (wh, once)]
    assert rows[0] == rows[1] and len(rows[0]) > first


def test_key_checks_count_every_row_that_breaks_a_key(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables(("dds",))
    tables = {t: wh.read("dds", t) for t in jobs.MODEL_TABLES}
    tables["dm_couriers"] = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b")], "id long, courier_id string")
    tables["dm_delivery"] = spark.createDataFrame([(1, 1), (2, 9), (3, 9), (4, None)], "id long, courier_id long")
    got = {tuple(r[:3]): tuple(r[3:]) for r in reports.model_key_checks(tables).where("rows_checked > 0").collect()}
    assert got == {("dm_couriers", "id", "unique"): (4, 0), ("dm_couriers", "courier_id", "unique"): (4, 3),
                   ("dm_delivery", "id", "unique"): (4, 0), ("dm_delivery", "courier_id", "reference"): (4, 3)}


def test_a_second_run_stores_no_reject_again(spark, data_dir, tmp_path):
    sources = SourceSet(spark, os.path.join(data_dir, "sf0.01"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.load_staging(wh, sources)
    first = wh.read_raw("stg", "rejects").count()
    jobs.load_staging(wh, sources)
    assert wh.read_raw("stg", "rejects").count() == first > 0


def test_equal_refused_rows_each_count_once(spark, tmp_path):
    """Made-up ranks: of three equal rows, the first run sees one and the second all."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables(("stg", "dds"))
    rank = spark.createDataFrame([("bonus_ranks", "1", ["bonus_percent_nonnegative"], "{}")],
                                 "source string, row_key string, rules array<string>, payload string")
    for run, copies in enumerate((1, 3, 3), start=1):
        rows = rank
        for _ in range(copies - 1):
            rows = rows.unionByName(rank)
        jobs.write_rejects(wh, "stg", rows, batch_name(run), "bonus_ranks")
    stored = wh.read_raw("stg", "rejects").groupBy("_batch_id").count().collect()
    assert {r["_batch_id"]: r["count"] for r in stored} == {batch_name(1): 1, batch_name(2): 2}
    assert {tuple(r) for r in jobs.rejects_by_run(wh).collect()} == {
        (1, "bonus_ranks", "bonus_percent_nonnegative", 1), (2, "bonus_ranks", "bonus_percent_nonnegative", 2)}


def test_a_partition_written_again_without_rows_is_empty(spark, data_dir, tmp_path):
    sources = SourceSet(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run(wh, sources)
    period = wh.read("cdm", "dm_courier_ledger")
    assert period.count()
    wh.write_batch(period.limit(0), "cdm", "dm_courier_ledger", settlement_period="2024-01")
    assert wh.read("cdm", "dm_courier_ledger").count() == 0


def menus_with_a_refused_item(spark, versions):
    """Sources with one made-up restaurant whose menu has, in each version, an item without a price."""
    menu = [("p1", "Soup", Decimal("10.00")), ("p2", "Tea", None)]
    docs = [("r1", "Cafe", menu, dt.datetime(2024, month, 1)) for month in range(1, versions + 1)]
    users = [("u1", "Ann", "ann", dt.datetime(2024, 1, 1))]
    orders = [{"_id": f"o{n}", "restaurant": {"id": "r1"}, "user": {"id": "u1"}, "date": "2024-01-05 10:00:00",
               "final_status": status, "update_ts": dt.datetime(2024, month, 5)}
              for month, changed in enumerate([{1: "OPEN"}, {1: "CLOSED", 2: "OPEN"}][:versions], start=1)
              for n, status in changed.items()]
    ranks = [(n, "Bronze", Decimal("-0.1"), Decimal(0)) for n in range(1, versions + 1)]
    rows = {"restaurant_docs": docs, "user_docs": users, "order_docs": orders, "bonus_ranks": ranks, "etl_cursors": [],
            "delivery_feed": []}
    return SourceSet(spark, None, {name: spark.createDataFrame(found, SOURCES[name]) for name, found in rows.items()})


def test_each_run_stores_the_menu_items_it_refuses(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for versions in (1, 2):
        jobs.load_for(wh, menus_with_a_refused_item(spark, versions), "dm_products")
    stored = wh.read_raw("dds", "rejects").where("source = 'dm_products'").select("_batch_id", "row_key", "rules")
    assert sorted(map(tuple, stored.collect())) == [(batch_name(1), "r1|2024-01-01 00:00:00|1", ["price_null"]),
                                                    (batch_name(2), "r1|2024-02-01 00:00:00|1", ["price_null"])]


def test_rejects_are_counted_by_run_when_both_runs_refuse_menu_items(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for versions in (1, 2):
        sources = menus_with_a_refused_item(spark, versions)
        jobs.load_staging(wh, sources, tables=["bonussystem_ranks", "ordersystem_restaurants"])
        jobs.load_model(wh, sources, tables=["dm_restaurants", "dm_products"])
    counted = jobs.rejects_by_run(wh).where("table_name = 'bonus_ranks'")
    assert sorted(map(tuple, counted.collect())) == [(run, "bonus_ranks", "bonus_percent_nonnegative", 1) for run in (1, 2)]
