"""Staging, dimension and fact loads on small hand-built rows (names and ids are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.operators import dimensions as dims
from tallyhouse.operators import documents, facts, staging
from tallyhouse.operators.keys import assign_ids
from tallyhouse.plans.warehouse import Warehouse, batch_name
from tallyhouse.schemas import SOURCES, TABLES

CURSOR = dt.datetime(2024, 1, 3)


def feed_row(order_id, order_ts, delivery_ts="2024-01-05 11:00:00", courier="c1", fetched=None, tip="5",
             address="Main st. 1"):
    return (order_id, order_ts, f"d-{order_id}", courier, address, delivery_ts, 5, Decimal("1000"),
            Decimal(tip) if tip is not None else None, fetched or dt.datetime(2024, 1, 6))


def feed(spark, rows):
    return spark.createDataFrame(rows, SOURCES["delivery_feed"])


def test_ranks_of_a_text_export_are_staged(spark, tmp_path):
    """A made-up CSV export: one id and one threshold are no numbers, and rank 1 has been staged before."""
    (tmp_path / "ranks.csv").write_text("id,name,bonus_percent,min_payment_threshold\n1,Bronze,0.01,0\n2,Silver,0.02,10.5\n"
                                        "x3,Gold,0.03,20\n4,Jade,0.04,many\n5,Onyx,-1,30\n6,Ruby,,40\n")
    export = spark.read.option("header", True).csv(str(tmp_path / "ranks.csv"))
    staged = staging.stage_ranks(export, spark.createDataFrame([(1,)], "id long"))
    assert [(r.id, r.name, r.bonus_percent) for r in staged.rows.orderBy("id").collect()] == [
        (2, "Silver", Decimal("0.02")), (6, "Ruby", None)]
    refused = {r.row_key: (r.rules, r.payload) for r in staged.rejects.collect()}
    assert {key: rules for key, (rules, _) in refused.items()} == {
        None: ["unreadable_value"], "4": ["unreadable_value"], "5": ["bonus_percent_nonnegative"]}
    assert refused[None][1] == '{"id":"x3","name":"Gold","bonus_percent":"0.03","min_payment_threshold":"20"}'


def test_cursor_is_strict_and_each_row_is_filtered(spark):
    rows = [feed_row("old", "2024-01-02 10:00:00"), feed_row("at", "2024-01-03 00:00:00"),
            feed_row("new", "2024-01-04 10:00:00")]
    staged = staging.stage_deliveries(feed(spark, rows), CURSOR).rows
    assert [r.order_id for r in staged.collect()] == ["new"]


def test_first_fetch_wins_and_rejects_are_counted(spark):
    rows = [feed_row("o1", "2024-01-04 10:00:00", fetched=dt.datetime(2024, 1, 7), courier="late"),
            feed_row("o1", "2024-01-04 10:00:00", fetched=dt.datetime(2024, 1, 6), courier="early"),
            feed_row("o2", "2024-01-04 10:00:00", delivery_ts="yesterday"),
            feed_row("o3", "2024-01-04 10:00:00", address=None)]
    batch = staging.stage_deliveries(feed(spark, rows), CURSOR)
    assert [(r.order_id, r.courier_id) for r in batch.rows.collect()] == [("o1", "early")]
    rules = sorted(tuple(r.rules) for r in batch.rejects.collect())
    assert rules == [("address_null",), ("delivery_ts_unparsable",)]
    checked = staging.check_deliveries(feed(spark, rows), CURSOR)
    assert checked.accepted.count() + checked.rejected.count() == len(rows)


def test_null_tip_and_apostrophes_survive(spark):
    rows = [feed_row("o1", "2024-01-04 10:00:00", tip=None, address="O'Brien (Jr) «house»")]
    row = staging.stage_deliveries(feed(spark, rows), CURSOR).rows.collect()[0]
    assert row.tip_sum is None and row.address == "O'Brien (Jr) «house»"


def test_same_second_deliveries_share_one_time_row(spark):
    rows = [feed_row("o1", "2024-01-04 10:00:00", delivery_ts="2024-01-05 11:00:00.100"),
            feed_row("o2", "2024-01-04 10:00:00", delivery_ts="2024-01-05 11:00:00.900")]
    staged = staging.stage_deliveries(feed(spark, rows), CURSOR).rows
    couriers = spark.createDataFrame([(1, "c1", "Courier")], "id long, courier_id string, courier_name string")
    times = dims.dim_timestamps(None, staged).table
    assert times.count() == 1
    fact = facts.fact_deliveries(staged, couriers, times).table
    assert fact.count() == 2 and fact.select("delivery_ts_id").distinct().count() == 1


def test_unknown_courier_is_reported_not_dropped_silently(spark):
    rows = [feed_row("o1", "2024-01-04 10:00:00", courier="ghost")]
    staged = staging.stage_deliveries(feed(spark, rows), CURSOR).rows
    couriers = spark.createDataFrame([(1, "c1", "Courier")], "id long, courier_id string, courier_name string")
    built = facts.fact_deliveries(staged, couriers, dims.dim_timestamps(None, staged).table)
    assert built.table.count() == 0
    assert [(r.row_key, r.missing) for r in built.unmatched.collect()] == [("o1", "courier")]


def test_courier_keeps_first_name_across_loads(spark):
    schema = SOURCES["courier_feed"]
    first = spark.createDataFrame([("c1", "Anna", dt.datetime(2024, 1, 1)), ("c1", None, dt.datetime(2023, 12, 1))],
                                  schema)
    second = spark.createDataFrame([("c1", "Anna B", dt.datetime(2024, 2, 1)), ("c2", "Boris", dt.datetime(2024, 2, 1))],
                                   schema)
    load1 = staging.stage_couriers(first)
    assert load1.rejects.count() == 1
    dim1 = dims.dim_couriers(load1.rows).table
    load2 = staging.stage_couriers(second, load1.rows)
    dim2 = dims.dim_couriers(load2.rows, dim1).table
    assert sorted(tuple(r) for r in dim2.collect()) == [(1, "c1", "Anna"), (2, "c2", "Boris")]


def test_login_conflict_latest_user_wins(spark):
    users = spark.createDataFrame(
        [("u1", "Anna", "anna_x", dt.datetime(2024, 1, 1)), ("u2", "Anna Two", "anna_x", dt.datetime(2024, 2, 1)),
         ("u3", "Other", "Anna_x", dt.datetime(2024, 1, 1)), ("u4", None, "nobody", dt.datetime(2024, 1, 1))],
        SOURCES["user_docs"])
    built = dims.dim_users(staging.latest_documents(users, staging.USER_FIELDS, CURSOR.replace(year=2023)))
    assert sorted((r.user_login, r.user_id) for r in built.table.collect()) == [("Anna_x", "u3"), ("anna_x", "u2")]
    assert built.rejects.count() == 1


def test_price_change_makes_two_versions_and_each_sale_matches_one(spark):
    def menu(price):
        return [("p1", "Soup", Decimal(price))]
    docs = spark.createDataFrame(
        [("r1", "Cafe", menu("10.00"), dt.datetime(2024, 1, 1)), ("r1", "Cafe", menu("12.00"), dt.datetime(2024, 2, 1)),
         ("r1", "Cafe", menu("12.00"), dt.datetime(2024, 2, 1))], SOURCES["restaurant_docs"])
    restaurants = dims.dim_restaurants(staging.latest_documents(docs, staging.RESTAURANT_FIELDS, CURSOR.replace(year=2022))).table
    products = dims.dim_products(docs, restaurants).table
    got = sorted((r.product_price, r.active_from, r.active_to) for r in products.collect())
    assert got == [(Decimal("10.00"), dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
                   (Decimal("12.00"), dt.datetime(2024, 2, 1), dt.datetime(2099, 12, 31))]
    ids = {r.active_from: r.id for r in products.collect()}

    def event(i, when):
        # Made-up outbox payload for one sale of p1.
        return (i, dt.datetime(2024, 3, 1), "bonus_transaction",
                f'{{"user_id": "u1", "order_id": "o{i}", "order_date": "{when}", "product_payments": '
                '[{"product_id": "p1", "product_name": "Soup", "price": 10, "quantity": 1, "product_cost": 10, '
                '"bonus_payment": 0, "bonus_grant": 1}]}')
    events = spark.createDataFrame([event(1, "2023-12-01 09:00:00"), event(2, "2024-01-15 09:00:00"),
                                    event(3, "2024-02-15 09:00:00")], SOURCES["bonus_events"])
    orders = spark.createDataFrame([(i, f"o{i}") for i in (1, 2, 3)], "id long, order_key string")
    sales = facts.fact_product_sales(events, products, orders).table
    by_event = {r.event_id: r.product_id for r in sales.collect()}
    first, second = ids[dt.datetime(2024, 1, 1)], ids[dt.datetime(2024, 2, 1)]
    assert by_event == {1: first, 2: first, 3: second}


def test_empty_inputs_give_empty_results(spark):
    empty_feed = spark.createDataFrame([], SOURCES["delivery_feed"])
    assert staging.stage_deliveries(empty_feed, CURSOR).rows.count() == 0
    empty_events = spark.createDataFrame([], SOURCES["bonus_events"])
    assert documents.explode_product_payments(empty_events).count() == 0
    assert dims.dim_timestamps(None, staging.stage_deliveries(empty_feed, CURSOR).rows).table.count() == 0


def test_ids_do_not_depend_on_partitioning(spark):
    keys = spark.range(0, 500).select(F.format_string("k%05d", (F.col("id") * 7919) % 1000).alias("k")).distinct()
    a = {r.k: r.id for r in assign_ids(keys.repartition(1), ["k"], partitions=3).collect()}
    b = {r.k: r.id for r in assign_ids(keys.repartition(13), ["k"], partitions=7, start=0).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))
    assert [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])] == sorted(a)


def test_replaying_a_batch_stores_it_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables(("stg",))
    rows = staging.stage_deliveries(feed(spark, [feed_row("o1", "2024-01-04 10:00:00")]), CURSOR).rows
    for _ in range(2):
        wh.write_batch(rows, "stg", "delivery", batch_name(1))
    wh.write_batch(rows.limit(0), "stg", "delivery", batch_name(2))
    assert wh.read("stg", "delivery").count() == 1


def test_legacy_payloads_are_repaired(spark):
    # Payloads in the old loader's quoting, written for this test.
    restaurant = ('{"name": "Cafe", "menu": "[{"_id": ObjectId("a1"), "name": "Soup (big)", "price": 120}, '
                  '{"_id": ObjectId("a2"), "name": "Tea", "price": 60.5}]"}')
    order = ('{"restaurant": "{"id": ObjectId("r1")}", "date": "2022-08-01 12:00:00.123000", '
             '"user": "{"id": ObjectId("u1")}", "order_items": "[{"id": ObjectId("a1"), "quantity": 2}]", '
             '"bonus_payment": "0", "statuses": "[{"status": "CLOSED", "dttm": datetime.datetime(2022, 8, 1, 12, 0)}]", '
             '"final_status": "CLOSED"}')
    legacy = spark.createDataFrame([(1, "restaurants", "x1", restaurant, dt.datetime(2023, 9, 1)),
                                    (2, "orders", "x2", order, dt.datetime(2023, 9, 1)),
                                    (3, "users", "x3", "None", dt.datetime(2023, 9, 1))], SOURCES["legacy_stage"])
    got = {r.id: r for r in documents.normalize_legacy_payloads(legacy).collect()}
    assert got[1].readable and got[1].name == "Cafe" and got[1].item_count == 2
    assert (got[2].restaurant_id, got[2].user_id, got[2].order_date, got[2].final_status, got[2].item_count) == (
        "r1", "u1", "2022-08-01 12:00:00.123000", "CLOSED", 1)
    assert not got[3].readable and got[3].name is None


def test_a_stored_sales_load_reads_and_matches_lines_once(spark, capsys):
    """Made-up sale of a product and an order that are unknown: storing it as unmatched repeats no join."""
    payload = ('{"user_id": "u1", "order_id": "o1", "order_date": "2024-01-15 09:00:00", "product_payments": [{"product_id": "p1", '
               '"product_name": "Soup", "price": 10, "quantity": 1, "product_cost": 10, "bonus_payment": 0, "bonus_grant": 1}]}')
    events = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), "bonus_transaction", payload)], SOURCES["bonus_events"])
    products = spark.createDataFrame([], "id long, product_id string, active_from timestamp_ntz")
    orders = spark.createDataFrame([], "id long, order_key string")
    stored = spark.createDataFrame([], TABLES["dds"]["fct_product_sales"])
    built = facts.fact_product_sales(events, products, orders, stored)
    assert sorted(r.missing for r in built.unmatched.collect()) == ["order", "product"]
    capsys.readouterr()
    built.unmatched.explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan and "Window" not in plan


def test_a_stored_sales_load_reads_payloads_once(spark, capsys):
    """Made-up payloads: one that can't be read, one with a negative price, one without payments, one good."""
    line = '{"product_id": "p1", "product_name": "Soup", "price": %s, "quantity": 1, "product_cost": 10, "bonus_payment": 0, "bonus_grant": 1}'
    payload = '{"user_id": "u1", "order_id": "o1", "order_date": "2024-01-15 09:00:00", "product_payments": [%s]}'
    texts = ['{"user_id": ', payload % (line % -5), payload % "", payload % (line % 10)]
    events = spark.createDataFrame([(n, dt.datetime(2024, 3, 1), "bonus_transaction", text) for n, text in enumerate(texts)],
                                   SOURCES["bonus_events"])
    lines, unreadable = facts.stored_sale_lines(events)
    plain = facts.sale_lines(events)
    for got, expected in ((lines.accepted, plain.accepted), (lines.rejected, plain.rejected),
                          (unreadable, documents.unreadable_events(events))):
        assert got.columns == expected.columns and got.collect() == expected.collect() and got.count() == 1
    capsys.readouterr()
    unreadable.explain()
    assert "from_json" not in capsys.readouterr().out
