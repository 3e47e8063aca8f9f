"""Order history and rank standing on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tallyhouse.operators import documents, history
from tallyhouse.schemas import SOURCES

T0 = dt.datetime(2023, 12, 1)


def order(key, day, version=0, restaurant="r1", status="CLOSED", cost=10):
    return {"_id": key, "restaurant": restaurant and {"id": restaurant}, "date": day, "final_status": status,
            "cost": cost and Decimal(cost), "update_ts": T0 + dt.timedelta(days=version)}


def table(spark, name, rows):
    fields = SOURCES[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SOURCES[name])


def test_current_documents_come_before_legacy_ones(spark):
    docs = table(spark, "order_docs", [
        order("o1", "2023-11-05 10:00:00", 0, status="OPEN"), order("o1", "2023-11-05 10:00:00", 1),
        order("o2", "2023-11-06 10:00:00.5", cost=None), order("o3", "someday"), order("o4", "2023-11-06 10:00:00", restaurant=None)])
    old = lambda n, key, value, kind="orders", day=1: (n, kind, key, value, T0 - dt.timedelta(days=day))
    body = lambda **values: json.dumps({"restaurant": {"id": "r1"}, "date": "2023-11-07 10:00:00", "final_status": "CLOSED"} | values)
    legacy = spark.createDataFrame([
        old(1, "o1", body(cost="99")), old(2, "l1", body(cost="1.50"), day=3), old(3, "l1", body(cost="2.50"), day=2),
        old(4, "l2", body(cost=3)), old(5, "l3", body(cost=True)), old(6, "l4", body(final_status="CANCELLED", cost=7)),
        old(7, "l5", "None"), old(8, "l6", '{"date": "2023-'), old(9, "u1", body(), kind="users")], SOURCES["legacy_stage"])
    names = table(spark, "restaurant_docs", [{"_id": "r1", "name": n, "update_ts": T0 + dt.timedelta(days=d)}
                                             for d, n in enumerate(["Old", "New"])])
    orders = history.all_orders(docs, legacy)
    assert {(r.order_key, *r.violations) for r in orders.rejected.collect()} == {
        ("o3", "date_unparsable"), ("o4", "restaurant_null")}
    assert [tuple(r) for r in history.restaurant_months(orders.accepted, names).collect()] == [
        ("r1", 2023, 11, "New", 6, 4, 5, 1, Decimal("15.50"))]
    assert sorted(r.row_key for r in documents.unreadable_legacy(legacy).collect()) == ["7", "8"]


def test_equal_thresholds_and_users_below_all_ranks(spark):
    users = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d")], SOURCES["bonus_users"])
    ranks = spark.createDataFrame([(n, name, Decimal(0), Decimal(least)) for n, name, least in (
        (1, "Bronze", 10), (2, "Copper", 10), (3, "Gold", 100))], SOURCES["bonus_ranks"])
    totals = spark.createDataFrame([("a", Decimal("9.99")), ("b", Decimal(10)), ("c", Decimal(5000)), ("x", Decimal(50))],
                                   "user_id string, total_sum decimal(14,2)")
    report = lambda n, user, rank, kind="user_rank": (n, T0, kind, json.dumps({"user_id": user, "rank_name": rank}))
    events = spark.createDataFrame([report(2, "a", "Gold"), report(1, "a", "Old"), report(3, "a", "No", "user_ranks"),
                                    (4, T0, "user_rank", '{"user_id": "a"')], SOURCES["bonus_events"])
    got = {r.user_id: tuple(r)[1:] for r in history.rank_standing(users, ranks, totals, events).collect()}
    assert got == {"a": (Decimal("9.99"), None, "Gold"), "b": (Decimal("10.00"), "Copper", None),
                   "c": (Decimal("5000.00"), "Gold", None), "d": (Decimal("0.00"), None, None)}
