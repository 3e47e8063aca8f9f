"""Data-quality, reconciliation and audit reports over the raw sources and the model.

All reports are set operations (group, anti-join, window per key); none gathers a
table on the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import violations
from tallyhouse.functions.times import format_micros, parse_text_time, time_literal
from tallyhouse.operators.dimensions import MAX_YEAR, MIN_YEAR, timestamp_events
from tallyhouse.operators.documents import (
    bonus_transactions, explode_menu, explode_product_payments, menu_item_rules,
)
from tallyhouse.operators.keys import running_max_before
from tallyhouse.operators.merge import pick_per_key
from tallyhouse.operators.staging import conform_deliveries, delivery_rules, first_delivery_per_order


def _out_of_years(c: Column) -> Column:
    return (F.year(c) < MIN_YEAR) | (F.year(c) > MAX_YEAR)


def delivery_feed_violations(feed: DataFrame) -> DataFrame:
    """Each raw feed row that breaks a row rule, with the rules it breaks (sorted)."""
    typed = conform_deliveries(feed)
    rules = delivery_rules(typed) + [("year_range", _out_of_years(F.col("order_ts")) | _out_of_years(F.col("delivery_ts")))]
    tagged = typed.select("order_id", "delivery_id", "fetched_at", violations(rules).alias("violations"))
    return tagged.where(F.size("violations") > 0)


def menu_item_violations(restaurants: DataFrame) -> DataFrame:
    items = explode_menu(restaurants)
    tagged = items.select("restaurant_id", "update_ts", "pos", violations(menu_item_rules()).alias("violations"))
    return tagged.where(F.size("violations") > 0)


def _repeats(df: DataFrame, table: str, parts: list[Column]) -> DataFrame:
    key = F.concat_ws("|", *parts)
    return (df.select(key.alias("key_value")).groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1).select(F.lit(table).alias("table_name"), "key_value", "rows"))


def repeated_source_keys(order_docs: DataFrame, restaurant_docs: DataFrame, user_docs: DataFrame,
                         courier_feed: DataFrame, delivery_feed: DataFrame, bonus_users: DataFrame) -> DataFrame:
    """Keys that occur more than once in the raw sources."""
    out = _repeats(order_docs, "order_docs", [F.col("_id"), format_micros("update_ts")])
    out = out.unionByName(_repeats(restaurant_docs, "restaurant_docs", [F.col("_id"), format_micros("update_ts")]))
    out = out.unionByName(_repeats(user_docs, "user_docs", [F.col("_id"), format_micros("update_ts")]))
    out = out.unionByName(_repeats(courier_feed, "courier_feed", [F.col("_id"), format_micros("fetched_at")]))
    out = out.unionByName(_repeats(delivery_feed, "delivery_feed", [F.col("order_id")]))
    out = out.unionByName(_repeats(bonus_users, "bonus_users", [F.col("order_user_id")]))
    latest_users = pick_per_key(user_docs, ["_id"], ["update_ts"], latest=True, keep=["update_ts", "login"])
    return out.unionByName(_repeats(latest_users, "user_login", [F.col("login")]))


def source_foreign_keys(order_docs: DataFrame, restaurant_docs: DataFrame, user_docs: DataFrame,
                        courier_feed: DataFrame, delivery_feed: DataFrame, bonus_events: DataFrame,
                        bonus_users: DataFrame) -> DataFrame:
    """Child rows of the raw sources whose referenced key is missing (or NULL) in the parent."""
    def orphans(relation: str, child: DataFrame, child_key: Column, ref: Column, parent: DataFrame,
                parent_key: str) -> DataFrame:
        c = child.select(child_key.cast("string").alias("child_key"), ref.alias("parent_key"))
        p = parent.select(F.col(parent_key).alias("_pk")).distinct()
        missing = c.join(p, c["parent_key"] == p["_pk"], "left_anti")
        return missing.select(F.lit(relation).alias("relation"), "child_key", "parent_key").distinct()

    latest_orders = pick_per_key(order_docs, ["_id"], ["update_ts"], latest=True,
                                 keep=["update_ts", "restaurant"])
    tx = bonus_transactions(bonus_events).where("readable")
    lines = explode_product_payments(bonus_events)
    menu_products = explode_menu(restaurant_docs).select("product_id")
    parts = [
        orphans("order_restaurant", latest_orders, F.col("_id"), F.col("restaurant.id"), restaurant_docs, "_id"),
        orphans("order_user", order_docs, F.col("_id"), F.col("user.id"), user_docs, "_id"),
        orphans("delivery_courier", delivery_feed, F.col("order_id"), F.col("courier_id"), courier_feed, "_id"),
        orphans("delivery_order", delivery_feed, F.col("order_id"), F.col("order_id"), order_docs, "_id"),
        orphans("sale_order", tx, F.col("event_id"), F.col("order_key"), order_docs, "_id"),
        orphans("sale_product", lines, F.concat_ws("|", "event_id", "pos"), F.col("product_id"),
                menu_products, "product_id"),
        orphans("bonus_user", bonus_users, F.col("id"), F.col("order_user_id"), user_docs, "_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_order_state(order_docs: DataFrame) -> DataFrame:
    return pick_per_key(order_docs, ["_id"], ["update_ts"], latest=True,
                        keep=["update_ts", "final_status", "restaurant"]).select(
        F.col("_id").alias("order_key"), "final_status", F.col("restaurant.id").alias("restaurant_key"))


def delivery_order_reconciliation(delivery_feed: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Deliveries without orders, deliveries of unclosed orders, closed orders never delivered."""
    orders = latest_order_state(order_docs).select("order_key", "final_status")
    delivered = delivery_feed.select(F.col("order_id").alias("order_key")).distinct()
    d = delivered.withColumn("_delivered", F.lit(True))
    o = orders.withColumn("_ordered", F.lit(True))
    both = d.join(o, "order_key", "full_outer")
    closed = F.col("final_status") == "CLOSED"
    issue = (F.when(F.col("_delivered") & F.col("_ordered").isNull(), F.lit("delivery_without_order"))
             .when(F.col("_delivered") & F.col("_ordered") & ~F.coalesce(closed, F.lit(False)),
                   F.lit("delivery_for_unclosed_order"))
             .when(F.col("_delivered").isNull() & F.coalesce(closed, F.lit(False)),
                   F.lit("closed_order_without_delivery")))
    return both.select("order_key", issue.alias("issue"), "final_status").where(F.col("issue").isNotNull())


def closed_orders_without_sales(order_docs: DataFrame, bonus_events: DataFrame) -> DataFrame:
    """Closed orders with no bonus transaction, or only transactions without lines."""
    orders = latest_order_state(order_docs).where(F.col("final_status") == "CLOSED")
    tx = bonus_transactions(bonus_events).where("readable").groupBy(F.col("order_key")).agg(
        F.max(F.size(F.coalesce("payments", F.array())) > 0).alias("has_lines"))
    joined = orders.join(tx, "order_key", "left")
    reason = (F.when(F.col("has_lines").isNull(), F.lit("no_event"))
              .when(~F.col("has_lines"), F.lit("no_lines")))
    return joined.select("order_key", "restaurant_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_transactions(bonus_events: DataFrame) -> DataFrame:
    """Orders whose bonus transaction was posted more than once."""
    tx = bonus_transactions(bonus_events).where("readable").where(F.col("order_key").isNotNull())
    grouped = tx.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("events"), F.array_sort(F.collect_list("event_id")).alias("event_ids"),
        (F.count_distinct("event_value") == 1).alias("identical"))
    return grouped.where(F.col("events") > 1).select(
        "order_key", F.col("events").cast("long"), "event_ids", "identical")


def user_login_conflicts(user_docs: DataFrame) -> DataFrame:
    """Logins held by several users (each user's latest version), and the user that wins."""
    latest = pick_per_key(user_docs, ["_id"], ["update_ts"], latest=True, keep=["update_ts", "name", "login"])
    named = F.when(F.col("name").isNotNull(), F.struct("update_ts", "_id"))
    grouped = latest.groupBy("login").agg(
        F.count_distinct("_id").alias("users"), F.array_sort(F.collect_set("_id")).alias("user_ids"),
        F.max(named).alias("w"))
    return grouped.where(F.col("users") > 1).select(
        "login", F.col("users").cast("long"), "user_ids", F.col("w._id").alias("winner"))


def courier_name_changes(courier_feed: DataFrame) -> DataFrame:
    """Couriers whose name changed between snapshots: first and last name and when it changed."""
    named = courier_feed.where(F.col("name").isNotNull())
    summary = named.groupBy("_id").agg(
        F.min(F.struct("fetched_at", "name")).alias("first"), F.max(F.struct("fetched_at", "name")).alias("last"),
        F.count_distinct("name").alias("names"))
    summary = summary.where(F.col("names") > 1).select(
        F.col("_id").alias("courier_id"), F.col("first.name").alias("first_name"),
        F.col("last.name").alias("last_name"), F.col("names").cast("long"))
    changed = (named.join(summary, named["_id"] == summary["courier_id"])
               .where(F.col("name") != F.col("first_name"))
               .groupBy("courier_id").agg(F.min("fetched_at").alias("changed_at")))
    return summary.join(changed, "courier_id")


def feed_repeat_report(delivery_feed: DataFrame) -> DataFrame:
    """Deliveries returned more than once by the feed: how often, when, and how many variants."""
    body = [c for c in delivery_feed.columns if c != "fetched_at"]
    grouped = delivery_feed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct(F.struct(*[F.col(c) for c in body])).alias("variants"))
    return grouped.where(F.col("rows") > 1).select(
        "order_id", F.col("rows").cast("long"), "first_fetched_at", "last_fetched_at",
        F.col("variants").cast("long"))


def late_arrivals_behind_cursor(delivery_feed: DataFrame, cursor: dt.datetime) -> DataFrame:
    """Deliveries whose first row arrives after a cursor-only load has already moved past them.

    The cursor a load would hold at fetch time f is the larger of the stored cursor
    and the latest order time among rows fetched before f; it is computed as a
    distributed running maximum over poll times.
    """
    typed = conform_deliveries(delivery_feed).drop("cast_errors")
    per_poll = typed.groupBy("fetched_at").agg(F.max("order_ts").alias("poll_max"))
    scanned = running_max_before(per_poll, "fetched_at", "poll_max", "seen_before")
    first = first_delivery_per_order(typed)
    c = time_literal(cursor)
    joined = first.join(scanned.select("fetched_at", "seen_before"), "fetched_at")
    at_fetch = F.greatest(c, F.coalesce(F.col("seen_before"), c))
    return (joined.select("order_id", "order_ts", "fetched_at", at_fetch.alias("cursor_at_fetch"))
            .where(F.col("order_ts").isNotNull() & (F.col("order_ts") > c)
                   & (F.col("order_ts") <= F.col("cursor_at_fetch"))))


def timestamp_second_collisions(staged_orders: DataFrame, staged_deliveries: DataFrame) -> DataFrame:
    """Seconds shared by several order or delivery events."""
    events = timestamp_events(staged_orders, staged_deliveries).where(~_out_of_years(F.col("ts")))
    return (events.groupBy("ts", "special_mark").agg(F.count(F.lit(1)).alias("events"))
            .where(F.col("events") > 1).select("ts", F.col("special_mark").cast("int"), "events"))


def rows_since_cursor(cursors: DataFrame, counts: dict[str, DataFrame]) -> DataFrame:
    """For each stored cursor, the number of source rows strictly after it.

    ``counts`` maps a cursor name to a DataFrame with one time column ``t``.
    """
    parts = []
    for name, times in counts.items():
        value = cursors.where(F.col("cursor_name") == name).agg(F.max("cursor_value").alias("v")).collect()[0]["v"]
        if value is None:
            continue
        n = times.where(F.col("t") > time_literal(value)).agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(n.select(F.lit(name).alias("cursor_name"), "rows_after"))
    tally = parts[0]
    for p in parts[1:]:
        tally = tally.unionByName(p)
    return (cursors.join(F.broadcast(tally), "cursor_name", "left")
            .select("cursor_name", "cursor_value",
                    F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after")))


def feed_order_times(delivery_feed: DataFrame) -> DataFrame:
    return delivery_feed.select(parse_text_time("order_ts").alias("t"))


def courier_delivery_times(staged_deliveries: DataFrame) -> DataFrame:
    """Delivery durations per courier and calendar month of delivery.

    Duration is delivery time minus order time. The mean is an exact decimal quotient
    of microseconds, rounded half away from zero to hundredths of a minute.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("delivery_ts"))
    grouped = staged_deliveries.groupBy(
        F.col("courier_id").alias("courier_key"), F.year("delivery_ts").alias("delivery_year"),
        F.month("delivery_ts").alias("delivery_month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(micros).alias("total_us"), F.max(micros).alias("max_us"),
        F.sum(F.when(micros > 3_600_000_000, 1).otherwise(0)).alias("over_hour"))
    minute = F.lit(60_000_000).cast("decimal(20,0)")
    return grouped.select(
        "courier_key", F.col("delivery_year").cast("int"), F.col("delivery_month").cast("int"),
        F.col("deliveries").cast("long"),
        F.round(F.col("total_us").cast("decimal(38,0)") / (minute * F.col("deliveries")), 2)
        .cast("decimal(14,2)").alias("avg_minutes"),
        F.round(F.col("max_us").cast("decimal(38,0)") / minute, 2).cast("decimal(14,2)").alias("max_minutes"),
        F.col("over_hour").cast("long"))


def order_payment_mismatches(order_docs: DataFrame, bonus_events: DataFrame) -> DataFrame:
    """Closed orders whose bonus-transaction lines do not add up to the order's cost.

    Lines are valued as the sales fact stores them (quantity times price, rounded to
    six places, then to cents); an order posted twice in the outbox counts twice.
    """
    orders = pick_per_key(order_docs, ["_id"], ["update_ts"], latest=True,
                          keep=["update_ts", "final_status", "cost"]).where(F.col("final_status") == "CLOSED")
    tx = bonus_transactions(bonus_events).where("readable").select("event_id", "order_key")
    lines = explode_product_payments(bonus_events).groupBy("order_key").agg(
        F.sum(F.round(F.round(F.col("quantity") * F.col("price"), 6), 2)).alias("sale_total"))
    per_order = tx.groupBy("order_key").agg(F.count(F.lit(1)).alias("transactions")).join(
        lines, "order_key", "left")
    joined = orders.join(per_order, orders["_id"] == per_order["order_key"])
    total = F.coalesce(F.col("sale_total"), F.lit(0)).cast("decimal(14,2)")
    return joined.where(~total.eqNullSafe(F.col("cost"))).select(
        "order_key", "cost", total.alias("sale_total"), F.col("transactions").cast("long"))


# ---- keys of the stored model -----------------------------------------------------------

UNIQUE_KEYS = [("dm_restaurants", "restaurant_id"), ("dm_users", "user_login"), ("dm_couriers", "courier_id"),
               ("dm_orders", "order_key")]
OPTIONAL = {("dm_users", "user_login")}
REFERENCES = [("dm_products", "restaurant_id", "dm_restaurants"), ("dm_orders", "restaurant_id", "dm_restaurants"),
              ("dm_orders", "user_id", "dm_users"), ("dm_orders", "timestamp_id", "dm_timestamps"),
              ("dm_delivery", "courier_id", "dm_couriers"), ("fct_product_sales", "product_id", "dm_products"),
              ("fct_product_sales", "order_id", "dm_orders")]


def model_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per unique key and reference of the model: rows checked and rows that break it.

    A value breaks a unique key if it is null (a user may have no login left) or shared, and a reference if it is null or
    no id of the other table. Rows are counted per value first, so a common value is one row.
    """
    def check(table: str, column: str, rule: str, values: DataFrame, broken: Column) -> DataFrame:
        total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
        return values.agg(total(F.col("rows")).alias("rows_checked"),
                          total(F.when(broken | (F.col("value").isNull() & F.lit((table, column) not in OPTIONAL)), F.col("rows")))
                          .alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
            "rows_checked", "violations")

    def counted(table: str, column: str) -> DataFrame:
        return tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))

    checks = [check(table, column, "unique", counted(table, column), F.col("value").isNotNull() & (F.col("rows") > 1))
              for table, column in [(table, "id") for table in tables] + UNIQUE_KEYS]
    for table, column, parent in REFERENCES:
        ids = tables[parent].select(F.col("id").alias("_known")).distinct()
        values = counted(table, column).join(ids, F.col("value") == F.col("_known"), "left")
        checks.append(check(table, column, "reference", values, F.col("_known").isNull()))
    return reduce(DataFrame.unionByName, checks)
