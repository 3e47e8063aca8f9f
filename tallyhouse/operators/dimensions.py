"""Dimensions built from staged rows, with stable surrogate ids.

Every builder takes the new staged rows and, for incremental loads, the current
dimension (``existing``). Ids of known keys never change; new keys are numbered
after the current maximum in ascending key order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.times import OPEN_END, parse_text_time, time_literal, truncate_to_second
from tallyhouse.operators.documents import explode_menu, menu_item_rules, menu_listings
from tallyhouse.operators.keys import assign_ids
from tallyhouse.operators.lookups import Lookup, resolve
from tallyhouse.operators.merge import insert_if_absent, pick_per_key
from tallyhouse.operators.quality import as_rejects, check_rows
from tallyhouse.schemas import USER_PAYLOAD, struct

# The payload fields the order and restaurant dimensions read.
ORDER_KEYS = struct(("restaurant", T.StructType([T.StructField("id", T.StringType())])), ("date", T.StringType()),
                    ("user", T.StructType([T.StructField("id", T.StringType())])), ("final_status", T.StringType()))
RESTAURANT_NAME = struct(("name", T.StringType()))

MIN_YEAR, MAX_YEAR = 2022, 2499
ORDER_MARK, DELIVERY_MARK = 0, 1


@dataclass
class Built:
    """A dimension or fact after a load, with what was refused or left unmatched."""

    table: DataFrame
    rejects: DataFrame | None = None
    unmatched: DataFrame | None = None
    # Rows this load adds or changes (what an incremental writer stores).
    delta: DataFrame | None = None


def max_id(existing: DataFrame | None) -> int:
    if existing is None:
        return 0
    value = existing.agg(F.max("id").alias("m")).collect()[0]["m"]
    return int(value or 0)


def number_new_keys(new_rows: DataFrame, existing: DataFrame | None, keys: list[str],
                    order: list[str] | None = None) -> DataFrame:
    """Give rows whose key is new an id after the current maximum, in ascending ``order`` (by default, the key's)."""
    if existing is not None:
        new_rows = new_rows.join(existing.select(*keys), keys, "left_anti")
    return assign_ids(new_rows, order or keys, start=max_id(existing))


def with_ids(changes: DataFrame, existing: DataFrame | None, keys: list[str], update: list[str],
             columns: list[str], order: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert ``changes`` into ``existing``: known keys keep their id and take ``update``.

    Returns the next snapshot and the rows that changed or are new.
    """
    fresh = number_new_keys(changes, existing, keys, order).select(*columns)
    if existing is None:
        return fresh, fresh
    known = (existing.alias("t").join(changes.alias("c"), keys, "left")
             .select(*[F.col(k) for k in keys],
                     *[(F.coalesce(F.col(f"c.{c}"), F.col(f"t.{c}")) if c in update else F.col(f"t.{c}")).alias(c)
                       for c in columns if c not in keys],
                     F.col(f"c.{update[0]}").isNotNull().alias("_touched")))
    table = known.select(*columns).unionByName(fresh)
    delta = known.where("_touched").select(*columns).unionByName(fresh)
    return table, delta


# ---- document fields ------------------------------------------------------------------
# Builders accept staged documents either as envelopes (object_id, object_value JSON,
# update_ts), as stored in staging, or as typed document rows (_id, fields..., update_ts).

def _typed(staged: DataFrame, payload: T.StructType) -> DataFrame:
    if "object_value" in staged.columns:
        return staged.select("object_id", "update_ts", F.from_json("object_value", payload).alias("p")).select(
            "object_id", "update_ts", *[F.col(f"p.{f.name}").alias(f.name) for f in payload.fields])
    return staged.select(F.col("_id").alias("object_id"), "update_ts", *[f.name for f in payload.fields])


def order_fields(staged: DataFrame) -> DataFrame:
    """object_id, update_ts, restaurant_key, user_key, date_text, final_status; rows that have them stay as they are."""
    if "restaurant_key" in staged.columns:
        return staged
    return _typed(staged, ORDER_KEYS).select(
        "object_id", "update_ts", F.col("restaurant.id").alias("restaurant_key"), F.col("user.id").alias("user_key"),
        F.col("date").alias("date_text"), "final_status")


def restaurant_fields(staged: DataFrame) -> DataFrame:
    return _typed(staged, RESTAURANT_NAME)


def user_fields(staged: DataFrame) -> DataFrame:
    return _typed(staged, USER_PAYLOAD)


# ---- restaurants ----------------------------------------------------------------------

def dim_restaurants(staged: DataFrame, existing: DataFrame | None = None) -> Built:
    """One row per restaurant with its latest name (overwritten in place)."""
    latest = pick_per_key(restaurant_fields(staged), ["object_id"], ["update_ts"], latest=True)
    checked = check_rows(latest, [("name_null", F.col("name").isNull())])
    changes = checked.accepted.select(
        F.col("object_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
        F.col("update_ts").alias("active_from"), time_literal(OPEN_END).alias("active_to"))
    cols = ["id", "restaurant_id", "restaurant_name", "active_from", "active_to"]
    table, delta = with_ids(changes, existing, ["restaurant_id"], ["restaurant_name", "active_from"], cols)
    return Built(table, as_rejects(checked.rejected, "dm_restaurants", F.col("object_id")), delta=delta)


# ---- timestamps -----------------------------------------------------------------------

def timestamp_events(staged_orders: DataFrame | None, staged_deliveries: DataFrame) -> DataFrame:
    """Every order time (mark 0: update time and parsed order date) and delivery time (mark 1)."""
    deliveries = staged_deliveries.where(F.col("delivery_ts").isNotNull()).select(
        truncate_to_second("delivery_ts").alias("ts"), F.lit(DELIVERY_MARK).alias("special_mark"))
    if staged_orders is None:
        return deliveries
    orders = order_fields(staged_orders).select(
        F.explode(F.array(F.col("update_ts"), parse_text_time("date_text"))).alias("ts"))
    orders = orders.where(F.col("ts").isNotNull()).select(
        truncate_to_second("ts").alias("ts"), F.lit(ORDER_MARK).alias("special_mark"))
    return orders.unionByName(deliveries)


def dim_timestamps(staged_orders: DataFrame | None, staged_deliveries: DataFrame,
                   existing: DataFrame | None = None) -> Built:
    """One row per (second, mark); a year outside 2022..2499 is refused."""
    seconds = insert_if_absent(timestamp_events(staged_orders, staged_deliveries).distinct(), existing, ["ts", "special_mark"])
    checked = check_rows(seconds, [("year_range", (F.year("ts") < MIN_YEAR) | (F.year("ts") > MAX_YEAR))],
                         once=existing is not None)
    rows = checked.accepted.select(
        "ts", F.year("ts").cast("short").alias("year"), F.month("ts").cast("short").alias("month"),
        F.dayofmonth("ts").cast("short").alias("day"), F.date_format("ts", "HH:mm:ss").alias("time"),
        F.to_date("ts").alias("date"), F.col("special_mark").cast("int").alias("special_mark"))
    cols = ["id", "ts", "year", "month", "day", "time", "date", "special_mark"]
    fresh = assign_ids(rows, ["ts", "special_mark"], start=max_id(existing), stored=existing is not None).select(*cols)
    table = fresh if existing is None else existing.select(*cols).unionByName(fresh)
    return Built(table, as_rejects(checked.rejected, "dm_timestamps",
                                   F.concat_ws("|", F.col("ts").cast("string"), F.col("special_mark"))), delta=fresh)


# ---- users ----------------------------------------------------------------------------

def dim_users(staged: DataFrame, existing: DataFrame | None = None) -> Built:
    """One row per login: the latest staged user (by update time, then id) holding it wins.

    A user who changes login keeps the id. A user whose login a later one takes is left out, or,
    if the table already holds the user, stays without a login: earlier orders refer to the row.
    """
    latest = pick_per_key(user_fields(staged), ["object_id"], ["update_ts"], latest=True)
    checked = check_rows(latest, [("name_null", F.col("name").isNull()),
                                  ("login_null", F.col("login").isNull())])
    winners = pick_per_key(checked.accepted, ["login"], ["update_ts", "object_id"], latest=True,
                           keep=["update_ts", "object_id", "name"])
    changes = winners.select(F.col("object_id").alias("user_id"), F.col("name").alias("user_name"),
                             F.col("login").alias("user_login"))
    cols = ["id", "user_id", "user_name", "user_login"]
    table, delta = with_ids(changes, existing, ["user_id"], ["user_login", "user_name"], cols, order=["user_login"])
    if existing is not None:
        holders = changes.select(F.col("user_login").alias("_login"), F.col("user_id").alias("_holder"))
        lost = F.col("_holder").isNotNull() & (F.col("_holder") != F.col("user_id"))
        table = table.join(holders, F.col("user_login") == F.col("_login"), "left").select(
            "id", "user_id", "user_name", F.when(~lost, F.col("user_login")).alias("user_login"))
    return Built(table, as_rejects(checked.rejected, "dm_users", F.col("object_id")), delta=delta)


# ---- couriers -------------------------------------------------------------------------

def dim_couriers(staged: DataFrame, existing: DataFrame | None = None) -> Built:
    """One row per courier; a courier keeps the first name it was staged with."""
    first = pick_per_key(staged.select("courier_id", "courier_name", "fetched_at"),
                         ["courier_id"], ["fetched_at"], latest=False)
    cols = ["id", "courier_id", "courier_name"]
    fresh = number_new_keys(first.select("courier_id", "courier_name"), existing, ["courier_id"]).select(*cols)
    table = fresh if existing is None else existing.select(*cols).unionByName(fresh)
    return Built(table, delta=fresh)


# ---- products -------------------------------------------------------------------------

def dim_products(restaurant_versions: DataFrame, restaurants: DataFrame,
                 existing: DataFrame | None = None, staged: DataFrame | None = None) -> Built:
    """Product versions with validity ranges (type 2 history).

    Each accepted listing of a product in a restaurant version opens a version at the
    version's update time; it closes when the product is next listed. The restaurant
    id is the dimension id of the listing restaurant. With ``staged`` restaurant documents,
    listings of those that the dimension lacks are reported as unmatched.
    """
    known = restaurants.select("restaurant_id")
    scope = known if staged is None else staged.select(F.col("object_id").alias("restaurant_id"))
    checked = check_rows(explode_menu(restaurant_versions).join(scope, "restaurant_id", "left_semi"), menu_item_rules())
    listings = menu_listings(checked.accepted)
    resolved = resolve(listings, [Lookup("restaurant", restaurants, [("restaurant_id", "restaurant_id")], "id",
                                         "restaurant_sid")],
                       "dim_products", F.concat_ws("|", "product_id",
                                                   F.date_format("update_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")))
    opened = resolved.matched.select(
        F.col("restaurant_sid").alias("restaurant_id"), "product_id", "product_name",
        F.col("price").alias("product_price"), F.col("update_ts").alias("active_from"))
    cols = ["id", "restaurant_id", "product_id", "product_name", "product_price", "active_from", "active_to"]
    if existing is not None:
        opened = opened.join(existing.select("product_id", "active_from"), ["product_id", "active_from"],
                             "left_anti")
        history = existing.select(*cols).withColumnRenamed("active_to", "_old_to").unionByName(
            opened.withColumn("id", F.lit(None).cast("long")).withColumn("_old_to", F.lit(None).cast("timestamp_ntz")))
    else:
        history = (opened.withColumn("id", F.lit(None).cast("long"))
                   .withColumn("_old_to", F.lit(None).cast("timestamp_ntz")))
    w = Window.partitionBy("product_id").orderBy("active_from")
    closed = history.withColumn("active_to", F.lead("active_from", 1, None).over(w))
    closed = closed.withColumn("active_to", F.coalesce("active_to", time_literal(OPEN_END)))
    kept = closed.where(F.col("id").isNotNull())
    fresh = assign_ids(closed.where(F.col("id").isNull()).drop("id", "_old_to"), ["product_id", "active_from"],
                       start=max_id(existing))
    table = kept.select(*cols).unionByName(fresh.select(*cols))
    delta = kept.where(~F.col("active_to").eqNullSafe(F.col("_old_to"))).select(*cols).unionByName(
        fresh.select(*cols))
    rejects = as_rejects(checked.rejected.join(known, "restaurant_id", "left_semi"), "dm_products",
                         F.concat_ws("|", "restaurant_id", F.col("update_ts").cast("string"), F.col("pos")))
    return Built(table, rejects, resolved.unmatched, delta)


# ---- orders ---------------------------------------------------------------------------

def dim_orders(staged: DataFrame, users: DataFrame, restaurants: DataFrame, timestamps: DataFrame,
               existing: DataFrame | None = None) -> Built:
    """Orders with their user, restaurant and order-time ids and their latest status.

    Orders that ``existing`` holds keep their ids and only take the new status, so they need no
    lookup: their user may have lost the login since.
    """
    latest = pick_per_key(order_fields(staged), ["object_id"], ["update_ts"], latest=True)
    typed = latest.withColumn("order_ts", parse_text_time("date_text"))
    checked = check_rows(typed, [
        ("date_unparsable", F.col("order_ts").isNull()),
        ("final_status_null", F.col("final_status").isNull()),
        ("restaurant_null", F.col("restaurant_key").isNull()),
    ], once=existing is not None)
    rows = checked.accepted.withColumn("order_second", truncate_to_second("order_ts"))
    changes = None
    if existing is not None:
        known = existing.select("order_key", "user_id", "restaurant_id", "timestamp_id")
        statuses = rows.select(F.col("object_id").alias("order_key"), F.col("final_status").alias("order_status"))
        changes = known.join(statuses, "order_key")
        rows = rows.join(known.select(F.col("order_key").alias("object_id")), "object_id", "left_anti")
    order_times = timestamps.where(F.col("special_mark") == ORDER_MARK)
    resolved = resolve(rows, [
        Lookup("user", users, [("user_key", "user_id")], "id", "user_sid"),
        Lookup("restaurant", restaurants, [("restaurant_key", "restaurant_id")], "id", "restaurant_sid"),
        Lookup("timestamp", order_times, [("order_second", "ts")], "id", "timestamp_sid"),
    ], "dim_orders", F.col("object_id"), once=existing is not None)
    added = resolved.matched.select(
        F.col("object_id").alias("order_key"), F.col("user_sid").alias("user_id"),
        F.col("restaurant_sid").alias("restaurant_id"), F.col("timestamp_sid").alias("timestamp_id"),
        F.col("final_status").alias("order_status"))
    changes = added if changes is None else changes.unionByName(added)
    cols = ["id", "order_key", "user_id", "restaurant_id", "timestamp_id", "order_status"]
    table, delta = with_ids(changes, existing, ["order_key"], ["order_status"], cols)
    return Built(table, as_rejects(checked.rejected, "dm_orders", F.col("object_id")), resolved.unmatched, delta)
