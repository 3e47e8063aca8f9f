"""Nested documents: payload repair, flattening and explosion, parsed by schema.

Payloads are parsed once per row into a VARIANT or struct column and read by field
path, so that key order, brackets or quotes inside names never affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.money import to_money6
from tallyhouse.functions.times import parse_text_time, parse_whole_second_time
from tallyhouse.operators.merge import pick_per_key
from tallyhouse.operators.quality import as_rejects
from tallyhouse.schemas import BONUS_TRANSACTION

# Repairs for payloads written by the old loader, applied in this order: unwrap
# ObjectId("x") to "x"; turn datetime.datetime(a) into the list [a]; drop the quote
# opening a nested object or list; drop the quote closing one (before ', "' or at the
# final closing brace).
LEGACY_REPAIRS = (
    (r'ObjectId\(("[^"]*")\)', "$1"),
    (r"datetime\.datetime\(([^)]*)\)", "[$1]"),
    (r'": "([\[{])', '": $1'),
    (r'([\]}])"(?=, "|\}$)', "$1"),
)

MAX_PRODUCT_PRICE = "999000000.99"


def repair_legacy_text(text: Column) -> Column:
    out = text
    for pattern, replacement in LEGACY_REPAIRS:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def _repaired() -> Column:
    raw = F.col("object_value")
    return F.when(F.try_parse_json(raw).isNotNull(), raw).otherwise(repair_legacy_text(raw))


def unreadable_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy documents that no repair makes readable, in quarantine form."""
    lost = legacy.where(F.try_parse_json(_repaired()).isNull())
    return as_rejects(lost.withColumn("violations", F.array(F.lit("payload_unreadable"))), "legacy_stage", F.col("id"))


def normalize_legacy_payloads(legacy: DataFrame) -> DataFrame:
    """Read legacy staged documents: repair their quoting where possible, extract fields.

    Returns the extracted fields plus ``payload`` (the readable value as valid JSON).
    """
    parsed = legacy.select("id", "collection", "object_id", "update_ts",
                           F.try_parse_json(_repaired()).alias("v"))

    def field(path: str) -> Column:
        return F.try_variant_get("v", path, "string")

    items = (F.when(F.col("collection") == "orders", F.try_variant_get("v", "$.order_items", "array<variant>"))
             .when(F.col("collection") == "restaurants", F.try_variant_get("v", "$.menu", "array<variant>")))
    return parsed.select(
        "id", "collection", "object_id",
        F.col("v").isNotNull().alias("readable"),
        field("$.name").alias("name"), field("$.login").alias("login"),
        field("$.restaurant.id").alias("restaurant_id"), field("$.user.id").alias("user_id"),
        field("$.date").alias("order_date"), field("$.final_status").alias("final_status"),
        F.array_size(items).cast("int").alias("item_count"),
        F.to_json("v").alias("payload"), "update_ts")


def distinct_versions(docs: DataFrame) -> DataFrame:
    """Exact repeats once: rows equal in ``(_id, update_ts)`` are copies."""
    return docs.dropDuplicates(["_id", "update_ts"])


def explode_menu(restaurants: DataFrame) -> DataFrame:
    """One row per menu item of each distinct restaurant version; empty menus give none."""
    return (distinct_versions(restaurants)
            .select(F.col("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"), "update_ts",
                    F.posexplode("menu").alias("pos", "item"))
            .select("restaurant_id", "restaurant_name", "update_ts", F.col("pos").cast("int").alias("pos"),
                    F.col("item._id").alias("product_id"), F.col("item.name").alias("product_name"),
                    F.col("item.price").alias("price")))


def menu_item_rules() -> list[tuple[str, Column]]:
    return [
        ("price_null", F.col("price").isNull()),
        ("price_range", (F.col("price") < 0) | (F.col("price") > F.lit(MAX_PRODUCT_PRICE).cast("decimal(14,2)"))),
        ("product_id_null", F.col("product_id").isNull()),
        ("product_name_null", F.col("product_name").isNull()),
    ]


def menu_listings(items: DataFrame) -> DataFrame:
    """A product's listing in a version: its first position when listed twice."""
    return pick_per_key(items.where(F.col("product_id").isNotNull()),
                        ["restaurant_id", "update_ts", "product_id"], ["pos"], latest=False,
                        keep=["pos", "restaurant_name", "product_name", "price"])


def restaurant_menu_current(restaurants: DataFrame) -> DataFrame:
    """Items of each restaurant's latest version."""
    latest = pick_per_key(restaurants, ["_id"], ["update_ts"], latest=True, keep=["update_ts", "name", "menu"])
    return (latest.select(F.col("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
                          F.posexplode("menu").alias("pos", "item"))
            .select("restaurant_id", "restaurant_name", F.col("pos").cast("int").alias("pos"),
                    F.col("item._id").alias("product_id"), F.col("item.name").alias("product_name"),
                    F.col("item.price").alias("price")))


def product_price_history(restaurants: DataFrame) -> DataFrame:
    """Each listing whose price differs from the product's previous listing (NULL-aware)."""
    listings = menu_listings(explode_menu(restaurants))
    w = Window.partitionBy("product_id").orderBy("update_ts", "restaurant_id")
    with_prev = listings.select("product_id", "restaurant_id", "update_ts", "price",
                                F.lag("price").over(w).alias("old_price"),
                                F.row_number().over(w).alias("n"))
    return (with_prev.where((F.col("n") > 1) & ~F.col("price").eqNullSafe(F.col("old_price")))
            .select("product_id", "restaurant_id", F.col("update_ts").alias("changed_at"), "old_price",
                    F.col("price").alias("new_price")))


def parse_orders(orders: DataFrame) -> DataFrame:
    """Order-level fields of each distinct order version."""
    quantity = F.coalesce(
        F.aggregate("order_items", F.lit(0).cast("long"),
                    lambda acc, x: acc + F.coalesce(x["quantity"].cast("long"), F.lit(0).cast("long"))),
        F.lit(0).cast("long"))
    return distinct_versions(orders).select(
        F.col("_id").alias("order_key"), "update_ts",
        F.col("restaurant.id").alias("restaurant_key"), F.col("user.id").alias("user_key"),
        parse_text_time("date").alias("order_ts"), "final_status",
        F.array_size("order_items").cast("int").alias("item_count"),
        quantity.alias("quantity_total"), "bonus_payment", "payment",
        F.array_size("statuses").cast("int").alias("status_count"))


def order_latest_version(orders: DataFrame) -> DataFrame:
    """Latest exported version of every order and how many distinct versions were seen."""
    latest = F.max(F.struct("update_ts", "final_status", F.array_size("statuses").alias("status_count")))
    return (orders.groupBy("_id")
            .agg(latest.alias("l"), F.count_distinct("update_ts").alias("versions"))
            .select(F.col("_id").alias("order_key"), F.col("l.update_ts").alias("update_ts"),
                    F.col("l.final_status").alias("final_status"), F.col("versions").cast("int").alias("versions"),
                    F.col("l.status_count").cast("int").alias("status_count")))


def order_status_history(orders: DataFrame) -> DataFrame:
    """Distinct (status, time) pairs over all versions of each order, in time order."""
    pairs = (orders.select(F.col("_id").alias("order_key"), F.explode("statuses").alias("s"))
             .where(F.col("s").isNotNull())
             .select("order_key", F.col("s.status").alias("status"), F.col("s.dttm").alias("dttm"))
             .distinct())
    w = Window.partitionBy("order_key").orderBy(F.col("dttm").asc_nulls_first(), F.col("status").asc_nulls_first())
    return pairs.select("order_key", F.row_number().over(w).cast("int").alias("seq"), "status", "dttm",
                        F.lead("dttm").over(w).alias("next_dttm"))


# ---- outbox payloads ------------------------------------------------------------------

def bonus_transactions(events: DataFrame) -> DataFrame:
    """``bonus_transaction`` events with their payload parsed by schema.

    ``readable`` is false when the payload is not valid JSON (the parser sets the
    corrupt-record column); amounts are read wide and rounded by the callers.
    """
    schema = T.StructType(BONUS_TRANSACTION.fields + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json("event_value", schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    tx = events.where(F.col("event_type") == "bonus_transaction").select(
        F.col("id").alias("event_id"), "event_ts", "event_value", parsed.alias("j"))
    readable = F.col("j").isNotNull() & F.col("j._corrupt").isNull()
    return tx.select(
        "event_id", "event_ts", "event_value", readable.alias("readable"),
        F.when(readable, F.col("j.user_id")).alias("user_key"),
        F.when(readable, F.col("j.order_id")).alias("order_key"),
        F.when(readable, F.col("j.order_date")).alias("order_date_text"),
        F.when(readable, F.col("j.product_payments")).alias("payments"))


def unreadable_events(events: DataFrame) -> DataFrame:
    """Bonus transactions whose payload is not valid JSON, in quarantine form."""
    return quarantined_events(bonus_transactions(events).where(~F.col("readable")))


def quarantined_events(unreadable: DataFrame) -> DataFrame:
    lost = unreadable.select(
        F.col("event_id").alias("id"), "event_ts", F.lit("bonus_transaction").alias("event_type"), "event_value",
        F.array(F.lit("payload_unreadable")).alias("violations"))
    return as_rejects(lost, "bonus_events", F.col("id"))


# What is kept of a transaction whose payload can't be read; ``unreadable`` is false for product payments.
UNREADABLE = ("unreadable", "event_ts", "event_value")


def explode_product_payments(events: DataFrame, since: Column | None = None, with_unreadable: bool = False) -> DataFrame:
    """One row per product payment of each readable bonus transaction.

    With ``since``, only transactions ordered after that time. ``with_unreadable`` adds the columns
    ``UNREADABLE`` and one row, without a payment, for each transaction that can't be read. Conditions are put
    inside the generator's argument (and empty results removed above it) so that
    no filter on parsed fields is pushed below the parse, which would parse each
    payload once per condition.
    """
    lost = ~F.col("readable")
    tx = bonus_transactions(events).select(
        "event_id", "user_key", "order_key", parse_whole_second_time("order_date_text").alias("order_date"),
        "payments", *([lost.alias("unreadable"), *[F.when(lost, F.col(c)).alias(c) for c in UNREADABLE[1:]]]
                      if with_unreadable else []))
    more = UNREADABLE if with_unreadable else ()
    payments = F.col("payments") if since is None else F.when(F.col("order_date") > since, F.col("payments"))
    return (tx.select("event_id", "user_key", "order_key", "order_date",
                      F.posexplode_outer(payments).alias("pos", "p"), *more)
            .where(F.col("pos").isNotNull() | F.col("unreadable") if with_unreadable else F.col("pos").isNotNull())
            .select("event_id", F.col("pos").cast("int").alias("pos"), "user_key", "order_key", "order_date",
                    F.col("p.product_id").alias("product_id"), F.col("p.product_name").alias("product_name"),
                    F.col("p.quantity").alias("quantity"), to_money6(F.col("p.price")).alias("price"),
                    to_money6(F.col("p.product_cost")).alias("product_cost"),
                    to_money6(F.col("p.bonus_payment")).alias("bonus_payment"),
                    to_money6(F.col("p.bonus_grant")).alias("bonus_grant"), *more))
