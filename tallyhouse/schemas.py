"""Declared schemas of the raw sources, the staging, model and mart tables.

Nothing is inferred: every read states its schema, and every table is created from
the declaration here.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()
M2, M6, M19 = T.DecimalType(14, 2), T.DecimalType(14, 6), T.DecimalType(19, 5)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MENU_ITEM = struct(("_id", S), ("name", S), ("price", M2))
ORDER_ITEM = struct(("id", S), ("name", S), ("price", M2), ("quantity", I))
STATUS = struct(("status", S), ("dttm", TS))

DELIVERY_ROW = struct(
    ("order_id", S), ("order_ts", S), ("delivery_id", S), ("courier_id", S), ("address", S),
    ("delivery_ts", S), ("rate", I), ("sum", M6), ("tip_sum", M6), ("fetched_at", TS))

# ---- raw sources -------------------------------------------------------------------
SOURCES: dict[str, T.StructType] = {
    "restaurant_docs": struct(("_id", S), ("name", S), ("menu", T.ArrayType(MENU_ITEM)), ("update_ts", TS)),
    "user_docs": struct(("_id", S), ("name", S), ("login", S), ("update_ts", TS)),
    "order_docs": struct(
        ("_id", S), ("restaurant", struct(("id", S))), ("date", S), ("user", struct(("id", S))),
        ("order_items", T.ArrayType(ORDER_ITEM)), ("bonus_payment", M2), ("cost", M2), ("payment", M2),
        ("bonus_grant", M2), ("statuses", T.ArrayType(STATUS)), ("final_status", S), ("update_ts", TS)),
    "bonus_events": struct(("id", L), ("event_ts", TS), ("event_type", S), ("event_value", S)),
    "bonus_users": struct(("id", L), ("order_user_id", S)),
    "bonus_ranks": struct(("id", L), ("name", S), ("bonus_percent", M19), ("min_payment_threshold", M19)),
    "courier_feed": struct(("_id", S), ("name", S), ("fetched_at", TS)),
    "delivery_feed": DELIVERY_ROW,
    # Deliveries handed over weeks late, apart from the regular polls.
    "delivery_backlog": DELIVERY_ROW,
    "etl_cursors": struct(("id", L), ("workflow_key", S), ("workflow_settings", S)),
    "legacy_stage": struct(("id", L), ("collection", S), ("object_id", S), ("object_value", S), ("update_ts", TS)),
}

# Payload of a bonus_transaction outbox event. Amounts are read wide and rounded later.
PAYMENT = struct(
    ("product_id", S), ("product_name", S), ("price", T.DecimalType(38, 18)), ("quantity", I),
    ("product_cost", T.DecimalType(38, 18)), ("bonus_payment", T.DecimalType(38, 18)),
    ("bonus_grant", T.DecimalType(38, 18)))
BONUS_TRANSACTION = struct(("user_id", S), ("order_id", S), ("order_date", S),
                           ("product_payments", T.ArrayType(PAYMENT)))

# Payloads of staged documents (the envelope's object_value).
ORDER_PAYLOAD = struct(
    ("restaurant", struct(("id", S))), ("date", S), ("user", struct(("id", S))),
    ("order_items", T.ArrayType(ORDER_ITEM)), ("bonus_payment", M2), ("cost", M2), ("payment", M2),
    ("bonus_grant", M2), ("statuses", T.ArrayType(STATUS)), ("final_status", S))
RESTAURANT_PAYLOAD = struct(("name", S), ("menu", T.ArrayType(MENU_ITEM)))
USER_PAYLOAD = struct(("name", S), ("login", S))

ENVELOPE = struct(("object_id", S), ("object_value", S), ("update_ts", TS))

# ---- warehouse tables: layer -> table -> schema --------------------------------------
# Every appended table also carries the partition column ``_batch_id`` (a string).
BATCH = "_batch_id"

TABLES: dict[str, dict[str, T.StructType]] = {
    "stg": {
        "bonussystem_ranks": struct(("id", L), ("name", S), ("bonus_percent", M19), ("min_payment_threshold", M19)),
        "bonussystem_users": struct(("id", L), ("source_id", L), ("order_user_id", S)),
        "bonussystem_events": struct(("id", L), ("event_ts", TS), ("event_type", S), ("event_value", S)),
        "ordersystem_orders": ENVELOPE,
        "ordersystem_restaurants": ENVELOPE,
        "ordersystem_users": ENVELOPE,
        "couriers": struct(("courier_id", S), ("courier_name", S), ("fetched_at", TS)),
        "delivery": struct(
            ("order_id", S), ("order_ts", TS), ("delivery_id", S), ("courier_id", S), ("address", S),
            ("delivery_ts", TS), ("rate", I), ("sum", M6), ("tip_sum", M6), ("fetched_at", TS)),
        "srv_etl_settings": struct(("workflow_settings", S), ("workflow_key", TS)),
        "rejects": struct(("source", S), ("row_key", S), ("rules", T.ArrayType(S)), ("payload", S)),
    },
    "dds": {
        "dm_restaurants": struct(("id", L), ("restaurant_id", S), ("restaurant_name", S),
                                 ("active_from", TS), ("active_to", TS)),
        "dm_timestamps": struct(("id", L), ("ts", TS), ("year", T.ShortType()), ("month", T.ShortType()),
                                ("day", T.ShortType()), ("time", S), ("date", T.DateType()), ("special_mark", I)),
        "dm_users": struct(("id", L), ("user_id", S), ("user_name", S), ("user_login", S)),
        "dm_products": struct(("id", L), ("restaurant_id", L), ("product_id", S), ("product_name", S),
                              ("product_price", M2), ("active_from", TS), ("active_to", TS)),
        "dm_orders": struct(("id", L), ("order_key", S), ("user_id", L), ("restaurant_id", L),
                            ("timestamp_id", L), ("order_status", S)),
        "dm_couriers": struct(("id", L), ("courier_id", S), ("courier_name", S)),
        "dm_delivery": struct(("id", L), ("order_id", S), ("delivery_id", S), ("courier_id", L), ("address", S),
                              ("delivery_ts_id", L), ("rate", D), ("order_sum", M6), ("tip_sum", M6)),
        "fct_product_sales": struct(("event_id", L), ("pos", I), ("id", L), ("product_id", L), ("order_id", L),
                                    ("count", I), ("price", M2), ("total_sum", M2), ("bonus_payment", M2),
                                    ("bonus_grant", M2)),
        "unmatched": struct(("target", S), ("row_key", S), ("missing", S)),
        "rejects": struct(("source", S), ("row_key", S), ("rules", T.ArrayType(S)), ("payload", S)),
        # Staged rows a lookup could not match yet, kept per run and retried by the next.
        "pending_orders": ENVELOPE,
        "pending_deliveries": struct(
            ("order_id", S), ("order_ts", TS), ("delivery_id", S), ("courier_id", S), ("address", S),
            ("delivery_ts", TS), ("rate", I), ("sum", M6), ("tip_sum", M6), ("fetched_at", TS)),
        "pending_events": struct(("id", L), ("event_ts", TS), ("event_type", S), ("event_value", S)),
        "srv_etl_settings": struct(("workflow_settings", S), ("workflow_key", TS)),
    },
    "cdm": {
        "dm_courier_ledger": struct(
            ("courier_id", L), ("courier_name", S), ("settlement_year", I), ("settlement_month", I),
            ("orders_count", I), ("orders_total_sum", M2), ("rate_avg", M2), ("order_processing_fee", M2),
            ("courier_order_sum", M2), ("courier_tips_sum", M2), ("courier_reward_sum", M2)),
        "dm_settlement_report": struct(
            ("restaurant_id", L), ("restaurant_name", S), ("settlement_date", T.DateType()), ("orders_count", I),
            ("orders_total_sum", M2), ("orders_bonus_payment_sum", M2), ("orders_bonus_granted_sum", M2),
            ("order_processing_fee", M2), ("restaurant_reward_sum", M2)),
        "rejects": struct(("mart", S), ("row_key", S), ("rule", S)),
        # What each stored ledger month was computed from: the facts' number and a digest of them.
        "ledger_inputs": struct(("facts", L), ("digest", T.DecimalType(38, 0))),
        # Ledger kept current by a stream: one row per (courier, month), latest version wins.
        "courier_ledger_live": struct(
            ("courier_key", S), ("courier_name", S), ("settlement_year", I), ("settlement_month", I),
            ("orders_count", I), ("orders_total_sum", M2), ("rate_avg", M2), ("order_processing_fee", M2),
            ("courier_order_sum", M2), ("courier_tips_sum", M2), ("courier_reward_sum", M2)),
    },
}

# Partition column of each mart: the period a build replaces.
MART_PERIOD = {"dm_courier_ledger": "settlement_period", "ledger_inputs": "settlement_period",
               "dm_settlement_report": "settlement_date"}


def field_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
