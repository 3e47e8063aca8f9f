"""Facts: deliveries and product sales, tied to their dimensions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_money
from tallyhouse.functions.times import DEFAULT_CURSOR, time_literal, truncate_to_second
from tallyhouse.operators.asof import COMMON, join_as_of
from tallyhouse.operators.dimensions import DELIVERY_MARK, Built, max_id, number_new_keys
from tallyhouse.operators.documents import (
    UNREADABLE, explode_product_payments, quarantined_events, unreadable_events,
)
from tallyhouse.operators.keys import assign_ids
from tallyhouse.operators.lookups import Lookup, Resolved, resolve
from tallyhouse.operators.merge import insert_if_absent
from tallyhouse.operators.quality import Checked, as_rejects, check_rows

DELIVERY_FACT_COLUMNS = ["id", "order_id", "delivery_id", "courier_id", "address", "delivery_ts_id", "rate",
                         "order_sum", "tip_sum"]
SALES_COLUMNS = ["event_id", "pos", "id", "product_id", "order_id", "count", "price", "total_sum",
                 "bonus_payment", "bonus_grant"]
SALES_START = DEFAULT_CURSOR


def match_deliveries(staged: DataFrame, couriers: DataFrame, timestamps: DataFrame, once: bool = False) -> Resolved:
    """Delivery facts without ids: staged deliveries with their courier and delivery time looked up."""
    rows = staged.withColumn("delivery_second", truncate_to_second("delivery_ts"))
    delivery_times = timestamps.where(F.col("special_mark") == DELIVERY_MARK)
    resolved = resolve(rows, [
        Lookup("courier", couriers, [("courier_id", "courier_id")], "id", "courier_sid"),
        Lookup("timestamp", delivery_times, [("delivery_second", "ts")], "id", "timestamp_sid"),
    ], "fact_deliveries", F.col("order_id"), once=once)
    return Resolved(resolved.matched.select(
        "order_id", "delivery_id", F.col("courier_sid").alias("courier_id"), "address",
        F.col("timestamp_sid").alias("delivery_ts_id"), F.col("rate").cast("double").alias("rate"),
        F.col("sum").alias("order_sum"), "tip_sum"), resolved.unmatched)


def fact_deliveries(staged: DataFrame, couriers: DataFrame, timestamps: DataFrame,
                    existing: DataFrame | None = None) -> Built:
    """One row per delivered order; several deliveries in one second share one time row."""
    return number_deliveries(match_new_deliveries(staged, couriers, timestamps, existing), existing)


def match_new_deliveries(staged: DataFrame, couriers: DataFrame, timestamps: DataFrame,
                         existing: DataFrame | None) -> Resolved:
    """``match_deliveries`` for the orders that ``existing`` facts lack, matched once for all readers."""
    return match_deliveries(insert_if_absent(staged, existing, ["order_id"]), couriers, timestamps, once=existing is not None)


def number_deliveries(resolved: Resolved, existing: DataFrame | None) -> Built:
    """Give new matched deliveries their ids, after those of ``existing`` facts."""
    fresh = assign_ids(resolved.matched, ["order_id"], start=max_id(existing), stored=existing is not None).select(
        *DELIVERY_FACT_COLUMNS)
    table = fresh if existing is None else existing.select(*DELIVERY_FACT_COLUMNS).unionByName(fresh)
    return Built(table, None, resolved.unmatched, fresh)


def sale_lines(events: DataFrame, since: dt.datetime = SALES_START) -> Checked:
    """Product payments of readable transactions ordered after ``since``, with stored measures.

    Amounts are rounded to six
    places, then to cents; ``total_sum`` is quantity times the six-place price.
    """
    return _check_lines(explode_product_payments(events, since=time_literal(since)))


def _check_lines(lines: DataFrame, once: bool = False, more: Sequence[str] = ()) -> Checked:
    measured = lines.select(
        "event_id", "pos", "order_key", "order_date", "product_id",
        F.col("quantity").alias("count"), to_money(F.col("price")).alias("price"),
        to_money(F.round(F.col("quantity") * F.col("price"), 6)).alias("total_sum"),
        to_money(F.col("bonus_payment")).alias("bonus_payment"),
        to_money(F.col("bonus_grant")).alias("bonus_grant"), *more)
    rules = [(f"{c}_{kind}", cond) for c in ("count", "price", "total_sum", "bonus_payment", "bonus_grant")
             for kind, cond in (("null", F.col(c).isNull()), ("nonnegative", F.col(c) < 0))]
    return check_rows(measured, rules, once)


def stored_sale_lines(events: DataFrame) -> tuple[Checked, DataFrame]:
    """``sale_lines`` and ``unreadable_events`` from one reading of the payloads."""
    rows = _check_lines(explode_product_payments(events, time_literal(SALES_START), with_unreadable=True), True, UNREADABLE)
    # A row without a payment has no amounts, so it is among the rejected ones.
    return (Checked(rows.accepted.drop(*UNREADABLE), rows.rejected.where("not unreadable").drop(*UNREADABLE)),
            quarantined_events(rows.rejected.where("unreadable")))


def product_versions(products: DataFrame) -> DataFrame:
    """Product versions with the lower bound the sales lookup uses: none for the first version."""
    w = Window.partitionBy("product_id").orderBy("active_from")
    return products.withColumn("valid_from", F.when(F.row_number().over(w) > 1, F.col("active_from")))


def match_sales(lines: DataFrame, products: DataFrame, orders: DataFrame, once: bool = False) -> Resolved:
    """Sales facts without ids: lines with the product version in force at the order date, and the order."""
    dated = join_as_of(lines, product_versions(products), "product_id", "order_date", "valid_from", "id", "product_sid",
                       common=COMMON if once else 0)
    resolved = resolve(dated, [Lookup("order", orders, [("order_key", "order_key")], "id", "order_sid")],
                       "fact_product_sales", F.concat_ws("|", "event_id", "pos"), found=[("product", "product_sid")],
                       once=once)
    return Resolved(resolved.matched.select(
        "event_id", "pos", F.col("product_sid").alias("product_id"), F.col("order_sid").alias("order_id"),
        "count", "price", "total_sum", "bonus_payment", "bonus_grant"), resolved.unmatched)


def fact_product_sales(events: DataFrame, products: DataFrame, orders: DataFrame,
                       existing: DataFrame | None = None) -> Built:
    """One row per product payment, tied to the product version and the order.

    A load into a table that exists also stores refused and unmatched lines, so lines are read and
    matched once for all of them.
    """
    stored = existing is not None
    lines, unreadable = stored_sale_lines(events) if stored else (sale_lines(events), unreadable_events(events))
    resolved = match_sales(lines.accepted, products, orders, once=stored)
    fresh = number_new_keys(resolved.matched, existing, ["event_id", "pos"]).select(*SALES_COLUMNS)
    table = fresh if existing is None else existing.select(*SALES_COLUMNS).unionByName(fresh)
    rejects = as_rejects(lines.rejected, "fct_product_sales", F.concat_ws("|", "event_id", "pos")).unionByName(
        unreadable)
    return Built(table, rejects, resolved.unmatched, fresh)
