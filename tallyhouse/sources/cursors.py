"""Stored high-water marks ("cursors") of the incremental loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import DEFAULT_CURSOR, parse_text_time, time_literal

# Cursor names and the source each one guards.
DOCUMENT_CURSORS = {
    "ordersystem_orders": "order_docs",
    "ordersystem_users": "user_docs",
    "ordersystem_restaurants": "restaurant_docs",
}
DELIVERY_CURSOR = "delivery"


def cursor_table(etl_cursors: DataFrame) -> DataFrame:
    """One row per stored cursor: its name and its value read as a time (default when unreadable)."""
    return etl_cursors.select(
        F.col("workflow_settings").alias("cursor_name"),
        F.coalesce(parse_text_time("workflow_key"), time_literal(DEFAULT_CURSOR)).alias("cursor_value"),
    )


def cursor_value(cursors: DataFrame, name: str) -> dt.datetime:
    """The value of one cursor as a Python time, so that filters on it fold into literals.

    ``cursors`` has columns ``cursor_name`` and ``cursor_value``. Only this single
    value reaches the driver.
    """
    row = (cursors.where(F.col("cursor_name") == name)
           .agg(F.max("cursor_value").alias("v")).collect()[0])
    return row["v"] if row["v"] is not None else DEFAULT_CURSOR


def stored_cursor(etl_cursors: DataFrame, name: str) -> dt.datetime:
    return cursor_value(cursor_table(etl_cursors), name)
