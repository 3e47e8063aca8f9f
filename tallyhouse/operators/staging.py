"""Loading raw sources into the staging layer.

Each function takes the raw rows and what staging already holds, and returns the
rows of the next batch (plus rejects where rows can be refused). Cursors are passed
as values so that their filters fold into literals and reach the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.times import parse_text_time, time_literal
from tallyhouse.operators.keys import assign_ids
from tallyhouse.operators.merge import insert_if_absent, pick_per_key
from tallyhouse.operators.quality import Checked, as_json, as_rejects, check_rows, conform_to_schema
from tallyhouse.schemas import SOURCES

# JSON options for payloads: keep NULL fields and full microsecond times.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Fields of each document kind that go into the staged payload, in document order.
ORDER_FIELDS = ("restaurant", "date", "user", "order_items", "bonus_payment", "cost", "payment",
                "bonus_grant", "statuses", "final_status")
# The order fields the model reads; a narrower pick lets the scan skip item and status lists.
ORDER_HEAD_FIELDS = ("restaurant", "date", "user", "final_status")
RESTAURANT_FIELDS = ("name", "menu")
USER_FIELDS = ("name", "login")

DELIVERY_COLUMNS = ("order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts",
                    "rate", "sum", "tip_sum")


@dataclass
class StagedBatch:
    rows: DataFrame
    rejects: DataFrame | None = None


def _max_or(df: DataFrame | None, column: str, default):
    """Largest value of a column in an existing table (one value to the driver)."""
    if df is None:
        return default
    value = df.agg(F.max(column).alias("m")).collect()[0]["m"]
    return default if value is None else value


# ---- relational tables ----------------------------------------------------------------

def stage_table_increment(source: DataFrame, staged: DataFrame | None, key: str = "id") -> DataFrame:
    """Source rows whose ``key`` exceeds the largest key already staged (-1 when empty)."""
    mark = _max_or(staged, key, -1)
    return source.where(F.col(key) > F.lit(mark))


def stage_ranks(ranks: DataFrame, staged: DataFrame | None = None) -> StagedBatch:
    """Copy ranks, refusing a negative bonus percentage or a name over 2048 characters.

    Ranks may come with other types than declared, such as the texts of a CSV export. A row
    with a value that doesn't convert is refused and kept as it came.
    """
    expected = T.StructType([*SOURCES["bonus_ranks"].fields, T.StructField("as_given", T.StringType())])
    read = conform_to_schema(ranks.withColumn("as_given", as_json(ranks.columns)), expected)
    mark = _max_or(staged, "id", -1)
    new = read.where((F.col("id") > F.lit(mark)) | F.array_contains("cast_errors", "id"))
    checked = check_rows(new, [
        ("unreadable_value", F.size("cast_errors") > 0),
        ("bonus_percent_nonnegative", F.col("bonus_percent") < 0),
        ("name_length", F.char_length("name") > 2048),
    ])
    return StagedBatch(checked.accepted.select("id", "name", "bonus_percent", "min_payment_threshold"),
                       as_rejects(checked.rejected, "bonus_ranks", F.col("id"), F.col("as_given")))


def stage_rekeyed_table(users: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Copy bonus users, keeping the source id as ``source_id`` and numbering rows afresh.

    Progress is tracked on ``source_id``, so gaps in source ids never cause repeats.
    """
    mark = _max_or(staged, "source_id", -1)
    start = _max_or(staged, "id", 0)
    new = users.where(F.col("id") > F.lit(mark)).select(F.col("id").alias("source_id"), "order_user_id")
    return assign_ids(new, ["source_id"], start=start).select("id", "source_id", "order_user_id")


def stage_outbox(events: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Outbox events with an id above the staged maximum; payloads are not read here."""
    return stage_table_increment(events, staged).select("id", "event_ts", "event_type", "event_value")


# ---- documents ------------------------------------------------------------------------

def document_envelope(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Wrap each document as ``(object_id, object_value, update_ts)`` with a JSON payload."""
    return docs.select(
        F.col("_id").alias("object_id"),
        F.to_json(F.struct(*[F.col(f) for f in fields]), JSON_OPTIONS).alias("object_value"),
        "update_ts")


def stage_documents(docs: DataFrame, fields: tuple[str, ...], cursor: dt.datetime,
                    cap: int | None = None) -> DataFrame:
    """Documents changed after ``cursor``: one envelope per document, its latest version.

    With ``cap``, only the oldest ``cap`` versions (and ties on the last time) are
    taken, so that a backlog is worked off in order and nothing is skipped.
    """
    return document_envelope(latest_documents(docs, fields, cursor, cap), fields)


def latest_documents(docs: DataFrame, fields: tuple[str, ...], cursor: dt.datetime,
                     cap: int | None = None) -> DataFrame:
    """The latest version of each document changed after ``cursor``, with its typed fields."""
    newer = docs.where(F.col("update_ts") > time_literal(cursor))
    if cap is not None:
        newer = capped_versions(newer, cap)
    return pick_per_key(newer, ["_id"], ["update_ts"], latest=True, keep=["update_ts", *fields])


def capped_versions(docs: DataFrame, cap: int) -> DataFrame:
    """Distinct versions up to the ``cap``-th oldest ``update_ts``, ties included.

    The bound comes from a distributed top-k (``TakeOrderedAndProject``); only the
    bound itself reaches the driver.
    """
    distinct = docs.dropDuplicates(["_id", "update_ts"])
    bound = distinct.select("update_ts").orderBy("update_ts").limit(cap).agg(F.max("update_ts").alias("t"))
    t = bound.collect()[0]["t"]
    if t is None:
        return distinct.where(F.lit(False))
    return distinct.where(F.col("update_ts") <= time_literal(t))


# ---- feeds ----------------------------------------------------------------------------

def conform_deliveries(feed: DataFrame) -> DataFrame:
    """Type every feed row to the staging schema and name the fields that failed to convert."""
    order_ts = parse_text_time("order_ts")
    delivery_ts = parse_text_time("delivery_ts")
    errors = F.array_compact(F.array(
        F.when(F.col("order_ts").isNotNull() & order_ts.isNull(), F.lit("order_ts")),
        F.when(F.col("delivery_ts").isNotNull() & delivery_ts.isNull(), F.lit("delivery_ts"))))
    return feed.select("order_id", order_ts.alias("order_ts"), "delivery_id", "courier_id", "address",
                       delivery_ts.alias("delivery_ts"), "rate", "sum", "tip_sum", "fetched_at",
                       errors.alias("cast_errors"))


def delivery_rules(typed: DataFrame) -> list[tuple[str, Column]]:
    """Rules a typed feed row must satisfy to be staged."""
    return [
        ("order_ts_unparsable", F.col("order_ts").isNull()),
        ("delivery_ts_unparsable", F.col("delivery_ts").isNull()),
        ("delivery_id_null", F.col("delivery_id").isNull()),
        ("courier_id_null", F.col("courier_id").isNull()),
        ("address_null", F.col("address").isNull()),
        ("rate_null", F.col("rate").isNull()),
    ]


def check_deliveries(feed: DataFrame, cursor: dt.datetime | None, once: bool = False) -> Checked:
    """Typed feed rows after the cursor, split into accepted rows and rejects.

    No cursor leaves out a row without a readable order time: each is a reject. With ``once``, the
    feed is read and typed once for both parts.
    """
    typed = conform_deliveries(feed).drop("cast_errors")
    if cursor is not None:
        typed = typed.where(F.col("order_ts").isNull() | (F.col("order_ts") > time_literal(cursor)))
    return check_rows(typed, delivery_rules(typed), once)


def first_delivery_per_order(accepted: DataFrame) -> DataFrame:
    """One row per order: the earliest ``fetched_at``, ties broken by the other columns."""
    return pick_per_key(accepted, ["order_id"], ["fetched_at"], latest=False,
                        keep=["fetched_at", *[c for c in DELIVERY_COLUMNS if c != "order_id"]])


def stage_deliveries(feed: DataFrame, cursor: dt.datetime | None, staged: DataFrame | None = None,
                     lookback: dt.timedelta | None = None) -> StagedBatch:
    """Deliveries ordered after the cursor, one per order id not staged yet; bad rows refused.

    ``lookback`` re-reads that far behind the cursor, so that deliveries the feed
    returned late are still caught; order ids already staged are never staged twice.
    """
    if cursor is not None and lookback is not None:
        cursor = cursor - lookback
    checked = check_deliveries(feed, cursor, once=staged is not None)
    first = first_delivery_per_order(checked.accepted)
    rows = insert_if_absent(first, staged, ["order_id"]).select(*DELIVERY_COLUMNS, "fetched_at")
    return StagedBatch(rows, as_rejects(checked.rejected, "delivery_feed", F.col("order_id")))


def stage_couriers(feed: DataFrame, staged: DataFrame | None = None) -> StagedBatch:
    """One row per courier with the first name seen; couriers already staged keep theirs."""
    checked = check_rows(feed, [("name_null", F.col("name").isNull())])
    first = pick_per_key(checked.accepted.select(F.col("_id").alias("courier_id"),
                                                 F.col("name").alias("courier_name"), "fetched_at"),
                         ["courier_id"], ["fetched_at"], latest=False, keep=["fetched_at", "courier_name"])
    rows = insert_if_absent(first, staged, ["courier_id"]).select("courier_id", "courier_name", "fetched_at")
    return StagedBatch(rows, as_rejects(checked.rejected, "courier_feed", F.col("_id")))
