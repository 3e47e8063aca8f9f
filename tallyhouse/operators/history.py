"""Order history over two generations of documents, and the ranks that users have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import parse_text_time
from tallyhouse.operators.asof import join_as_of
from tallyhouse.operators.documents import normalize_legacy_payloads
from tallyhouse.operators.merge import pick_per_key
from tallyhouse.operators.quality import Checked, check_rows

ORDER_COLUMNS = ["order_key", "restaurant_key", "date_text", "final_status", "cost", "legacy"]


def all_orders(order_docs: DataFrame, legacy: DataFrame) -> Checked:
    """The latest version of every order, from current documents before those of the old loader.

    Orders without a readable date or a restaurant are the rejected ones.
    """
    current = pick_per_key(order_docs, ["_id"], ["update_ts"], latest=True,
                           keep=["update_ts", "restaurant", "date", "final_status", "cost"]).select(
        F.col("_id").alias("order_key"), F.col("restaurant.id").alias("restaurant_key"), F.col("date").alias("date_text"),
        "final_status", "cost", F.lit(False).alias("legacy"))
    read = normalize_legacy_payloads(legacy).where((F.col("collection") == "orders") & F.col("readable"))
    older = pick_per_key(read, ["object_id"], ["update_ts", "id"], latest=True,
                         keep=["update_ts", "id", "restaurant_id", "order_date", "final_status", "payload"]).select(
        F.col("object_id").alias("order_key"), F.col("restaurant_id").alias("restaurant_key"),
        F.col("order_date").alias("date_text"), "final_status",
        F.get_json_object("payload", "$.cost").try_cast("decimal(14,2)").alias("cost"), F.lit(True).alias("legacy"))
    orders = current.unionByName(older.join(current.select("order_key"), "order_key", "left_anti"))
    return check_rows(orders.withColumn("order_ts", parse_text_time("date_text")), [
        ("date_unparsable", F.col("order_ts").isNull()), ("restaurant_null", F.col("restaurant_key").isNull())])


def restaurant_months(orders: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Orders and closed sales per restaurant and calendar month."""
    closed = F.col("final_status") == "CLOSED"
    months = orders.groupBy("restaurant_key", F.year("order_ts").cast("int").alias("order_year"),
                            F.month("order_ts").cast("int").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("legacy").alias("legacy_orders"),
        F.count_if(closed).alias("closed"), F.count_if(F.col("final_status") == "CANCELLED").alias("cancelled"),
        F.coalesce(F.sum(F.when(closed, F.col("cost"))), F.lit(0)).cast("decimal(18,2)").alias("closed_cost"))
    names = pick_per_key(restaurant_docs, ["_id"], ["update_ts"], latest=True, keep=["update_ts", "name"]).select(
        F.col("_id").alias("restaurant_key"), F.col("name").alias("restaurant_name"))
    return months.join(names, "restaurant_key", "left").select(
        "restaurant_key", "order_year", "order_month", "restaurant_name", "orders", "legacy_orders", "closed",
        "cancelled", "closed_cost")


def rank_standing(bonus_users: DataFrame, ranks: DataFrame, totals: DataFrame, events: DataFrame) -> DataFrame:
    """The rank each user's spending has earned, next to the one the bonus system last reported.

    Ranks are steps over the amount spent: a user has the last one whose threshold is reached. Of
    ranks with one threshold, the one with the greatest id counts.
    """
    users = bonus_users.select(F.col("order_user_id").alias("user_id")).distinct()
    spent = users.join(totals, "user_id", "left").select(
        "user_id", F.coalesce("total_sum", F.lit(0)).cast("decimal(14,2)").alias("total_sum"), F.lit(0).alias("scale"))
    steps = pick_per_key(ranks, ["min_payment_threshold"], ["id"], latest=True, keep=["id", "name"])
    # One scale holds all users, so its few steps are copied to many tasks.
    earned = join_as_of(spent, steps.withColumn("scale", F.lit(0)), "scale", "total_sum", "min_payment_threshold", "name",
                        "earned_rank", spread=1000)
    payload = F.try_parse_json("event_value")
    reports = events.where(F.col("event_type") == "user_rank").select(
        "id", F.try_variant_get(payload, "$.user_id", "string").alias("user_id"),
        F.try_variant_get(payload, "$.rank_name", "string").alias("reported_rank"))
    last = pick_per_key(reports.where("user_id is not null"), ["user_id"], ["id"], latest=True)
    return earned.join(last, "user_id", "left").select("user_id", "total_sum", "earned_rank", "reported_rank")
