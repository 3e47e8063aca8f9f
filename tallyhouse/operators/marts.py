"""Payout marts: the monthly courier ledger and the restaurant settlement.

Money is summed unrounded as exact decimals and rounded once, half away from zero,
to cents. Aggregation happens before names are joined, so the shuffle carries only
keys and partial sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.money import dec, rounded_mean, to_money
from tallyhouse.functions.reward import courier_reward
from tallyhouse.functions.times import time_literal
from tallyhouse.operators.quality import Checked, check_rows

PROCESSING_FEE = "0.25"      # share of the order total kept as the processing fee
COURIER_SHARE = "0.95"       # share of pay plus tips paid out to the courier
MAX_NAME = 255
MIN_YEAR, MAX_YEAR = 2022, 2499

LEDGER_COLUMNS = ["courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
                  "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
                  "courier_reward_sum"]
SETTLEMENT_COLUMNS = ["restaurant_id", "restaurant_name", "settlement_date", "orders_count", "orders_total_sum",
                      "orders_bonus_payment_sum", "orders_bonus_granted_sum", "order_processing_fee",
                      "restaurant_reward_sum"]
LEDGER_MONEY = LEDGER_COLUMNS[5:]
SETTLEMENT_MONEY = SETTLEMENT_COLUMNS[4:]


def previous_month(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """The whole calendar month before ``as_of``'s month: [start, end)."""
    end = dt.datetime(as_of.year, as_of.month, 1)
    start = dt.datetime(end.year - 1, 12, 1) if end.month == 1 else dt.datetime(end.year, end.month - 1, 1)
    return start, end


def courier_rewards(deliveries: DataFrame) -> DataFrame:
    """Reward of each delivery (unrounded ``reward_exact`` and stored ``reward``)."""
    exact = courier_reward("rate", "order_sum")
    return deliveries.withColumn("reward_exact", exact).withColumn("reward", to_money(exact))


def _zero(c: Column) -> Column:
    return F.coalesce(c, dec("0"))


def facts_digest() -> list[Column]:
    """Number of delivery facts and a digest of what a ledger takes from them, whatever their order."""
    row = F.xxhash64("order_id", "courier_id", "rate", "order_sum", "tip_sum")
    return [F.count(F.lit(1)).alias("facts"),
            F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("digest")]


def ledger_rows(deliveries: DataFrame, times: DataFrame, couriers: DataFrame,
                period: tuple[dt.datetime, dt.datetime] | None = None,
                observed: Observation | None = None) -> DataFrame:
    """Ledger rows per courier and calendar month of delivery (one period, or all months).

    ``observed`` collects the facts' digest while the rows are computed.
    """
    t = times.select(F.col("id").alias("delivery_ts_id"), "ts")
    if period is not None:
        t = t.where((F.col("ts") >= time_literal(period[0])) & (F.col("ts") < time_literal(period[1])))
    dated = deliveries.join(t, "delivery_ts_id")
    rows = courier_rewards(dated if observed is None else dated.observe(observed, *facts_digest()))
    sums = rows.groupBy("courier_id", F.year("ts").alias("settlement_year"),
                        F.month("ts").alias("settlement_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("order_sum").alias("total"),
        F.sum("rate").alias("rate_total"), F.count("rate").alias("rate_n"),
        F.sum("reward_exact").alias("reward_total"),
        F.sum("tip_sum").alias("tips"))
    total, reward, tips = _zero(F.col("total")), _zero(F.col("reward_total")), _zero(F.col("tips"))
    named = sums.join(couriers.select(F.col("id").alias("courier_id"), "courier_name"), "courier_id")
    return named.select(
        F.col("courier_id").cast("long"), "courier_name",
        F.col("settlement_year").cast("int"), F.col("settlement_month").cast("int"),
        F.col("n").cast("int").alias("orders_count"),
        to_money(total).alias("orders_total_sum"),
        rounded_mean(F.col("rate_total").cast("decimal(30,6)"), F.col("rate_n")).cast("decimal(14,2)")
        .alias("rate_avg"),
        to_money(total * dec(PROCESSING_FEE)).alias("order_processing_fee"),
        to_money(reward).alias("courier_order_sum"),
        to_money(tips).alias("courier_tips_sum"),
        to_money((reward + tips) * dec(COURIER_SHARE)).alias("courier_reward_sum"))


def courier_ledger(deliveries: DataFrame, times: DataFrame, couriers: DataFrame, as_of: dt.datetime,
                   observed: Observation | None = None) -> DataFrame:
    """What each courier is owed for the calendar month before ``as_of``."""
    return ledger_rows(deliveries, times, couriers, previous_month(as_of), observed)


def settlement_rows(orders: DataFrame, times: DataFrame, sales: DataFrame, restaurants: DataFrame,
                    window: tuple[dt.datetime, dt.datetime] | None = None,
                    settlement_date: dt.date | None = None) -> DataFrame:
    """Settlement per restaurant over closed orders (one window dated ``settlement_date``,
    or, without a window, one row per restaurant and order day)."""
    t = times.select(F.col("id").alias("timestamp_id"), "ts", F.col("date").alias("order_day"))
    if window is not None:
        t = t.where((F.col("ts") > time_literal(window[0])) & (F.col("ts") <= time_literal(window[1])))
    closed = orders.where(F.col("order_status") == "CLOSED").select(
        F.col("id").alias("order_id"), "restaurant_id", "timestamp_id").join(t, "timestamp_id")
    # Sale lines are combined per order before the join, so the join carries one row per order.
    per_order = sales.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_sum").alias("total"),
        F.sum("bonus_payment").alias("bonus_paid"), F.sum("bonus_grant").alias("bonus_granted"))
    keys: list[Column] = [F.col("restaurant_id")]
    if window is None:
        keys.append(F.col("order_day").alias("settlement_date"))
    sums = closed.join(per_order, "order_id").groupBy(*keys).agg(
        F.sum("lines").alias("n"), F.sum("total").alias("total"), F.sum("bonus_paid").alias("paid"),
        F.sum("bonus_granted").alias("granted"))
    if window is not None:
        sums = sums.withColumn("settlement_date", F.lit(settlement_date).cast("date"))
    total, paid, granted = _zero(F.col("total")), _zero(F.col("paid")), _zero(F.col("granted"))
    named = sums.join(restaurants.select(F.col("id").alias("restaurant_id"), "restaurant_name"), "restaurant_id")
    fee = total * dec(PROCESSING_FEE)
    return named.select(
        F.col("restaurant_id").cast("long"), "restaurant_name", "settlement_date",
        F.col("n").cast("int").alias("orders_count"),
        to_money(total).alias("orders_total_sum"), to_money(paid).alias("orders_bonus_payment_sum"),
        to_money(granted).alias("orders_bonus_granted_sum"), to_money(fee).alias("order_processing_fee"),
        to_money(total - paid - fee).alias("restaurant_reward_sum"))


def settlement_report(orders: DataFrame, times: DataFrame, sales: DataFrame, restaurants: DataFrame,
                      since: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Settlement over closed orders timed in ``(since, as_of]``, dated the day of ``as_of``."""
    return settlement_rows(orders, times, sales, restaurants, (since, as_of), as_of.date())


# ---- mart rules -----------------------------------------------------------------------

def mart_rules(kind: str) -> list[tuple[str, Column]]:
    """Row rules of a mart; a NULL value passes, as in a SQL CHECK."""
    if kind == "settlement":
        money, name = ["orders_count", *SETTLEMENT_MONEY], "restaurant_name"
        year = F.year("settlement_date")
        month = F.month("settlement_date")
    else:
        money, name = ["orders_count", *LEDGER_MONEY], "courier_name"
        year, month = F.col("settlement_year"), F.col("settlement_month")
    rules = [(f"{c}_nonnegative", F.col(c) < 0) for c in money]
    rules += [("year_range", (year < MIN_YEAR) | (year > MAX_YEAR)),
              ("month_range", (month < 1) | (month > 12)),
              ("name_length", F.char_length(name) > MAX_NAME)]
    return rules


def mart_row_key(kind: str) -> Column:
    if kind == "settlement":
        return F.concat_ws("|", F.col("restaurant_id").cast("string"),
                           F.date_format("settlement_date", "yyyy-MM-dd"))
    return F.concat_ws("|", F.col("courier_id").cast("string"), F.col("settlement_year").cast("string"),
                       F.col("settlement_month").cast("string"))


def check_mart(rows: DataFrame, kind: str) -> Checked:
    return check_rows(rows, mart_rules(kind))


def mart_violations(rows: DataFrame, kind: str) -> DataFrame:
    """One row per (mart row, rule broken)."""
    checked = check_mart(rows, kind)
    return checked.rejected.select(F.lit(kind).alias("mart"), mart_row_key(kind).alias("row_key"),
                                   F.explode("violations").alias("rule"))
