"""Business rules on small hand-built rows: pay tiers, ledger, settlement, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import parse_text_time, parse_whole_second_time
from tallyhouse.operators import documents, facts, marts

D = Decimal
T0 = dt.datetime(2024, 1, 15, 12, 0, 0)

REWARD_CASES = [
    (3.0, "1000", "100.00"), (3.0, "2000", "150.00"), (3.0, "3000", "150.00"),
    (4.0, "1000", "150.00"), (4.0, "3000", "210.00"), (4.5, "1000", "175.00"),
    (4.5, "2187.5", "200.00"), (4.5, "3000", "240.00"), (4.9, "2000", "200.00"),
    (5.0, "1000", "200.00"), (5.0, "3000", "300.00"), (3.0, None, "200.00"),
]


def test_reward_tiers_ties_and_null(spark):
    rows = [(i, r, D(s) if s is not None else None) for i, (r, s, _) in enumerate(REWARD_CASES)]
    df = spark.createDataFrame(rows, "i int, rate double, order_sum decimal(14,6)")
    got = {r["i"]: r["reward"] for r in marts.courier_rewards(df).collect()}
    assert [str(got[i]) for i in range(len(REWARD_CASES))] == [c[2] for c in REWARD_CASES]


def _ledger_inputs(spark):
    times = spark.createDataFrame(
        [(1, T0, 1), (2, dt.datetime(2023, 1, 15, 9, 0), 1), (3, dt.datetime(2024, 2, 3, 9, 0), 1)],
        "id long, ts timestamp_ntz, special_mark int")
    couriers = spark.createDataFrame([(1, "c1", "Courier One"), (2, "c2", "Courier Two")],
                                     "id long, courier_id string, courier_name string")
    rows = [("o1", 1, 1, 5.0, "3000", "100"), ("o2", 1, 1, 3.0, "2000", "0"), ("o3", 1, 1, 4.0, "1000", "50"),
            ("o4", 2, 1, 5.0, "1000", "10"),
            # outside the period: a year earlier in the same month, and the next month
            ("o5", 1, 2, 5.0, "9000", "9"), ("o6", 2, 3, 5.0, "9000", "9")]
    deliveries = spark.createDataFrame(
        [(i, o, c, t, r, D(s), D(tip)) for i, (o, c, t, r, s, tip) in enumerate(rows)],
        "id long, order_id string, courier_id long, delivery_ts_id long, rate double, "
        "order_sum decimal(14,6), tip_sum decimal(14,6)")
    return deliveries, times, couriers


def test_courier_ledger_golden(spark):
    deliveries, times, couriers = _ledger_inputs(spark)
    rows = marts.courier_ledger(deliveries, times, couriers, dt.datetime(2024, 2, 10, 8, 30)).collect()
    got = {r["courier_name"]: r for r in rows}
    one, two = got["Courier One"], got["Courier Two"]
    assert (one.settlement_year, one.settlement_month, one.orders_count) == (2024, 1, 3)
    assert [str(one[c]) for c in marts.LEDGER_MONEY] == ["6000.00", "4.00", "1500.00", "600.00", "150.00", "712.50"]
    assert [str(two[c]) for c in marts.LEDGER_MONEY] == ["1000.00", "5.00", "250.00", "200.00", "10.00", "199.50"]
    assert len(rows) == 2


def test_ledger_empty_tips_sum_to_zero(spark):
    deliveries, times, couriers = _ledger_inputs(spark)
    no_tips = deliveries.withColumn("tip_sum", F.lit(None).cast("decimal(14,6)"))
    rows = marts.courier_ledger(no_tips, times, couriers, dt.datetime(2024, 2, 10)).collect()
    assert all(str(r.courier_tips_sum) == "0.00" for r in rows)


def test_settlement_golden_counts_lines_and_rounds_once(spark):
    restaurants = spark.createDataFrame([(1, "r1", "Cafe")], "id long, restaurant_id string, restaurant_name string")
    times = spark.createDataFrame([(1, T0, dt.date(2024, 1, 15))], "id long, ts timestamp_ntz, date date")
    orders = spark.createDataFrame([(1, "o1", 1, 1, "CLOSED"), (2, "o2", 1, 1, "CANCELLED")],
                                   "id long, order_key string, restaurant_id long, timestamp_id long, order_status string")
    sales = spark.createDataFrame(
        [(1, D("240.00"), D("40.00"), D("10.00")), (1, D("60.50"), D("0.00"), D("3.03")),
         (2, D("120.00"), D("0.00"), D("0.00"))],
        "order_id long, total_sum decimal(14,2), bonus_payment decimal(14,2), bonus_grant decimal(14,2)")
    row = marts.settlement_report(orders, times, sales, restaurants, dt.datetime(2022, 1, 1),
                                  dt.datetime(2024, 7, 10, 8, 30)).collect()[0]
    assert row.orders_count == 2 and row.settlement_date == dt.date(2024, 7, 10)
    assert [str(row[c]) for c in marts.SETTLEMENT_MONEY] == ["300.50", "40.00", "13.03", "75.13", "185.38"]


def test_mart_rules_flag_negative_money(spark):
    rows = spark.createDataFrame(
        [(1, "Cafe", dt.date(2024, 1, 5), 1, D("10.00"), D("20.00"), D("0.00"), D("2.50"), D("-12.50"))],
        "restaurant_id long, restaurant_name string, settlement_date date, orders_count int, "
        "orders_total_sum decimal(14,2), orders_bonus_payment_sum decimal(14,2), "
        "orders_bonus_granted_sum decimal(14,2), order_processing_fee decimal(14,2), "
        "restaurant_reward_sum decimal(14,2)")
    got = marts.mart_violations(rows, "settlement").collect()
    assert [(r.row_key, r.rule) for r in got] == [("1|2024-01-05", "restaurant_reward_sum_nonnegative")]
    assert marts.check_mart(rows, "settlement").accepted.count() == 0


def test_sale_amounts_round_twice(spark):
    # A made-up outbox event whose grant carries seven decimals.
    payload = ('{"user_id": "u1", "order_id": "o1", "order_date": "2024-01-05 10:00:00", "product_payments": '
               '[{"product_id": "p1", "product_name": "Soup (big)", "price": 60.5, "quantity": 3, '
               '"product_cost": 181.5, "bonus_payment": 0, "bonus_grant": 1.0049996}]}')
    events = spark.createDataFrame([(1, T0, "bonus_transaction", payload),
                                    (2, T0, "bonus_transaction", '{"user_id": "u1", "order_id"'),
                                    (3, T0, "user_rank", "{}")],
                                   "id long, event_ts timestamp_ntz, event_type string, event_value string")
    checked, unreadable = facts.sale_lines(events), documents.unreadable_events(events)
    lines, rejected = checked.accepted, checked.rejected
    row = lines.collect()[0]
    assert (str(row.price), str(row.total_sum), str(row.bonus_grant), row["count"]) == ("60.50", "181.50", "1.01", 3)
    assert rejected.count() == 0
    assert [r.row_key for r in unreadable.collect()] == ["2"]


@pytest.mark.parametrize("text, expected", [
    ("2024-01-05 10:00:00", dt.datetime(2024, 1, 5, 10, 0)),
    ("2024-01-05 10:00:00.5", dt.datetime(2024, 1, 5, 10, 0, 0, 500000)),
    ("2024-01-05 10:00:00.123456", dt.datetime(2024, 1, 5, 10, 0, 0, 123456)),
    ("2024-01-05 10:00:00.1234567", None), ("2024-02-30 10:00:00", None), ("2024-01-05T10:00:00", None),
    ("2024-1-05 10:00:00", None), ("not a time", None), (None, None),
])
def test_text_times_are_strict(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(parse_text_time("s").alias("t")).collect()[0]
    assert row.t == expected


def test_order_dates_take_no_fraction(spark):
    df = spark.createDataFrame([("2024-01-05 10:00:00",), ("2024-01-05 10:00:00.5",)], "s string")
    assert [r.t for r in df.select(parse_whole_second_time("s").alias("t")).collect()] == [
        dt.datetime(2024, 1, 5, 10, 0), None]
