"""Payroll runs: a paid month stays, and stale or late facts show up against it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.plans import jobs
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import SOURCES
from tallyhouse.sources.tables import SourceSet

FEB, MAR = dt.datetime(2024, 2, 10, 8, 30), dt.datetime(2024, 3, 10, 8, 30)


def delivery(order, courier, delivered, fetched, rate=5):
    """A made-up feed row, ordered an hour before it was delivered."""
    ordered = dt.datetime.fromisoformat(delivered) - dt.timedelta(hours=1)
    return (order, str(ordered), f"d-{order}", courier, "Street 1", delivered, rate, Decimal(1000), Decimal(10),
            dt.datetime.fromisoformat(fetched))


def sources(spark, feed, backlog=()):
    couriers = [("c1", "Al", dt.datetime(2024, 1, 1)), ("c2", "Bo", dt.datetime(2024, 2, 20))]
    tables = {"delivery_feed": feed, "delivery_backlog": backlog, "courier_feed": couriers,
              "etl_cursors": [(1, "2024-01-02 00:00:00", "delivery")]}
    return SourceSet(spark, None, {name: spark.createDataFrame(rows, SOURCES[name]) for name, rows in tables.items()})


def test_a_staging_run_reads_the_deliveries_feed_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(order_id):
        read.add(1)
        return True

    feed = [delivery("o1", "c1", "2024-01-10 12:00:00", "2024-01-10 13:00:00"),
            delivery("o2", "c1", "2024-01-11 12:00:00", "2024-01-11 13:00:00", rate=None)]
    given = sources(spark, feed)
    given = given.replace(delivery_feed=given.delivery_feed.where(counted.asNondeterministic()("order_id")))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.load_staging(wh, given, tables=("delivery",))
    assert [r.order_id for r in wh.read("stg", "delivery").collect()] == ["o1"]
    assert [r.row_key for r in wh.read("stg", "rejects").collect()] == ["o2"]
    assert read.value == len(feed)
