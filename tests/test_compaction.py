"""Compacted tables read as the plain ones do, whatever later batches bring."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyhouse.plans import jobs
from tallyhouse.plans.warehouse import Warehouse, batch_name
from tallyhouse.sources.tables import SourceSet


def write(wh: Warehouse, run: int, rows: list[tuple]) -> None:
    table, fields = wh.read_raw("stg", "ordersystem_users"), {"object_id", "update_ts"}
    given = wh.spark.createDataFrame(rows, "object_id string, update_ts timestamp_ntz, mark long")
    df = given.select(*[F.col(f.name) if f.name in fields else F.col("mark").cast(f.dataType).alias(f.name)
                        for f in table.schema if f.name != "_batch_id"])
    wh.write_batch(df, "stg", "ordersystem_users", batch_name(run))


def test_compacted_reads_equal_plain_reads(spark, tmp_path):
    """Made-up versions of 30 documents: late ones, repeated ones and one without an id."""
    r = random.Random(8)
    compacted, plain = (Warehouse(spark, str(tmp_path / name)) for name in ("compacted", "plain"))
    for wh in (compacted, plain):
        wh.ensure_tables(("stg",))
    taken = []
    for run in range(1, 10):
        ids = [None, *map(str, range(30))]
        rows = [(r.choice(ids), dt.datetime(2024, 1, r.randint(1, 20)), r.randrange(5)) for _ in range(r.choice([0, 5, 40]))]
        for wh in (compacted, plain):
            write(wh, run, rows)
        taken += [run] * bool(compacted.compact_changed("stg", run, ["ordersystem_users"]))
        for before in (None, batch_name(run), batch_name(3)):
            got, expected = (sorted(map(repr, wh.read("stg", "ordersystem_users", before).collect()))
                             for wh in (compacted, plain))
            assert got == expected
    assert taken and taken[0] >= 4


def test_settled_rows_are_not_shuffled(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables(("stg",))
    write(wh, 1, [(str(n), dt.datetime(2024, 1, 1), n) for n in range(100)])
    wh.compact("stg", "ordersystem_users", 1)
    write(wh, 2, [("5", dt.datetime(2024, 1, 2), 7)])
    df = wh.read("stg", "ordersystem_users")
    assert df.count() == 100
    plan = df._jdf.queryExecution().executedPlan().toString()
    settled = plan[plan.index("LeftAnti"):]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # Between the settled rows and the union above them there is no exchange of rows.
    assert "Exchange hashpartitioning" not in settled[:settled.index("FileScan")]


def test_runs_compact_what_they_changed(spark, data_dir, tmp_path):
    """The restaurants' documents come in four loads, the oldest versions first."""
    sources = SourceSet(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    seen = []
    for _ in range(5):
        jobs.load_staging(wh, sources, tables=["ordersystem_restaurants"], document_cap=5)
        seen.append(wh._last_compacted("stg", "ordersystem_restaurants"))
    assert seen[:3] == [None] * 3 and seen[3]["upto"] == batch_name(4) and seen[4] == seen[3]
    again = Warehouse(spark, wh.root)
    latest = wh.read_raw("stg", "ordersystem_restaurants").groupBy("object_id").agg(F.max("update_ts")).collect()
    stored = again.read("stg", "ordersystem_restaurants").select("object_id", "update_ts").collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, latest))


def test_a_first_batch_of_orders_is_not_regrouped(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables(("dds",))

    def store(run: int, keys: range, status: str) -> None:
        orders = spark.createDataFrame([(n, str(n), 1, 1, 1, status) for n in keys],
                                       "id long, order_key string, user_id long, restaurant_id long, timestamp_id long, order_status string")
        wh.write_batch(orders, "dds", "dm_orders", batch_name(run))

    store(1, range(50), "OPEN")
    store(2, range(0), "CLOSED")
    first = wh.read("dds", "dm_orders")
    assert first.count() == 50 and "Aggregate" not in first._jdf.queryExecution().executedPlan().toString()
    store(3, range(45, 55), "CLOSED")
    now = {r.order_key: r.order_status for r in wh.read("dds", "dm_orders").collect()}
    assert now == {str(n): "OPEN" if n < 45 else "CLOSED" for n in range(55)}
    assert wh.read("dds", "dm_orders", batch_name(3)).where("order_status = 'OPEN'").count() == 50
    assert wh.read("dds", "dm_orders", batch_name(1)).count() == 0
