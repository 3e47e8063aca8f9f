"""Source readers: JDBC increments (embedded in-memory Derby), landed JSON feeds, schema conforming."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import types as T

from tallyhouse.operators import staging
from tallyhouse.operators.quality import conform_to_schema
from tallyhouse.sources.feeds import read_document_export, read_feed
from tallyhouse.sources.jdbc import read_table_after

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_jdbc_increment_reads_only_new_ids(spark):
    url = "jdbc:derby:memory:ranks_src;create=true"
    props = {"driver": DERBY}
    rows = [(1, "Bronze"), (5, "Silver"), (9, "Gold")]
    spark.createDataFrame(rows, "ID int, NAME string").write.jdbc(url, "RANKS", mode="overwrite", properties=props)
    first = read_table_after(spark, url, "RANKS", "ID", -1, partitions=2, properties=props)
    assert sorted(r["ID"] for r in first.collect()) == [1, 5, 9]
    assert read_table_after(spark, url, "RANKS", "ID", 9, properties=props).count() == 0
    later = read_table_after(spark, url, "RANKS", "ID", 5, properties=props)
    assert [r["ID"] for r in later.collect()] == [9]
    assert "*GreaterThan(ID,5)" in later._jdf.queryExecution().executedPlan().toString()


def test_landed_feed_is_staged(spark, tmp_path):
    # Two made-up polls of the deliveries feed, one with a bad record.
    poll = [{"order_id": "o1", "order_ts": "2024-01-04 10:00:00", "delivery_id": "d1", "courier_id": "c1",
             "address": "Main st. 1", "delivery_ts": "2024-01-04 11:00:00.5", "rate": 5, "sum": 1000.5,
             "tip_sum": None}]
    (tmp_path / "poll-1.json").write_text(json.dumps(poll))
    (tmp_path / "poll-2.json").write_text('[{"order_id": "o2", "order_ts": 12, ')
    feed = read_feed(spark, str(tmp_path), "delivery_feed")
    staged = staging.stage_deliveries(feed, dt.datetime(2024, 1, 3))
    rows = staged.rows.collect()
    assert [(r.order_id, r.sum, r.tip_sum) for r in rows] == [("o1", Decimal("1000.500000"), None)]
    assert rows[0].fetched_at is not None


def test_document_export_reads_nested_menus(spark, tmp_path):
    doc = {"_id": "r1", "name": "Cafe «Ёлка»", "menu": [{"_id": "p1", "name": "Tea (big)", "price": 60.5}],
           "update_ts": "2024-01-02T10:00:00.123456"}
    (tmp_path / "export.json").write_text(json.dumps(doc, ensure_ascii=False) + "\n")
    row = read_document_export(spark, str(tmp_path), "restaurant_docs").collect()[0]
    assert row.name == "Cafe «Ёлка»" and row.menu[0].price == Decimal("60.50")
    assert row.update_ts == dt.datetime(2024, 1, 2, 10, 0, 0, 123456)


def test_conform_to_schema_names_failed_casts(spark):
    df = spark.createDataFrame([("1", "x"), ("oops", "y"), (None, "z")], "id string, name string")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("bonus_percent", T.DecimalType(19, 5))])
    rows = conform_to_schema(df, target, {"bonus_percent": 0}).collect()
    assert [(r.id, r.bonus_percent, r.cast_errors) for r in rows] == [
        (1, Decimal("0.00000"), []), (None, Decimal("0.00000"), ["id"]), (None, Decimal("0.00000"), [])]
