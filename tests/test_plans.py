"""Physical plans: filters reach the scan, unused columns are not read, no Python or cross joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import keys
from tallyhouse.operators.dimensions import order_fields
from tallyhouse.plans import queries as q
from tallyhouse.plans.warehouse import Warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str, table: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]


@pytest.fixture
def written(monkeypatch):
    """Plans of all that a load writes; what it returns only reads the written tables back."""
    plans = []

    def recorded(function, position):
        def call(*args, **named):
            plans.append(plan_text(args[position]))
            return function(*args, **named)
        return call

    monkeypatch.setattr(Warehouse, "write_batch", recorded(Warehouse.write_batch, 1))
    monkeypatch.setattr(keys, "_ranged", recorded(keys._ranged, 0))
    return plans


def test_recorded_plans_show_a_cross_join(spark, written, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables(("stg",))
    ranks = wh.read("stg", "bonussystem_ranks")
    wh.write_batch(ranks.crossJoin(ranks.select(F.col("id").alias("other"))), "stg", "bonussystem_ranks", "1")
    assert [f for f in FORBIDDEN if f in written[-1]]


def test_document_cursor_reaches_the_scan(spark, sf001, written):
    q.stage_order_documents(spark, sf001)
    (scan,) = [line for text in written for line in scans(text, "order_docs")]
    assert "GreaterThan(update_ts,2024-01-03T00:00)" in scan


def test_model_skips_order_item_lists(spark, sf001):
    m = q.model_for(spark, sf001)
    (scan,) = scans(plan_text(order_fields(m.order_heads)), "order_docs")
    assert "order_items" not in scan and "statuses" not in scan and "final_status" in scan


def test_staging_reads_only_needed_feed_columns(spark, sf001, written):
    q.stage_couriers(spark, sf001)
    found = [line for text in written for line in scans(text, "courier_feed")]
    assert found and all("ReadSchema: struct<_id:string,name:string,fetched_at:timestamp_ntz>" in scan for scan in found)
