"""Laws of the loads, checked on generated feed rows (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.operators import dimensions as dims
from tallyhouse.operators import facts, staging
from tallyhouse.operators.keys import assign_ids
from tallyhouse.schemas import SOURCES

CURSOR = dt.datetime(2024, 1, 3)
times = st.sampled_from(["2024-01-02 10:00:00", "2024-01-04 10:00:00", "2024-01-04 10:00:00.25",
                         "2024-02-30 10:00:00", "garbage", None])
feed_rows = st.lists(st.tuples(
    st.sampled_from(["o1", "o2", "o3", "o4"]), times, st.sampled_from(["d1", None]),
    st.sampled_from(["c1", "c2", None]), st.sampled_from(["Main st.", None]), times,
    st.sampled_from([1, 5, 7, None]), st.sampled_from([Decimal("10"), None]), st.sampled_from([Decimal("1"), None]),
    st.sampled_from([dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)])), max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=feed_rows)
def test_accepted_plus_rejected_is_the_input(spark, rows):
    feed = spark.createDataFrame(rows, SOURCES["delivery_feed"])
    checked = staging.check_deliveries(feed, CURSOR)
    # No cursor can leave out a row without a readable order time.
    after_cursor = staging.conform_deliveries(feed).where(f"order_ts is null or order_ts > TIMESTAMP_NTZ '{CURSOR}'").count()
    assert checked.accepted.count() + checked.rejected.count() == after_cursor
    staged = staging.stage_deliveries(feed, CURSOR).rows
    assert staged.count() == staged.select("order_id").distinct().count()


@SETTINGS
@given(rows=feed_rows)
def test_lookups_never_add_rows(spark, rows):
    feed = spark.createDataFrame(rows, SOURCES["delivery_feed"])
    staged = staging.stage_deliveries(feed, CURSOR).rows
    couriers = spark.createDataFrame([(1, "c1", "A")], "id long, courier_id string, courier_name string")
    built = facts.fact_deliveries(staged, couriers, dims.dim_timestamps(None, staged).table)
    loaded, missed = built.table.count(), built.unmatched.select("row_key").distinct().count()
    assert loaded + missed == staged.count()


@SETTINGS
@given(keys=st.lists(st.text(alphabet="abcXYZ_é", min_size=0, max_size=4), unique=True, max_size=30),
       parts=st.integers(min_value=1, max_value=9))
def test_ids_follow_key_order_whatever_the_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = sorted((r.id, r.k) for r in assign_ids(df, ["k"], partitions=parts).collect())
    expected = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert [k for _, k in got] == expected and [i for i, _ in got] == list(range(1, len(keys) + 1))
