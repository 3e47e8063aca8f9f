"""The bonus-system outbox as a stream into staging and the sales fact."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import facts, staging
from tallyhouse.plans.warehouse import BATCH, Warehouse
from tallyhouse.schemas import SOURCES
from tallyhouse.streaming.common import BATCH_BYTES, epoch_batch, file_stream, previous_pending, run_until_caught_up


def outbox_to_sales(spark: SparkSession, landing: str, wh: Warehouse, products: Callable[[], DataFrame],
                    orders: Callable[[], DataFrame], checkpoint: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Stage each micro-batch of outbox events, then load its sale lines.

    ``products`` and ``orders`` give the dimensions and are asked in each micro-batch. Lines
    whose product version or order is not known yet wait in a pending table and are retried
    with every later micro-batch. The checkpoint alone says which events are new, so files may
    arrive in any order of ids.
    """
    wh.ensure_tables(("stg", "dds"))

    def process(batch_df: DataFrame, epoch_id: int) -> None:
        batch = epoch_batch(epoch_id)
        wh.write_batch(staging.stage_outbox(batch_df), "stg", "bonussystem_events", batch)
        new = wh.read_raw("stg", "bonussystem_events").where(F.col(BATCH) == batch).drop(BATCH)
        candidates = new.unionByName(previous_pending(wh, "pending_events", batch))
        built = facts.fact_product_sales(candidates, products(), orders(), wh.read("dds", "fct_product_sales", batch))
        wh.write_batch(built.delta, "dds", "fct_product_sales", batch)
        if built.rejects is not None:
            wh.write_batch(built.rejects, "dds", "rejects", batch)
        wh.write_batch(built.unmatched.distinct(), "dds", "unmatched", batch)
        missed = (wh.read_raw("dds", "unmatched")
                  .where((F.col(BATCH) == batch) & (F.col("target") == "fact_product_sales"))
                  .select(F.split("row_key", r"\|").getItem(0).cast("long").alias("id")).distinct())
        wh.write_batch(candidates.join(missed, "id", "left_semi"), "dds", "pending_events", batch)

    run_until_caught_up(file_stream(spark, landing, SOURCES["bonus_events"], batch_bytes), process, checkpoint)


def sales_by_natural_key(wh: Warehouse, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored sales with product and order natural keys in place of surrogate ids."""
    p = products.select(F.col("id").alias("product_id"), F.col("product_id").alias("product_key"),
                        F.col("active_from").alias("product_active_from"))
    o = orders.select(F.col("id").alias("order_id"), "order_key")
    return (wh.read("dds", "fct_product_sales").join(p, "product_id").join(o, "order_id")
            .select("event_id", "pos", "product_key", "product_active_from", "order_key", "count", "price",
                    "total_sum", "bonus_payment", "bonus_grant"))
