"""Order documents as a stream into staging; staging keeps each order's latest version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import staging
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import SOURCES
from tallyhouse.streaming.common import BATCH_BYTES, epoch_batch, file_stream, run_until_caught_up


def documents_to_staging(spark: SparkSession, landing: str, wh: Warehouse, start_after: dt.datetime,
                         checkpoint: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Each micro-batch adds the latest version of each order it carries.

    Readers of the staged table take the greatest ``update_ts`` per order, so the
    result does not depend on where micro-batches begin and end.
    """
    wh.ensure_tables(("stg",))

    def process(batch_df: DataFrame, epoch_id: int) -> None:
        rows = staging.stage_documents(batch_df, staging.ORDER_FIELDS, start_after)
        wh.write_batch(rows, "stg", "ordersystem_orders", epoch_batch(epoch_id))

    run_until_caught_up(file_stream(spark, landing, SOURCES["order_docs"], batch_bytes), process, checkpoint)
