"""Surrogate keys and ordered scans that scale past one task.

A global ``row_number() OVER (ORDER BY key)`` runs in a single task. Here rows are
range-partitioned on the key, materialised so that the partition boundaries stay
fixed, numbered within each partition, and shifted by the row counts of the
partitions before them. Only one small row per partition is combined across
partitions, so the work stays spread over the cluster whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import scratch_path, small_table

_POS_MASK = (1 << 33) - 1


def _ranged(df: DataFrame, order: Sequence[Column | str], partitions: int | None, stored: bool = False) -> DataFrame:
    """Range-partition and sort on ``order``, tag each row with its partition and position,
    and pin the result by writing it once to the shared checkpoint folder.

    Writing the tags as columns keeps them fixed however the files are read back,
    and computes the input once (a reliable ``checkpoint()`` would compute it twice).
    """
    # Without an explicit count, adaptive execution sizes the range partitions from the
    # data (coalescing only merges neighbouring ranges, so order is kept).
    # The range partitioner samples its input before the shuffle; keep the input so
    # that it is computed once for both (spilling to disk when it does not fit). Rows that
    # are stored already are read twice instead.
    source = df if stored else df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = source.repartitionByRange(partitions, *order) if partitions else source.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK))))
    spark = df.sparkSession
    path = scratch_path(spark, "ranked")
    try:
        tagged.write.parquet(path)
    finally:
        if not stored:
            source.unpersist()
    return spark.read.schema(tagged.schema).parquet(path)


def _partition_offsets(ranged: DataFrame) -> DataFrame:
    """Rows in all earlier partitions, per partition: one small row per partition.

    The sizes are read once (a count per partition, never the rows themselves) and
    kept as a tiny local table, so later reads of the result need no recount.
    """
    sizes = sorted((r["_part"], r["_n"]) for r in ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n")).collect())
    rows, running = [], 0
    for part, n in sizes:
        rows.append((part, running))
        running += n
    return small_table(ranged.sparkSession, rows, "_part int, _offset long")


def assign_ids(df: DataFrame, order: Sequence[Column | str], id_col: str = "id", start: int | Column = 0,
               partitions: int | None = None, stored: bool = False) -> DataFrame:
    """Number rows ``start+1, start+2, ...`` in ascending ``order`` (which must be unique).

    The result equals ``start + row_number() OVER (ORDER BY order)`` and does not
    depend on how the input is partitioned. ``stored`` rows come straight from files, so they
    need not be kept while they are numbered.
    """
    ranged = _ranged(df, order, partitions, stored)
    offsets = _partition_offsets(ranged)
    base = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (base + F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_part", "_pos", "_offset"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       partitions: int | None = None) -> DataFrame:
    """For each row, the maximum of ``value_col`` over rows with a strictly smaller ``order_col``.

    ``order_col`` must be unique in ``df`` (aggregate per value first). Partition
    maxima are combined in one small table of one row per partition.
    """
    ranged = _ranged(df, [order_col], partitions)
    w_in = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value_col).over(w_in))
    part_max = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    carried = part_max.select(
        "_part", F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    return (local.join(F.broadcast(carried), "_part")
            .withColumn(out_col, F.greatest("_local", "_carry"))
            .drop("_part", "_pos", "_local", "_carry"))
