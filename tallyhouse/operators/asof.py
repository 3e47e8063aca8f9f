"""As-of join: each row takes the version of its key that was in force at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tasks that a key's rows can spread over; every version is copied to each of them.
SPREAD = 16
# Rows of one key that a task sorts with ease.
COMMON = 100_000


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, opened: str, value: str, out: str,
               spread: int = SPREAD, common: int = 0) -> DataFrame:
    """Add ``out``: ``value`` of the last version of ``key`` that opened at or before ``time``.

    A version whose ``opened`` is null was always there. ``out`` is null if no version had opened.
    Rows and versions are sorted together and each version is carried forward, so the work grows
    with their number and not with the number of versions a row could meet. Rows of a common
    key are dealt to several tasks. With ``common``, only keys with more rows than that are, so
    versions of the others are not copied; ``rows`` are then read twice, first to count them.
    """
    columns, tasks = rows.columns, F.lit(spread)
    if common:
        counts = rows.groupBy(F.col(key).alias("_common")).agg(F.count(F.lit(1)).alias("_rows"))
        dealt = F.broadcast(counts.where(F.col("_rows") > common).select(
            "_common", F.least(F.lit(spread), F.ceil(F.col("_rows") / common)).cast("int").alias("_tasks")))
        rows, versions = (df.join(dealt, F.col(key).eqNullSafe(F.col("_common")), "left") for df in (rows, versions))
        tasks = F.coalesce("_tasks", F.lit(1))
    salt = F.pmod(F.xxhash64(F.struct(*columns)), tasks).cast("int")
    tagged = rows.select(F.struct(*columns).alias("row"), F.col(key).alias("key"), F.col(time).alias("time"),
                         salt.alias("salt")).unionByName(
        versions.select(F.col(key).alias("key"), F.col(opened).alias("time"), F.col(value).alias("version"),
                        F.explode(F.sequence(F.lit(0), tasks - 1)).alias("salt")), allowMissingColumns=True)
    # A version that opens at a row's very time comes before the row.
    upto = Window.partitionBy("key", "salt").orderBy(F.col("time").asc_nulls_first(), F.col("row").isNotNull())
    carried = tagged.withColumn("version", F.last("version", ignorenulls=True).over(
        upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return carried.where(F.col("row").isNotNull()).select("row.*", F.col("version").alias(out))
