"""Relational sources read over JDBC, incrementally by an increasing key.

The key filter is part of the query sent to the database, and the read is split
into key ranges so that executors pull in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str, after: int,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key above ``after``, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table} WHERE {key} > {int(after)}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"]


def read_table_after(spark: SparkSession, url: str, table: str, key: str, after: int, partitions: int = 8,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``table`` whose ``key`` exceeds ``after`` (the staged maximum, or -1 when empty)."""
    lo, hi = key_bounds(spark, url, table, key, after, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {}).where(F.lit(False))
    df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                         numPartitions=max(1, partitions), properties=properties or {})
    return df.where(F.col(key) > F.lit(int(after)))
