"""Write an intermediate table to the shared folder and go on from there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, read back from a table in the session's checkpoint folder.

    They are computed once, survive lost executors, and their real size is known to the
    next join: Spark then broadcasts a small table and splits the skewed parts of a large one.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
