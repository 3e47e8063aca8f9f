"""Read raw source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import SOURCES


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw source, read from ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class SourceSet:
    """The raw inputs of one run.

    Tables are read lazily from ``folder``; ``frames`` replaces any of them with a
    DataFrame from elsewhere (a connector, a landed feed, a stream's micro-batch).
    """

    spark: SparkSession
    folder: str | None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"source {name} was not given")
            self.frames[name] = read_source(self.spark, self.folder, name)
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> "SourceSet":
        merged = dict(self.frames)
        merged.update(frames)
        return SourceSet(self.spark, self.folder, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCES:
            raise AttributeError(name)
        return self.table(name)
