"""Readers for the raw inputs: Parquet exports, landed JSON feeds and JDBC tables."""

from tallyhouse.sources.tables import SourceSet, read_source

__all__ = ["SourceSet", "read_source"]
