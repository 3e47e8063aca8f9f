"""Choosing one row per key and insert-if-absent, as set operations.

One row per key is picked with an aggregate (``min``/``max`` of a struct whose first
fields are the ordering) rather than a window: the aggregate combines map-side, so a
key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool,
                 keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the smallest (or, with ``latest``, largest) by ``order``.

    Ties on ``order`` are broken by the remaining columns in column order, ascending
    for the smallest row (NULLs first) and descending for the largest.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    rest = [c for c in keep if c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    agg = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in keep])


def insert_if_absent(new_rows: DataFrame, target: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new_rows`` whose key is not in ``target`` (the first row for a key wins)."""
    if target is None:
        return new_rows
    return new_rows.join(target.select(*keys), list(keys), "left_anti")
