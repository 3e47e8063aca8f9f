"""Dimension lookups that keep what they could not match.

Each lookup is a left join; rows that miss any lookup are reported once per missing
dimension instead of silently vanishing, and the rest go on. The join strategy is
left to adaptive execution: a dimension that measures small at run time is
broadcast, a large one is shuffled, and skewed keys are split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import written_once


@dataclass
class Lookup:
    """Attach ``dim.<id_col>`` as ``out`` where the key columns match."""

    name: str
    dim: DataFrame
    on: Sequence[tuple[str, str]]
    id_col: str
    out: str


@dataclass
class Resolved:
    matched: DataFrame
    unmatched: DataFrame  # target, row_key, missing


def resolve(rows: DataFrame, lookups: Sequence[Lookup], target: str, row_key: Column,
            found: Sequence[tuple[str, str]] = (), once: bool = False) -> Resolved:
    """Apply the lookups; return matched rows and one unmatched row per missing dimension.

    ``found`` names dimensions looked up before, each with the column that holds its id.
    With ``once``, the outcome is written to the scratch area: callers that store both matched and
    unmatched rows then join only once.
    """
    out = rows.withColumn("_row_key", row_key.cast("string"))
    for i, lk in enumerate(lookups):
        p = f"_d{i}_"
        dim = lk.dim.select(*[F.col(b).alias(p + b) for _, b in lk.on],
                            F.col(lk.id_col).alias(p + "id"))
        left = out
        cond = [left[a] == dim[p + b] for a, b in lk.on]
        out = left.join(dim, cond, "left").select(*[left[c] for c in left.columns], dim[p + "id"].alias(lk.out))
    missing = F.array_compact(F.array(*[
        F.when(F.col(column).isNull(), F.lit(name))
        for name, column in [*found, *((lk.name, lk.out) for lk in lookups)]]))
    tagged = out.withColumn("_missing", missing)
    if once:
        tagged = written_once(tagged, "resolved")
    matched = tagged.where(F.size("_missing") == 0).drop("_missing", "_row_key")
    unmatched = (tagged.where(F.size("_missing") > 0)
                 .select(F.lit(target).alias("target"), F.col("_row_key").alias("row_key"),
                         F.explode("_missing").alias("missing")))
    return Resolved(matched, unmatched)
