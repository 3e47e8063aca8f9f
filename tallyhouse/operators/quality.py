"""Data-quality checks: row rules, conforming to a schema, and quarantine of rejects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.rules import violations
from tallyhouse.session import written_once


@dataclass
class Checked:
    """Rows that passed their rules and rows that broke at least one (with ``violations``)."""

    accepted: DataFrame
    rejected: DataFrame


def check_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], once: bool = False) -> Checked:
    """Evaluate all rules in one projection and split the rows on the outcome.

    With ``once``, the checked rows are written to the scratch area, so that reading both parts
    computes ``df`` only once.
    """
    tagged = df.withColumn("violations", violations(rules))
    if once:
        tagged = written_once(tagged, "checked")
    return Checked(tagged.where(F.size("violations") == 0).drop("violations"),
                   tagged.where(F.size("violations") > 0))


def conform_to_schema(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Align rows to a target schema by name and type.

    Each target column is cast with ``try_cast``; a column the input lacks takes its
    default (or NULL). ``cast_errors`` names the columns whose non-NULL value did not
    convert, so that the row can be refused instead of silently becoming NULL.
    """
    defaults = defaults or {}
    cols, errors = [], []
    for f in schema.fields:
        if f.name in df.columns:
            src = F.col(f.name)
            cast = src.try_cast(f.dataType)
            cols.append(cast.alias(f.name))
            errors.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f.name)))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols, F.array_compact(F.array(*errors)).alias("cast_errors") if errors
                     else F.array().cast("array<string>").alias("cast_errors"))


def as_json(columns: Sequence[str]) -> Column:
    """The named columns of a row as JSON, NULL ones included."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def as_rejects(rejected: DataFrame, source: str, key: Column, payload: Column | None = None) -> DataFrame:
    """Quarantine form of rejected rows: source, row key, rules broken, and ``payload`` (by default the row as JSON)."""
    body = [c for c in rejected.columns if c != "violations"]
    return rejected.select(
        F.lit(source).alias("source"), key.cast("string").alias("row_key"),
        F.col("violations").alias("rules"),
        (as_json(body) if payload is None else payload).alias("payload"))
