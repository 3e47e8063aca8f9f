"""Run a Python function over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows handed to Python at once. Documents vary from a word to many thousands, so a
#: small count keeps a worker's memory to a few megabytes of text.
BATCH_ROWS = 256


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_columns(df: DataFrame, fn: Callable[[dict[str, list]], dict[str, list]], schema: str | T.StructType,
                rows: int = BATCH_ROWS, arrays: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``fn`` to each batch of ``df`` and return its columns as a DataFrame.

    ``fn`` gets a dictionary of column lists (Arrow arrays for the names in
    ``arrays``) and returns one with the columns of ``schema``; it may return more or
    fewer rows than it got, and state it builds once is kept for the whole task when
    ``fn`` is an object made by a ``prepare`` step of its own.
    """
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    target = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                got = fn({name: part.column(i) if name in arrays else part.column(i).to_pylist()
                          for i, name in enumerate(part.schema.names)})
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c := got[f.name], pa.Array) else pa.array(c, type=f.type) for f in target],
                    schema=target)

    return df.mapInArrow(run, struct)
