"""Stored warehouse tables: Parquet folders under one root, written batch by batch.

Appended tables carry a ``_batch_id`` partition column. A write replaces only the
partition it names, so writing the same batch twice stores it once, and a batch or mart
period written again without rows becomes empty. Tables whose rows change by key (upserts)
keep every version; readers take the latest row per key. Once several runs have changed them, their
latest rows are also written apart (compacted), and readers regroup only the keys that later
batches touch. Cursors and run records are tiny
tables that only grow. Each cursor value belongs to the run that wrote it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.merge import pick_per_key
from tallyhouse.schemas import BATCH, MART_PERIOD, TABLES
from tallyhouse.session import small_table

# How each stored table is read back: the key of its rows and whether later batches
# replace earlier rows of the same key ("upsert") or only add rows ("append").
TABLE_KEYS: dict[tuple[str, str], tuple[list[str], str]] = {
    ("stg", "bonussystem_ranks"): (["id"], "append"),
    ("stg", "bonussystem_users"): (["source_id"], "append"),
    ("stg", "bonussystem_events"): (["id"], "append"),
    ("stg", "ordersystem_orders"): (["object_id"], "upsert"),
    ("stg", "ordersystem_restaurants"): (["object_id"], "upsert"),
    ("stg", "ordersystem_users"): (["object_id"], "upsert"),
    ("stg", "couriers"): (["courier_id"], "append"),
    ("stg", "delivery"): (["order_id"], "append"),
    ("dds", "dm_restaurants"): (["restaurant_id"], "upsert"),
    ("dds", "dm_timestamps"): (["ts", "special_mark"], "append"),
    ("dds", "dm_users"): (["user_id"], "upsert"),
    ("dds", "dm_products"): (["product_id", "active_from"], "upsert"),
    ("dds", "dm_orders"): (["order_key"], "upsert"),
    ("dds", "dm_couriers"): (["courier_id"], "append"),
    ("dds", "dm_delivery"): (["order_id"], "append"),
    ("dds", "fct_product_sales"): (["event_id", "pos"], "append"),
    ("cdm", "courier_ledger_live"): (["courier_key", "settlement_year", "settlement_month"], "upsert"),
}
# Upserted tables whose loads write each key at most once a batch.
KEYED_BATCHES = {("dds", "dm_restaurants"), ("dds", "dm_users"), ("dds", "dm_orders")}
# Columns whose values pass from one key to another: only the latest holder still has the value.
HELD = {("dds", "dm_users"): "user_login"}
SNAPSHOTS = {"srv_etl_settings"}
PARTITIONED_BY_SOURCE = {"rejects": "source", "unmatched": "target"}
CURSOR_SCHEMA = T.StructType([T.StructField("workflow_settings", T.StringType()),
                              T.StructField("workflow_key", T.TimestampNTZType()),
                              T.StructField("run", T.LongType()),
                              T.StructField("version", T.LongType())])
# Runs after which an upserted table may be compacted again, and the most new rows that readers broadcast.
COMPACT_AFTER, BROADCAST_ROWS = 4, 500_000
COMPACTED_SCHEMA = "layer string, table_name string, upto string, folder string, rows long"
RUN_SCHEMA = T.StructType([T.StructField("job", T.StringType()), T.StructField("last_run", T.LongType()),
                           T.StructField("read_upto", T.LongType())])


@dataclass
class Warehouse:
    """The staging (``stg``), model (``dds``) and mart (``cdm``) layers under ``root``."""

    spark: SparkSession
    root: str
    _ensured: set = field(default_factory=set)
    _runs: dict = field(default_factory=dict)
    _compacted: list | None = None

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    # ---- creation -------------------------------------------------------------------
    def table_schema(self, layer: str, table: str) -> tuple[T.StructType, list[str]]:
        """Stored schema (declared columns plus partition columns) and partition columns."""
        base = TABLES[layer][table]
        if table in SNAPSHOTS:
            return CURSOR_SCHEMA, []
        if layer == "cdm" and table in MART_PERIOD:
            part = MART_PERIOD[table]
            if part in base.fieldNames():
                return base, [part]
            return T.StructType(base.fields + [T.StructField(part, T.StringType())]), [part]
        parts = [BATCH]
        if table in PARTITIONED_BY_SOURCE:
            parts = [PARTITIONED_BY_SOURCE[table], BATCH]
        extra = [T.StructField(p, T.StringType()) for p in parts if p not in base.fieldNames()]
        return T.StructType(base.fields + extra), parts

    def ensure_tables(self, layers: tuple[str, ...] = ("stg", "dds", "cdm")) -> DataFrame:
        """Create each layer's missing tables, empty, with their declared schema.

        Returns one row per table: layer, table name and its number of columns.
        """
        rows, missing = [], []
        for layer in layers:
            for table in TABLES[layer]:
                rows.append((layer, table, len(TABLES[layer][table].fields)))
                if (layer, table) not in self._ensured:
                    missing.append((layer, table))

        def create(item: tuple[str, str]) -> None:
            layer, table = item
            schema, parts = self.table_schema(layer, table)
            writer = small_table(self.spark, [], schema).write.mode("ignore")
            if parts:
                writer = writer.partitionBy(*parts)
            writer.parquet(self.path(layer, table))

        # Creating an empty table is one small job each; submit them side by side.
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(create, missing))
        self._ensured.update(missing)
        return small_table(self.spark, rows, "layer string, table_name string, columns int")

    # ---- reading --------------------------------------------------------------------
    def read_raw(self, layer: str, table: str) -> DataFrame:
        schema, _ = self.table_schema(layer, table)
        return self.spark.read.schema(schema).parquet(self.path(layer, table))

    def read(self, layer: str, table: str, before_batch: str | None = None) -> DataFrame:
        """The table as it stands: for upserted tables, the latest row per key.

        ``before_batch`` hides the given batch and later ones, so that a load compares
        only against earlier batches and a replay of it sees the same state.
        A row that lost a value only one row can hold (a user's login) stays, without the value,
        because facts may refer to it.
        """
        df = self.read_raw(layer, table)
        if TABLE_KEYS.get((layer, table), ([], "append"))[1] == "append":
            if before_batch is not None and BATCH in df.columns:
                df = df.where(F.col(BATCH) < F.lit(before_batch))
        else:
            df = self._latest_rows(layer, table, before_batch)
            if (layer, table) in HELD:
                held, version = HELD[layer, table], F.struct(BATCH, "id")
                latest = F.max(version).over(Window.partitionBy(held))
                df = df.withColumn(held, F.when(latest == version, F.col(held)))
        return df.drop(BATCH)

    def _latest_rows(self, layer: str, table: str, before_batch: str | None) -> DataFrame:
        """Latest row per key of an upserted table, with the batch that it came in."""
        df, (keys, _) = self.read_raw(layer, table), TABLE_KEYS[layer, table]
        order = ["update_ts", BATCH] if layer == "stg" else [BATCH]
        columns = df.columns
        if before_batch is not None:
            df = df.where(F.col(BATCH) < F.lit(before_batch))
        base = self._last_compacted(layer, table, before_batch)
        if base is not None:
            upto, settled = base["upto"], self.spark.read.schema(df.schema).parquet(base["folder"])
        elif (layer, table) in KEYED_BATCHES:
            # Until the table is compacted, its first batch serves as well: no key occurs in it twice.
            upto = df.agg(F.min(BATCH).alias("first")).collect()[0]["first"]
            settled = df.where(F.col(BATCH) == F.lit(upto))
        else:
            return pick_per_key(df, keys, order, latest=True, keep=columns).select(columns)
        newer = df.where(F.col(BATCH) > F.lit(upto))
        added = newer.count()
        if added == 0:
            return settled.select(columns)
        if base is None and added > BROADCAST_ROWS:
            return pick_per_key(df, keys, order, latest=True, keep=columns).select(columns)
        changed = newer.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        if added <= BROADCAST_ROWS:
            changed = F.broadcast(changed)
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        latest = pick_per_key(newer.unionByName(settled.join(changed, same, "left_semi")), keys, order, latest=True,
                              keep=columns)
        return settled.join(changed, same, "left_anti").unionByName(latest)

    # ---- compaction -----------------------------------------------------------------
    def _last_compacted(self, layer: str, table: str, before_batch: str | None = None):
        """The table's newest compaction that holds no row of ``before_batch`` or later; None without one."""
        if self._compacted is None:
            path = f"{self.root.rstrip('/')}/_compacted/tables"
            small_table(self.spark, [], COMPACTED_SCHEMA).write.mode("ignore").parquet(path)
            self._compacted = self.spark.read.schema(COMPACTED_SCHEMA).parquet(path).collect()
        found = [c for c in self._compacted if (c["layer"], c["table_name"]) == (layer, table)
                 and (before_batch is None or c["upto"] < before_batch)]
        return max(found, key=lambda c: c["upto"], default=None)

    def compact(self, layer: str, table: str, run: int) -> None:
        """Write the latest rows of an upserted table as finished ``run`` left them.

        The rows go to a new folder, which readers use once it is recorded: a compaction that was
        stopped is never read, and batches stay as they are.
        """
        rows = self._latest_rows(layer, table, batch_name(run + 1))
        folder = f"{self.root.rstrip('/')}/_compacted/{layer}/{table}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        record = (layer, table, batch_name(run), folder, self.spark.read.schema(rows.schema).parquet(folder).count())
        (small_table(self.spark, [record], COMPACTED_SCHEMA).coalesce(1).write.mode("append")
         .parquet(f"{self.root.rstrip('/')}/_compacted/tables"))
        self._compacted = None

    def compact_changed(self, layer: str, run: int, tables: Collection[str]) -> list[str]:
        """Compact those of the layer's ``tables`` that upserts have changed much since the last time; returns their names.

        A table is due when the batches of ``COMPACT_AFTER`` runs or more add up to half its rows, so
        reading it costs what its present size does, and all compactions together a few times its batches.
        """
        if run < COMPACT_AFTER:
            return []
        due = []
        for (of, table), (_, mode) in TABLE_KEYS.items():
            if of != layer or mode != "upsert" or table not in tables:
                continue
            last = self._last_compacted(layer, table)
            upto, rows = (last["upto"], last["rows"]) if last else (batch_name(0), 0)
            if run - int(upto) < COMPACT_AFTER:
                continue
            newer = self.read_raw(layer, table).where((F.col(BATCH) > upto) & (F.col(BATCH) <= batch_name(run)))
            if 2 * newer.count() > rows:
                self.compact(layer, table, run)
                due.append(table)
        return due

    # ---- writing --------------------------------------------------------------------
    def write_batch(self, df: DataFrame, layer: str, table: str, batch_id: str | None = None,
                    **partition: str) -> None:
        """Write rows as one batch; other partitions are left alone.

        When the batch and ``partition`` name all the table's partition columns, the rows
        replace exactly that partition, even if there are none. Otherwise they replace the
        partitions they fall into.
        """
        schema, parts = self.table_schema(layer, table)
        named = partition if batch_id is None else partition | {BATCH: batch_id}
        if set(named) == set(parts):
            folder = "/".join([self.path(layer, table), *(f"{p}={named[p]}" for p in parts)])
            (df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields if f.name not in parts])
             .write.mode("overwrite").parquet(folder))
            return
        df = df.withColumns({name: F.lit(value) for name, value in named.items()})
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path(layer, table)))

    # ---- cursors and run counters ---------------------------------------------------
    def cursors(self, layer: str, before_run: int | None = None) -> dict[str, dt.datetime | None]:
        """Current value of each cursor: the latest run's most recently written version.

        With ``before_run``, values written by that run and later ones don't count: a run
        that is started again reads on from where the run before it ended.
        """
        stored = self.read_raw(layer, "srv_etl_settings")
        if before_run is not None:
            stored = stored.where(F.col("run") < before_run)
        rows = (stored.groupBy("workflow_settings")
                .agg(F.max_by("workflow_key", F.struct("run", "version")).alias("v")).collect())
        return {r["workflow_settings"]: r["v"] for r in rows}

    def set_cursors(self, layer: str, values: dict[str, dt.datetime | None], run: int) -> None:
        """Store the cursor values that ``run`` reached (earlier versions stay as history)."""
        version = time.time_ns()
        rows = [(k, v, run, version) for k, v in sorted(values.items()) if v is not None]
        if rows:
            (small_table(self.spark, rows, CURSOR_SCHEMA).coalesce(1).write.mode("append")
             .parquet(self.path(layer, "srv_etl_settings")))

    def last_run(self, job: str) -> int:
        """Number of the job's last finished run; 0 before the first."""
        return self._last(job)[0]

    def read_upto(self, job: str) -> int:
        """The last run of the preceding job whose rows this job's finished runs have read."""
        return self._last(job)[1]

    def _last(self, job: str) -> tuple[int, int]:
        if job in self._runs:
            return self._runs[job]
        path = f"{self.root.rstrip('/')}/_runs/{job}"
        (small_table(self.spark, [], RUN_SCHEMA).write.mode("ignore").parquet(path))
        rows = self.spark.read.schema(RUN_SCHEMA).parquet(path).collect()
        self._runs[job] = max(((r["last_run"], r["read_upto"]) for r in rows), default=(0, 0))
        return self._runs[job]

    def finish_run(self, job: str, run: int, read_upto: int = 0) -> None:
        """Record a finished run and what it has read, in one write."""
        path = f"{self.root.rstrip('/')}/_runs/{job}"
        small_table(self.spark, [(job, run, read_upto)], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        self._runs[job] = run, read_upto

    def count(self, layer: str, table: str) -> int:
        if table == "srv_etl_settings":
            return len(self.cursors(layer))
        return self.read(layer, table).count()


def batch_name(run: int) -> str:
    """Batch ids sort in run order."""
    return f"{run:08d}"
