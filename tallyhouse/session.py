"""Session settings and the shared scratch area used to cut lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings every job assumes: zoneless times are UTC wall time, decimal arithmetic
# is exact (ANSI), adaptive execution re-plans joins and coalesces shuffles, and a
# partition overwrite replaces only the partitions a write touches.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tallyhouse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse relies on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared, reliable folder the cluster names for checkpoints.

    It comes from ``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``; the
    library never invents a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir or call "
                           "SparkContext.setCheckpointDir with a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, read back from a table in the scratch area, so that they are computed once."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A few rows as a DataFrame. They are part of its plan, so reading them starts no Python worker."""
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    columns = [pa.array([row[i] for row in rows]) for i in range(len(struct))]
    return spark.createDataFrame(pa.table(columns, names=struct.names), struct)


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't need each other at the same time; returns their results in order.

    Steps must write to different tables. If one fails, the others end before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]
