"""Feed responses and document exports landed as JSON files.

Each poll of a feed is one file holding a JSON array; the poll time is the file's
modification time unless the rows carry one. Document exports are JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import SOURCES


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed feed (``courier_feed`` or ``delivery_feed``) with its declared schema.

    Rows whose text is not valid JSON come back with all fields NULL and are refused
    by the staging rules; ``fetched_at`` defaults to the landing time of the file.
    """
    schema = SOURCES[name]
    body = T.StructType([f for f in schema.fields if f.name != "fetched_at"])
    df = (spark.read.schema(body).option("multiLine", True).option("mode", "PERMISSIVE").json(folder)
          .withColumn("fetched_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz")))
    return df.select(*[f.name for f in schema.fields])


def read_document_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A document export (one JSON document per line) with its declared schema."""
    return spark.read.schema(SOURCES[name]).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(folder)
