"""Prepare a corpus for training, stage by stage.

1. Language: documents whose language can't be told are removed.
2. Near-duplicates: of each group, the document with the smallest id stays.
3. Decontamination: documents that contain a benchmark item are removed.
4. Secrets: passwords, keys and other secrets in the text are masked.
5. Tokens: each text is encoded, and decoded again to check on it.

Every stage takes the session, the documents that the stage before it kept, and the folder
of the stored tables. All but the last return the columns they were given. What a stage
removes are rows, told apart by id and text: ids may be missing or used twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, decontamination, language, secrets, simhash
from tallyhouse.llm.batches import free_name
from tallyhouse.llm.stored import stored


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    names = tuple(free_name(docs, name) for name in ("lang_pred", "score", "rejected"))
    found = language.identify_languages(docs, language.fit_languages(docs), names=names)
    return found.where(~F.col(names[2])).select(docs.columns)


def _row_id() -> Column:
    """Id and text of a row in one value. The smallest id sorts first, missing ids last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    row = free_name(docs, "row_id")
    marked = docs.withColumn(row, _row_id())
    groups = simhash.group_near_duplicates(marked, key=row)
    counted = groups.groupBy(row, (F.col(row) == F.col("component_id")).alias("stays")).count()
    changed = stored(counted.where("not stays or count > 1"), "pipeline-copies")
    # A row that is stored several times is its own copy: it stays once.
    repeated = marked.join(changed.where("stays").select(row), row, "left_semi").dropDuplicates([row])
    return marked.join(changed.select(row), row, "left_anti").unionByName(repeated).select(docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    row = free_name(docs, "row_id")
    marked = docs.withColumn(row, _row_id())
    found = stored(decontamination.find_contaminated(marked, benchmark, key=row).select(row), "pipeline-contaminated")
    return marked.join(found, row, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encode_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_items),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
