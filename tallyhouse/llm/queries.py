"""The corpus operators applied to the stored tables.

Each function takes a session and the folder that holds the tables as Parquet, applies
one operator to its whole table and returns every row of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (bpe, cross_polytope, decontamination, language, licenses, packing, repeated_phrases,
                            secrets, sharding, simhash, token_counts, whitening)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and the place of every span found."""
    found = secrets.find_secrets(_table(spark, folder, "documents")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("entropy"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(secrets.describe_spans(base), 256).alias("base_sha256"),
                        secrets.describe_spans(F.col("secrets")).alias("spans"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoding."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, keep_ids=False, digests=True)


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among eight shards, and its shard if a ninth is appended."""
    return sharding.assign_shards(_table(spark, folder, "documents"), shards=8)


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    return token_counts.count_section_tokens(_table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. One in four, by key, is held out of the fitted sample."""
    docs = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    fitted = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), fitted).drop("text")


def find_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item that they cover."""
    return decontamination.find_contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest others of every twentieth vector, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return cross_polytope.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.group_near_duplicates(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages found elsewhere too, and a digest of the rest."""
    cleaned = repeated_phrases.remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document, or of each piece of a long one, in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), digests=True)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four main directions of the distinct ones, with unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
