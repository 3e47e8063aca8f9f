"""Assign rows to shards by jump consistent hashing.

A row's key seeds a sequence of random numbers; each says how many shards there must be
before the row jumps again, and the last jump below the shard count is its shard. No
table of shards is kept, and when shards are appended a row either stays or moves to a
new one: from n to n + 1 shards, about one row in n + 1 moves.

Rows with equal keys share a shard, so a repeated row is placed with its copies. A null
key is a key like any other; a null text has no bytes. Other input columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers, about: slots are numbered within blocks of a shard.
BLOCK_ROWS = 200_000


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards``, from 0. Uses the key's hash and the shard count only."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    seed = F.xxhash64(key)

    def jump(at: Column, _: Column) -> Column:
        # The hash of (seed, current shard) gives a number in (0, 1] with 53 bits.
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, at), 11) + 1) / F.lit(float(1 << 53))
        there = F.floor((at + 1) / uniform)
        return F.when(there < shards, there).otherwise(at)

    # Each jump goes up by one at least, so as many steps as shards always suffice. A jump
    # beyond the last shard is the end: the same number is drawn again and changes nothing.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), jump).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row in a shard and give it a slot there, without gaps from 0.

    Returns ``key``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``law``, ``shard``,
    ``slot`` and ``grown_shard`` (the shard if one more is appended). The text is read
    once and not shuffled. Slots follow the key's hash within blocks of a shard; a block's
    first slot is the number of rows in the blocks before it.
    """
    data = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    placed = docs.select(
        F.col(key), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"), jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"))
    blocks = max(1, -(-docs.count() // BLOCK_ROWS)) * 8
    # A block is a range of hashes of key and text, so rows of one repeated key spread out too.
    placed = placed.withColumn("_block", F.pmod(F.xxhash64(key, "text_crc32", "size"), F.lit(blocks)))
    sizes = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_block").orderBy(key, "text_crc32", "size")
    return (placed.withColumn("_at", F.row_number().over(within) - 1)
            .join(firsts, ["shard", "_block"])
            .select(key, "size", "text_crc32", "law", "shard", (F.col("_first") + F.col("_at")).alias("slot"),
                    "grown_shard"))
