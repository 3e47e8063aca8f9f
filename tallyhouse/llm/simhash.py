"""Near-duplicate documents by SimHash, matched through Golay codewords.

A fingerprint has a bit for each bit of the shingles' hashes: the value most shingles have.
Fingerprints that differ in few bits are linked, and linked documents form groups.

To find pairs within two bits without comparing all, a fingerprint is cut into three
segments. Two errors leave one segment intact, and the segment after some intact one has an
error at most. The binary Golay code maps every 23-bit word to codewords nearby: to one if
it lies within two bits, else to six. Words one bit apart always share a codeword. So a
fingerprint's keys are an intact segment with each codeword of the next, and fingerprints
within two bits share a key.

Fingerprints that share a key are then verified without listing pairs: two lie within two
bits exactly if some word lies within one bit of both, so each is entered at its own 65
such words, and at most 65 fingerprints ever meet at one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_columns
from tallyhouse.llm.stored import stored

SHINGLE_WORDS, SEED = 3, 42
#: Largest number of differing bits that the keys cover.
MAX_BITS = 2

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
#: First bit and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles; zero if it has no word."""
    parts = (text or "").encode("utf-8").translate(_LOWER).split()
    if not parts:
        return 0
    line, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]) - 1
    count = max(1, len(parts) - words + 1)
    starts = [0, *(ends[:count - 1] + 1).tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(line[a:b], SEED) for a, b in zip(starts, ends[-count:].tolist())], dtype="<u8")
    totals = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 8192):
        bits = np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(totals * 2 > count, bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator; zero for a codeword."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << (bit - 11), 0)
    return words


def _error_table() -> np.ndarray:
    """For each syndrome, up to six errors that lead to nearby codewords; -1 fills the rest."""
    table = np.full((2048, 6), -1, dtype=np.int64)
    used = np.zeros(2048, dtype=np.int64)
    nearest = np.full(2048, 9)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], dtype=np.int64)
        for error, syndrome in zip(errors.tolist(), _syndrome(errors).tolist()):
            # Codewords four bits away matter only to words that are three bits from theirs.
            if weight < 4 or nearest[syndrome] == 3:
                nearest[syndrome] = min(nearest[syndrome], weight)
                table[syndrome, used[syndrome]] = error
                used[syndrome] += 1
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit word, one row of six each; -1 fills the rest."""
    if not len(_ERRORS):
        _ERRORS.append(_error_table())
    errors = _ERRORS[0][_syndrome(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> 11, -1)


_ERRORS: list[np.ndarray] = []


def match_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints: position of the fingerprint, key."""
    parts = [(prints >> np.uint64(at)).astype(np.int64) & (1 << width) - 1 for at, width in _SEGMENTS]
    rows, keys = [], []
    for n, intact in enumerate(parts):
        near = codeword_indices(parts[(n + 1) % 3])
        row, column = np.nonzero(near >= 0)
        rows.append(row)
        keys.append((np.int64(n) << 34) | intact[row] << 12 | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``print`` (the fingerprint's bits as a long) of every document."""
    kind = docs.schema[key].dataType.simpleString()
    return map_columns(docs.select(key, text), lambda columns: {key: columns[key], "print": np.array(
        [fingerprint(t, words) for t in columns[text]], dtype=np.uint64).view(np.int64)}, f"`{key}` {kind}, print long")


def _links(prints: DataFrame) -> DataFrame:
    """Links that join all fingerprints within two bits: ``print`` and ``other``, both ways."""

    def keys(columns: dict) -> dict:
        own = columns["print"].to_numpy(zero_copy_only=False)
        row, key = match_keys(own.view(np.uint64))
        return {"key": pa.array(key), "print": pa.array(own[row])}

    def places(columns: dict) -> dict:
        own = columns["print"].to_numpy(zero_copy_only=False).view(np.uint64)
        flips = np.concatenate(([0], 1 << np.arange(64, dtype=np.uint64))).astype(np.uint64)
        return {"place": pa.array((own[:, None] ^ flips).ravel().view(np.int64)),
                "print": pa.array(np.repeat(own, 65).view(np.int64))}

    keyed = map_columns(prints, keys, "key long, print long", rows=10_000, arrays=("print",))
    shared = stored(keyed.groupBy("key").agg(F.min("print").alias("low"), F.max("print").alias("high"))
                    .where("low < high").select("key"), "simhash-keys")
    candidates = keyed.join(shared, "key").select("print").distinct()
    met = (map_columns(candidates, places, "place long, print long", rows=10_000, arrays=("print",))
           .groupBy("place").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))
    pairs = (met.select(F.array_min("prints").alias("other"), F.explode("prints").alias("print"))
             .where("print != other").distinct())
    return pairs.select("print", "other").unionByName(pairs.select(F.col("other").alias("print"), F.col("print").alias("other")))


def _components(links: DataFrame) -> DataFrame:
    """``print`` and ``label`` (the smallest fingerprint reachable) of every linked fingerprint.

    Each round takes the smallest label among neighbours, then that label's own label, so
    the number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(links, "simhash-links")
    labels = stored(links.groupBy("print").agg(F.least(F.min("other"), F.col("print")).alias("label")), "simhash-labels")
    while True:
        near = (links.join(labels.withColumnRenamed("print", "other"), "other")
                .groupBy("print").agg(F.min("label").alias("near")))
        lower = stored(labels.join(near, "print").select(
            "print", F.col("label").alias("old"), F.least("label", "near").alias("label")), "simhash-round")
        jump = lower.select(F.col("print").alias("label"), F.col("label").alias("further"))
        labels = stored(lower.join(jump, "label", "left").select(
            "print", "old", F.coalesce("further", "label").alias("label")), "simhash-labels")
        if labels.where("old != label").isEmpty():
            return labels.select("print", "label")
        labels = labels.select("print", "label")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest key among the documents that links of up to two
    differing bits reach, its own included. Null and empty texts have fingerprint zero and
    are linked like any other; a repeated row is a copy of itself. Other columns are ignored.
    """
    marked = stored(fingerprint_documents(docs, key, text, words), "simhash-prints")
    prints = stored(marked.groupBy("print").agg(F.min(key).alias("first")), "simhash-unique")
    labels = _components(_links(prints.select("print")))
    grouped = prints.join(labels, "print", "left").withColumn("label", F.coalesce("label", "print"))
    firsts = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = stored(grouped.select("print", "label").join(firsts, "label").select("print", "component_id"), "simhash-groups")
    return marked.join(groups, "print").select(
        key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
