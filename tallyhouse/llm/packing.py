"""Pack documents into sequences of a fixed number of tokens, best fit first.

Documents are encoded, ended by one token and, if longer than a sequence, cut into pieces.
The pieces are sorted by length over the cluster and packed from the longest down, one step
for each length. In a step, every piece of that length goes into the sequences with the
smallest gap that holds it, as many as fit in each, and then into new sequences.

Pieces of one length are interchangeable, and so are sequences with one gap. A step
therefore treats them as runs with a count. There are never more runs than a small multiple
of the sequence's size, whatever the number of documents, so the steps are worked out
from the count of each length alone. The pieces then find their places by rank among those
of their length, each by itself.

A null text counts as empty and gives one piece that holds the end token. Only the named
columns of the input are used. Repeated rows and ids are packed like any others.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.batches import map_columns
from tallyhouse.llm.bpe import byte_symbols
from tallyhouse.llm.stored import stored
from tallyhouse.llm.token_counts import PATTERN
from tallyhouse.operators.keys import assign_ids

PLACES = "length int, first long, last long, each long, sequence long, filled long"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Token ids of whole texts by a byte-level ``tokenizers`` file, without added special tokens.

    The file's ids must rise in the order of its merges. ``tiktoken`` then gives the same
    ids several times faster. It can't split very long runs of white space; ``tokenizers``
    encodes those texts.
    """

    def __init__(self, spec: str) -> None:
        config = json.loads(spec)
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        code = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(code[c] for c in token): i for token, i in config["model"]["vocab"].items()
                 if token not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.spec = spec
        self.whole: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if self.whole is None:
                self.whole = Tokenizer.from_str(self.spec)
                self.whole.no_truncation()
                self.whole.no_padding()
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def cut(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document start, and its end. Only the first piece can be short."""
    return [0, *range(tokens % size or size, tokens + 1, size)]


def fit(counts: Sequence[int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length from 1 to ``size``.

    Pieces are ranked from 1 in ascending length. A place is (length, first rank, last rank,
    pieces in each sequence, first sequence, tokens already in those sequences).
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, how many)
    places, opened, upto = [], 0, sum(counts)
    for length in range(size, 0, -1):
        left, gap = counts[length], length
        first = upto - left + 1
        upto -= left
        while left:
            while gap < size and not gaps[gap]:
                gap += 1
            each = gap // length
            if gaps[gap]:
                start, many = gaps[gap].pop()
            else:
                start, many = opened, -(-left // each)
                opened += many
            taken = min(left, many * each)
            places.append((length, first, first + taken - 1, each, start, size - gap))
            full, rest = divmod(taken, each)
            ended = full + (rest > 0)
            for smaller, at, n in ((gap - each * length, start, full), (gap - rest * length, start + full, ended - full),
                                   (gap, start + ended, many - ended)):
                if smaller and n:
                    gaps[smaller].append((at, n))
            left -= taken
            first += taken
    return places


def encode_pieces(docs: DataFrame, tokenizer_path: str | None, key: str, text: str, size: int, end: int,
                  digests: bool) -> DataFrame:
    """The pieces of every document: ``key``, piece, start, length, and token ids or their digest."""
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    encoder: list[Encoder] = []
    content = "ids_crc32" if digests else "token_ids"

    def encode(columns: dict[str, list]) -> dict[str, list]:
        if not encoder:
            encoder.append(Encoder(spec.value))
        out: dict[str, list] = {name: [] for name in (key, "piece", "start", "length", content)}
        for doc, value in zip(columns[key], columns[text]):
            ids = np.append(encoder[0].encode(value or ""), end).astype("<u4")
            bounds = cut(len(ids), size)
            for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
                part = ids[a:b]
                for name, cell in zip(out, (doc, n, a, b - a, zlib.crc32(part.tobytes()) if digests else part)):
                    out[name].append(cell)
        return out

    kind = docs.schema[key].dataType.simpleString()
    return map_columns(docs.select(key, text), encode, f"`{key}` {kind}, piece int, start long, length int, "
                       + f"{content} {'long' if digests else 'array<int>'}")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, key: str = "doc_id", text: str = "text",
                   size: int = 2048, end: int = 0, digests: bool = False) -> DataFrame:
    """One row for each piece of each document, with its place.

    Columns: ``key``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``,
    ``token_ids`` (with ``digests``, ``ids_crc32`` of the ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset``. A sequence's pieces follow each other from offset 0.
    """
    pieces = stored(encode_pieces(docs, tokenizer_path, key, text, size, end, digests), "pieces")
    counts = [0] * (size + 1)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    places = docs.sparkSession.createDataFrame(fit(counts, size), PLACES)
    ranked = assign_ids(pieces, ["length", key, "piece"], "rank").alias("p")
    at = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(places.alias("f")), (F.col("p.length") == F.col("f.length"))
                       & F.col("rank").between(F.col("first"), F.col("last"))).select(
        *[F.col(f"p.`{name}`") for name in pieces.columns],
        (F.col("sequence") + F.floor(at / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("filled") + at % F.col("each") * F.col("p.length")).alias("offset"))
