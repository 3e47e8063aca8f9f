"""Find documents that contain benchmark items, reordered passages included.

Greedy string tiling: a document and an item that share a run of words (a seed) are
compared; the longest run they have in common and that is still unmarked is marked as a
tile, again and again, until none of the least length is left. Tiles don't overlap, and
their order is free, so an item whose sentences were moved is covered all the same. A
document contains an item if tiles cover the threshold's share of the item's words.

Words are lower-case letters and digits; marks between them are ignored. Runs are compared
by running Karp-Rabin hashes. Items shorter than a seed can't be found; null texts count
as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_columns
from tallyhouse.llm.words import gram_hashes, joined_word_hashes

#: Words of the shortest tile, and the share of an item's words that tiles must cover.
LEAST_TILE, THRESHOLD = 5, 0.8
#: Text of the items that are sent to every task at once. Larger benchmarks go in blocks.
BLOCK_CHARS = 8_000_000

_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, and where each text's words start."""
    return joined_word_hashes([(text or "").encode("utf-8").translate(_AS_WORDS) for text in texts])


def _free_runs(marked: np.ndarray, size: int) -> np.ndarray:
    """Where runs of ``size`` unmarked words start."""
    sums = np.concatenate(([0], np.cumsum(marked)))
    return np.flatnonzero(sums[size:] == sums[:-size])


def tile(item: np.ndarray, doc: np.ndarray, least: int = LEAST_TILE) -> tuple[int, int]:
    """Words of ``item`` that tiles cover, and the number of tiles."""
    in_item, in_doc = np.zeros(len(item), dtype=bool), np.zeros(len(doc), dtype=bool)
    tiles, size = 0, min(len(item), len(doc))
    while size >= least:
        left, right = _free_runs(in_item, size), _free_runs(in_doc, size)
        if len(left) and len(right):
            wanted = gram_hashes(item, size)[left]
            hashes = gram_hashes(doc, size)[right]
            there = np.isin(hashes, wanted)
            places: dict[int, list[int]] = {}
            for at, value in zip(right[there][::-1].tolist(), hashes[there][::-1].tolist()):
                places.setdefault(value, []).append(at)
            for start, value in zip(left.tolist(), wanted.tolist()):
                while not in_item[start:start + size].any() and places.get(value):
                    at = places[value].pop()
                    if not in_doc[at:at + size].any():
                        in_item[start:start + size] = in_doc[at:at + size] = True
                        tiles += 1
        size -= 1
    return int(in_item.sum()), tiles


class Benchmark:
    """Items and an index of their seeds."""

    def __init__(self, items: list[tuple[object, str | None]], least: int) -> None:
        self.least = least
        self.keys = [key for key, _ in items]
        hashes, first = tokens([text for _, text in items])
        self.items = np.split(hashes, first[1:-1]) if items else []
        grams = [gram_hashes(item, least) for item in self.items]
        seeds = np.concatenate([np.zeros(0, dtype=np.uint64), *grams])
        order = np.argsort(seeds, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.zeros(0, dtype=np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.seeds, self.first, self.count = np.unique(seeds[order], return_index=True, return_counts=True)

    def _seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each run of the least length: its place among the seeds, and whether it is one."""
        grams = gram_hashes(words, self.least)
        if not len(self.seeds):
            return np.zeros(len(grams), dtype=np.int64), np.zeros(len(grams), dtype=bool)
        place = np.minimum(np.searchsorted(self.seeds, grams), len(self.seeds) - 1)
        return place, self.seeds[place] == grams

    def search(self, texts: list[str | None], threshold: float) -> Iterator[tuple[int, object, float, int]]:
        """Items that the texts contain: position of the text, item key, share covered, tiles."""
        words, first = tokens(texts)
        _, hit = self._seeds(words)
        # A run across two texts may look like a seed; the text's own search ignores it.
        for n in np.unique(np.searchsorted(first, np.flatnonzero(hit), side="right") - 1).tolist():
            for found in self._search_one(words[first[n]:first[n + 1]], threshold):
                yield n, *found

    def _search_one(self, doc: np.ndarray, threshold: float) -> Iterator[tuple[object, float, int]]:
        place, hit = self._seeds(doc)
        if not hit.any():
            return
        found = np.unique(place[hit])
        entries = np.concatenate([np.arange(self.first[s], self.first[s] + self.count[s]) for s in found])
        near = np.zeros(len(doc), dtype=bool)
        for step in range(self.least):
            near[np.flatnonzero(hit) + step] = True
        for n in np.unique(self.item[entries]):
            item = self.items[n]
            shared = np.zeros(len(item), dtype=bool)
            for step in range(self.least):
                shared[self.at[entries[self.item[entries] == n]] + step] = True
            # Tiles are made of seeds, so they can't cover more than the seeds do.
            if shared.sum() < threshold * len(item):
                continue
            # A word that no tile can hold separates what is left of the document.
            covered, tiles = tile(item, _squeeze(doc, near), self.least)
            if covered >= threshold * len(item):
                yield self.keys[n], covered / len(item), tiles


def _squeeze(doc: np.ndarray, near: np.ndarray) -> np.ndarray:
    """The words in ``near``, with one word that no item has between the runs."""
    ends = np.flatnonzero(near & ~np.append(near[1:], False))
    keep = near.copy()
    keep[ends[ends + 1 < len(doc)] + 1] = True
    return np.where(near, doc, np.uint64(0))[keep]


def find_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text", threshold: float = THRESHOLD,
                      least: int = LEAST_TILE) -> DataFrame:
    """One row for each document and benchmark item it contains: ``key``, ``item_key``, ``coverage``, ``tiles``.

    The benchmark is measured first. Each task gets a block of items of bounded size, and
    documents are read once for each block, so they are never shuffled.
    """
    items = benchmark.select(F.col(item_key), F.coalesce(F.col(item_text), F.lit("")).alias(item_text))
    total = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    schema = f"`{key}` {kinds[0]}, `{item_key}` {kinds[1]}, coverage double, tiles int"

    def searched(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64(item_key, item_text), F.lit(blocks)) == block).distinct().collect()
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        index: list[Benchmark] = []

        def search(columns: dict[str, list]) -> dict[str, list]:
            if not index:
                index.append(Benchmark(sent.value, least))
            found = [(columns[key][n], *hit) for n, *hit in index[0].search(columns[text], threshold)]
            return {name: [row[i] for row in found] for i, name in enumerate((key, item_key, "coverage", "tiles"))}

        return map_columns(docs.select(key, text), search, schema)

    out = searched(0)
    for block in range(1, blocks):
        out = out.unionByName(searched(block))
    return out
