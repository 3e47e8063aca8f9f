"""Remove passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Every word that lies in a window which
also starts anywhere else, in another document or the same one, is removed.

1. Each window picks an anchor: the phrase in it with the smallest hash. Equal windows pick
   equal anchors, and neighbouring windows mostly share one, so anchors are few. The windows
   that share one anchor place are a piece.
2. Pieces are matched by anchor. If all pieces with an anchor are equal, all their windows
   recur. If they differ, as at the edge of a copied passage, their windows are counted one
   by one. An anchor seen once has no recurring window.
3. The recurring passages of a shard of documents are compiled into Aho-Corasick automata
   of bounded size, and all the shard's documents are streamed through to find every
   occurrence. Each word found is removed.

Words are runs of characters other than white space (the space and the controls 9 to 13).
Null texts count as empty. Windows are compared by 64-bit hashes together with their
anchors'. Repeated rows are copies of each other. Only the named columns are used.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_columns
from tallyhouse.llm.stored import stored
from tallyhouse.llm.words import gram_hashes, joined_word_hashes, run_hashes

WINDOW_WORDS, ANCHOR_WORDS = 35, 12
#: Characters of passages in one automaton.
AUTOMATON_CHARS = 2_000_000


def pieces(words: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, hash of all words, first window and number of windows of each piece."""
    if len(words) < window:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    grams = gram_hashes(words, phrase)
    anchors = np.arange(len(words) - window + 1) + sliding_window_view(grams, window - phrase + 1).argmin(axis=1)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    count = np.diff(np.append(first, len(anchors)))
    return grams[anchors[first]], run_hashes(words, first, first + count + window - 1), first, count


def _split(texts: list[str | None]) -> list[np.ndarray]:
    words, first = joined_word_hashes([(t or "").encode("utf-8") for t in texts])
    return np.split(words, first[1:-1])


def _signed(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate(parts).astype(np.uint64).view(np.int64))


def _all_pieces(rows: DataFrame, window: int, phrase: int) -> DataFrame:

    def find(columns: dict[str, list]) -> dict:
        found = [pieces(words, window, phrase) for words in _split(columns["text"])]
        anchor, piece, first, count = zip(*found)
        return {"anchor": _signed(anchor), "piece": _signed(piece),
                "row": pa.array(np.repeat(columns["row"], [len(f) for f in first]).astype(np.int64)),
                "first": pa.array(np.concatenate(first).astype(np.int32)),
                "count": pa.array(np.concatenate(count).astype(np.int32))}

    return map_columns(rows, find, "anchor long, piece long, row long, first int, count int")


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """Every window of the pieces that are listed with a text."""

    def expand(columns: dict[str, list]) -> dict:
        out: dict[str, list] = {"anchor": [], "hash": [], "row": [], "first": []}
        for row, words, listed in zip(columns["row"], _split(columns["text"]), columns["pieces"]):
            count = np.array([p["count"] for p in listed])
            # First windows of the pieces, counted on within each.
            steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            first = np.repeat([p["first"] for p in listed], count) + steps
            out["anchor"].append(np.repeat([p["anchor"] for p in listed], count).astype(np.int64))
            out["hash"].append(run_hashes(words, first, first + window).view(np.int64))
            out["row"].append(np.full(len(first), row, dtype=np.int64))
            out["first"].append(first.astype(np.int32))
        return {name: pa.array(np.concatenate(parts)) for name, parts in out.items()}

    return map_columns(rows, expand, "anchor long, hash long, row long, first int")


def recurring_windows(rows: DataFrame, window: int = WINDOW_WORDS, phrase: int = ANCHOR_WORDS) -> DataFrame:
    """Runs of windows that occur elsewhere too: ``row``, ``first``, ``count``.

    ``rows`` has a ``row`` id and a ``text``. An anchor that many documents share is counted
    where it is found before it is shuffled, and matched back by a join that can be split.
    """
    found = stored(_all_pieces(rows, window, phrase), "phrase-pieces")
    shared = stored(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("places"), F.min("piece").alias("low"),
                                                F.max("piece").alias("high"))
                    .where("places > 1").select("anchor", F.expr("low = high").alias("alike")), "phrase-anchors")
    matched = stored(found.join(shared, "anchor").select("anchor", "row", "first", "count", "alike"), "phrase-matches")
    mixed = (matched.where("not alike").groupBy("row")
             .agg(F.collect_list(F.struct("anchor", "first", "count")).alias("pieces")))
    single = stored(_windows(rows.join(mixed, "row"), window), "phrase-windows")
    again = stored(single.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("places"))
                   .where("places > 1").select("anchor", "hash"), "phrase-repeats")
    return (matched.where("alike").select("row", "first", "count")
            .unionByName(single.join(again, ["anchor", "hash"]).select("row", "first", F.lit(1).alias("count"))))


def _passages(words: list[bytes], runs: list, window: int) -> set[str]:
    """Windows that together cover the recurring runs of a document, as text between spaces."""
    steps = np.zeros(len(words) + 2, dtype=np.int64)
    for run in runs:
        steps[run["first"] + 1] += 1
        steps[run["first"] + run["count"] + 1] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0))
    out = set()
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        # Side by side, and the last window of the run for what is left over.
        for at in {*range(first, end, window), end - 1}:
            out.add(f" {b' '.join(words[at:at + window]).decode('latin-1')} ")
    return out


def _automata(passages: set[str], size: int) -> list[ahocorasick.Automaton]:
    out, chars = [], size
    for passage in sorted(passages):
        if chars >= size:
            out.append(ahocorasick.Automaton())
            chars = 0
        out[-1].add_word(passage, len(passage))
        chars += len(passage)
    for automaton in out:
        automaton.make_automaton()
    return out


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                             phrase: int = ANCHOR_WORDS) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed``, ``kept`` (the words left, joined by one space)."""
    # Rows are told apart by key and text: equal rows have the same passages anyway.
    rows = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    runs = (recurring_windows(rows.select("row", "text"), window, phrase).distinct()
            .groupBy("row").agg(F.collect_list(F.struct("first", "count")).alias("runs")))

    def remove(columns: dict[str, list]) -> dict[str, list]:
        texts = [(t or "").encode("utf-8").split() for t in columns["text"]]
        passages: set[str] = set()
        for words, found in zip(texts, columns["runs"]):
            passages |= _passages(words, found or [], window)
        automata = _automata(passages, AUTOMATON_CHARS)
        out: dict[str, list] = {key: columns["key"], "n_words": [], "n_removed": [], "kept": []}
        for words in texts:
            kept = np.ones(len(words), dtype=bool)
            if automata and len(words) >= window:
                line = f" {b' '.join(words).decode('latin-1')} "
                ends = [end for automaton in automata for end, _ in automaton.iter(line)]
                if ends:
                    # Places of the spaces after each word.
                    after = np.cumsum([len(w) + 1 for w in words])
                    last = np.searchsorted(after, np.unique(ends)) + 1
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, last - window, 1)
                    np.add.at(edges, last, -1)
                    kept = np.cumsum(edges[:-1]) == 0
            out["n_words"].append(len(words))
            out["n_removed"].append(int(len(words) - kept.sum()))
            out["kept"].append(b" ".join([w for w, k in zip(words, kept.tolist()) if k]).decode("utf-8"))
        return out

    kind = docs.schema[key].dataType.simpleString()
    return map_columns(rows.join(runs, "row", "left"), remove, f"`{key}` {kind}, n_words long, n_removed long, kept string")

