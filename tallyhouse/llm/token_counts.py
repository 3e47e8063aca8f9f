"""Count tokens per section by encoding each document once.

Encoding sections one by one costs a call each and counts tokens that the whole document
never has. Here the whole text is encoded once; each token's character span is then
joined to the sections' spans. A token that crosses a boundary goes to one section by a
stated rule, so the sections' counts add up to the document's.

Sections are the text's lines, each with the line feed that ends it, unless a column of
section starts is given. A null or empty text has one empty section. Only the named
columns of the input are used.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_columns

#: How the vocabulary's authors split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space from this length on is encoded apart; the pattern can't be matched over much longer runs.
LONG_SPACE = 50_000
_LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}")
#: Boundary-crossing tokens go to the section with their first character, or with most of
#: their characters (the earlier one if two hold as many).
RULES = ("first", "most")


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class SpanEncoder:
    """Token spans of a text, in characters."""

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
        for token, rank in table.items():
            self.sizes[rank] = len(token)

    def _ids(self, text: str) -> np.ndarray:
        """Token ids of the text, special tokens read as plain text."""
        plain = lambda part: self.encoding.encode_to_numpy(part, allowed_special=set(), disallowed_special=())
        if len(text) < LONG_SPACE:
            return plain(text)
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # White space is one piece, but for its last character if a word follows.
            end = run.end() - (run.end() < len(text))
            parts += plain(text[at:run.start()]), self.encoding._encode_single_piece(text[run.start():end])
            at = end
        return np.concatenate([*parts, plain(text[at:])]).astype(np.int64)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token, and the one after its last.

        Tokens are made of bytes. One that starts or ends inside a character counts as
        holding that character's first byte or not at all, so spans never overlap.
        """
        ends = np.cumsum(self.sizes[self._ids(text)])
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        if text.isascii():
            return starts, ends
        data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
        leads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        return leads[starts], leads[ends]


def attribute(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str = "most") -> np.ndarray:
    """Tokens per section; ``sections`` holds where each starts, from 0 upwards."""
    # A token inside one character has an empty span; it belongs where that character is.
    first = np.searchsorted(sections, np.where(ends > starts, starts, np.maximum(starts - 1, 0)), side="right") - 1
    last = np.maximum(np.searchsorted(sections, ends - 1, side="right") - 1, first)
    if rule == "most":
        for token in np.flatnonzero(last > first):
            own = np.arange(first[token], last[token] + 1)
            upto = np.append(sections[own[1:]], ends[token])
            first[token] = own[np.argmax(upto - np.maximum(sections[own], starts[token]))]
    return np.bincount(first, minlength=len(sections))


def line_starts(text: str) -> np.ndarray:
    """Where each line of ``text`` starts; a line feed at the very end starts none."""
    starts, at = [0], text.find("\n") + 1
    while at and at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return np.array(starts)


def count_section_tokens(docs: DataFrame, ranks_path: str | None = None, key: str = "doc_id", text: str = "text",
                         sections: str | None = None, rule: str = "most") -> DataFrame:
    """One row per section: ``key``, ``section`` (from 0), ``start`` and ``end`` in characters, ``n_tokens``.

    ``sections`` names a column of section starts (ascending, unique); what lies before
    the first one is a section too. The file of token ranks is read once by the caller's
    process and sent to the tasks (under a megabyte).
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path or default_ranks_path(), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    encoder: list[SpanEncoder] = []

    def count(columns: dict[str, list]) -> dict[str, list]:
        if not encoder:
            encoder.append(SpanEncoder(ranks.value))
        out: dict[str, list] = {name: [] for name in (key, "section", "start", "end", "n_tokens")}
        for n, (doc, value) in enumerate(zip(columns[key], columns[text])):
            value = value or ""
            given = columns[sections][n] if sections else None
            cuts = line_starts(value) if given is None else np.array(
                [0, *(c for c in given if c is not None and 0 < c < len(value))])
            out[key] += [doc] * len(cuts)
            out["section"] += range(len(cuts))
            out["start"] += cuts.tolist()
            out["end"] += [*cuts[1:].tolist(), len(value)]
            out["n_tokens"] += attribute(*encoder[0].spans(value), cuts, rule).tolist()
        return out

    kind = docs.schema[key].dataType.simpleString()
    return map_columns(docs.select(key, text, *([sections] if sections else [])), count,
                       f"`{key}` {kind}, section int, start long, end long, n_tokens long")
