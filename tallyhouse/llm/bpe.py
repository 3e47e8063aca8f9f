"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

A word's merges can depend on what follows, but only so far: in any encoding, the last
token starts within the length of the longest token that the merge list can build. The
encoder therefore holds one candidate last token for each of the latest positions, and
emits a token as soon as every candidate descends from it. What it holds depends on the
merge list, not on the text, so a word of a million letters needs no more memory than a
short one. A word that fits in that lookahead is merged in the buffer at once.

The tokenizer comes from a ``tokenizers`` JSON file with NFC, white-space and lower-case
normalisation, a word pattern, byte symbols and an end-of-word suffix; ids equal those of
that library for the same file, without added special tokens. Special-token strings in a
text encode to their ids, as they do there.

Null texts count as empty and give no tokens. Other columns of the input are kept; the
result's own columns replace columns of the same name.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from codecs import getincrementaldecoder
from collections import deque
from collections.abc import Iterable, Iterator

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyhouse.llm.batches import map_columns

#: Encoded pieces between white space that a worker remembers before it starts anew.
CACHE_PIECES = 800_000
#: Separators that Python's ``split`` knows but the tokenizer's white space does not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in shown}
    for n, b in enumerate(b for b in range(256) if b not in table):
        table[b] = chr(256 + n)
    return [table[b] for b in range(256)]


class Transducer:
    """Encode words with a merge list, emitting tokens once no continuation can change them."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str) -> None:
        self.suffix = suffix
        self.ids = vocabulary
        self.rank = {pair: n for n, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        #: Symbols of the longest token: where the last token of any encoding can start.
        self.lookahead = max(len(t.removesuffix(suffix)) for t in vocabulary)
        self.fits: dict[tuple[str, str], bool] = {}

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merges to a buffer, lowest rank and leftmost first."""
        get, none = self.rank.get, len(self.rank)
        # An empty symbol at the end pairs with nothing, so both neighbours always exist.
        parts.append("")
        ranks = [get(pair, none) for pair in zip(parts, parts[1:])]
        while (best := min(ranks)) < none:
            at = ranks.index(best)
            parts[at] = joined = parts[at] + parts.pop(at + 1)
            del ranks[at]
            ranks[at - 1] = get((parts[at - 1], joined), none)
            ranks[at] = get((joined, parts[at + 1]), none)
        parts.pop()
        return parts

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their symbols are encoded together."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= CACHE_PIECES:
                self.fits.clear()
            ends = right.endswith(self.suffix)
            tail = list(right.removesuffix(self.suffix))
            if ends:
                tail[-1] += self.suffix
            known = self.fits[left, right] = self.merge([*left, *tail]) == [left, right]
        return known

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, given symbol by symbol (the last one with the suffix).

        An encoding is right exactly when each pair of neighbouring tokens is, so each
        position has one last token: the one that fits the last token of where it starts.
        """
        # Of the held positions, oldest first: the last token and how many symbols it spans.
        last: deque[tuple[str | None, int]] = deque()
        recent: deque[str] = deque(maxlen=self.lookahead)
        before = ""  # the last token given out
        for symbol in symbols:
            recent.append(symbol)
            last.append(self._last_token(last, recent, before))
            if len(last) >= 2 * self.lookahead and len(last) % self.lookahead == 0:
                for token, span in self._stable(last):
                    yield token
                    before = token
                    for _ in range(span):
                        last.popleft()
        yield from self._path(last, len(last))

    def _last_token(self, last: deque, recent: deque, before: str) -> tuple[str | None, int]:
        """The token that ends an encoding at the newest symbol; none if no encoding ends there."""
        token = ""
        for span, symbol in enumerate(reversed(recent), 1):
            token = symbol + token
            start = len(last) + 1 - span
            if start < 0:
                break
            left = last[start - 1][0] if start else before
            if left is not None and token in self.ids and (not left or self._adjacent(left, token)):
                return token, span
        return None, 1

    @staticmethod
    def _path(last: deque, end: int) -> list[str]:
        """The tokens that lead to a held position."""
        out = []
        while end:
            token, span = last[end - 1]
            out.append(token)
            end -= span
        return out[::-1]

    def _stable(self, last: deque) -> list[tuple[str, int]]:
        """The first tokens that the paths to all positions in reach have in common."""
        common: list[int] | None = None
        for end in range(len(last) - self.lookahead + 1, len(last) + 1):
            path, at = [], end
            while at and last[at - 1][0] is not None:
                path.append(at)
                at -= last[at - 1][1]
            if at:
                continue  # no encoding ends here
            path.reverse()
            if common is None:
                common = path
            else:
                same = 0
                while same < min(len(common), len(path)) and common[same] == path[same]:
                    same += 1
                common = common[:same]
        return [last[at - 1] for at in common or []]

    def word(self, text: str) -> list[int]:
        """Token ids of one word."""
        data = text.encode("utf-8")
        symbols = self.symbols
        if len(data) <= self.lookahead:
            parts = [symbols[b] for b in data]
            parts[-1] += self.suffix
            return [self.ids[t] for t in self.merge(parts)]
        marked = (symbols[b] + (self.suffix if i == len(data) else "") for i, b in enumerate(data, 1))
        return [self.ids[t] for t in self.stream(marked)]


class Tokenizer:
    """Encode and decode whole texts with the tokenizer of one JSON file."""

    def __init__(self, spec: str) -> None:
        config = json.loads(spec)
        model = config["model"]
        merges = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.transducer = Transducer(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        by_id = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.names = [by_id.get(i, "") for i in range(max(by_id) + 1)]
        split = next(p for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        #: Ids by piece. A lower-case word is a piece of its own, so both share the table.
        self.known: dict[str, bytes] = {}
        self.letters_are_words = self.pattern.findall("ab") == ["ab"]
        code = {s: b for b, s in enumerate(self.transducer.symbols)}
        suffix = model["end_of_word_suffix"]
        self.bytes = [t.encode() if t in self.special else
                      bytes(code[c] for c in t.removesuffix(suffix)) + b" " * t.endswith(suffix) for t in self.names]

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens, as little-endian 32-bit integers."""
        if self.letters_are_words and text.isascii() and text.isalpha():
            return self._word(text.lower())
        if not text.isascii():
            # Python lowers a capital sigma by its place in the word; the tokenizer does not.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join([self._word(word) for word in self.pattern.findall(text.lower())])

    def _word(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = array("I", self.transducer.word(word)).tobytes()
            self._remember(word, ids)
        return ids

    def _remember(self, piece: str, ids: bytes) -> None:
        if len(piece) <= self.transducer.lookahead:
            if len(self.known) >= CACHE_PIECES:
                self.known.clear()
            self.known[piece] = ids

    def _piece(self, piece: str) -> bytes:
        if self.specials is None or "<" not in piece:
            ids = self._plain(piece)
        else:
            ids = b"".join(array("I", [self.special[part]]).tobytes() if part in self.special else self._plain(part)
                           for part in self.specials.split(piece) if part)
        self._remember(piece, ids)
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers.

        No token crosses white space, so the text is encoded piece by piece.
        """
        text = text or ""
        pieces = regex.split(r"\s+", text) if _NOT_SPACE.search(text) else text.split()
        known, encode = self.known.get, self._piece
        return b"".join([known(p) or encode(p) for p in pieces])

    def decode(self, ids: Iterable[int]) -> str:
        """The library's decoding: vocabulary entries, special ones too, joined by spaces."""
        return " ".join(map(self.names.__getitem__, ids))

    def read(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, piece by piece: bytes are held until they complete a character."""
        decoder = getincrementaldecoder("utf-8")("replace")
        for i in ids:
            if piece := decoder.decode(self.bytes[i]):
                yield piece
        yield decoder.decode(b"", True)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, text: str = "text",
                     keep_ids: bool = True, digests: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Adds ``n_tokens`` and, as asked, ``token_ids`` (array<int>) and ``decoded`` (the
    readable text), or digests of the ids and of the library's decoding:
    ``ids_sha256`` and ``decoded_sha256``. The tokenizer file is read once, by the
    caller's process, and sent to the tasks (a few megabytes at most).
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    added = [("n_tokens", T.LongType())]
    added += [("token_ids", T.ArrayType(T.IntegerType())), ("decoded", T.StringType())] if keep_ids else []
    added += [("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())] if digests else []
    names = {name for name, _ in added}
    kept = [f for f in docs.schema.fields if f.name.lower() not in names and (keep_ids or f.name != text)]
    schema = T.StructType(kept + [T.StructField(n, t) for n, t in added])
    loaded: list[Tokenizer] = []

    def encode(columns: dict[str, list]) -> dict[str, list]:
        if not loaded:
            loaded.append(Tokenizer(spec.value))
        tokenizer = loaded[0]
        out = {f.name: columns[f.name] for f in kept} | {name: [] for name in names}
        for value in columns[text]:
            data = tokenizer.encode(value)
            ids = array("I", data)
            out["n_tokens"].append(len(ids))
            if keep_ids:
                out["token_ids"].append(ids)
                out["decoded"].append("".join(tokenizer.read(ids)))
            if digests:
                out["ids_sha256"].append(hashlib.sha256(data).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
        return out

    return map_columns(docs, encode, schema)
