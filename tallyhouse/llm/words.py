"""Word boundaries and hashes of a whole text, computed on its bytes with numpy.

A word is a run of characters other than the space and the controls 9 to 13. It is
hashed eight bytes at a time, all words of a text together. Runs of words are hashed as
64-bit polynomials, so any run's hash follows from two prefix sums, whatever its length.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = bytes(b == 32 or 9 <= b <= 13 for b in range(256))
#: Keeps the first n bytes of eight that were read as one little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of a UTF-8 text start and end (exclusive)."""
    space = np.frombuffer(b"\1" + text.translate(_IS_SPACE) + b"\1", dtype=np.uint8)
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds; equal runs hash alike."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    starts, ends = word_bounds(text)
    # The eight bytes from every offset, as numbers; zeros follow the text.
    eights = np.ndarray(len(text) + 1, dtype="<u8", buffer=text + bytes(9), strides=(1,))
    sizes = ends - starts
    hashes = (eights[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]) * _BASE + sizes.astype(np.uint64)
    longer, at = np.flatnonzero(sizes > 8), 8
    while len(longer):
        part = eights[starts[longer] + at] & _FIRST_BYTES[np.minimum(sizes[longer] - at, 8)]
        before = hashes[longer]
        hashes[longer] = (before ^ before >> np.uint64(29)) * _BASE + part
        at += 8
        longer = longer[sizes[longer] > at]
    return mix(hashes)


def joined_word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of many texts in a row, and where each text's words start (and the last one's end)."""
    joined = b"\n".join(texts)
    starts, _ = word_bounds(joined)
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    return word_hashes(joined), np.searchsorted(starts, offsets)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; none if there are fewer."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return run_hashes(hashes, starts, starts + size)
