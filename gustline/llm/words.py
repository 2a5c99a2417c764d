"""Hashes of words and word n-grams, computed over whole Arrow columns of text at once.

A word is a run of letters and digits of any alphabet. Scripts that put no spaces between words have a word for each
character. ``spaced`` brings texts into the form that the hashes expect; callers lower-case them where case should not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java patterns: what separates words besides ASCII characters, and characters that are words of their own. Marks belong to the letter before them.
_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNSPACED = r"[\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]&&[^\p{M}]]\p{M}*+"

GROUP_BYTES = 4 << 20
_PIECE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BYTE_VALUES = np.where(IS_WORD, np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64), np.uint64(0))


def spaced(text: Column) -> Column:
    """``text`` with nothing but ASCII characters between its words."""
    return F.regexp_replace(F.regexp_replace(text, _SEPARATORS, " "), _UNSPACED, " $0 ")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, extended as longer runs appear."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)])
                                  for b in (_BASE, _INVERSE))
        return self.up, self.down


_powers = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and the offset of each (one more than texts). Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes together; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def run_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Position-aware hash of each run of ``values`` from one start to the next; equal runs give equal hashes."""
    up, down = _powers.upto(len(values))
    return np.add.reduceat(values * up[:len(values)], starts) * down[starts] if len(starts) else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and each text's first word (one more than texts)."""
    word = IS_WORD[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = word[begins]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + _PIECE_BYTES)))
        end = starts[upto] if upto < len(starts) else len(data)
        hashes[at:upto] = run_sums(_BYTE_VALUES[data[starts[at]:end]], starts[at:upto] - starts[at])
        at = upto
    return mix(hashes), starts, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on, or of those left in its text."""
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(words))
    out, (up, _) = words.copy(), _powers.upto(n + 1)
    for k in range(1, min(n, len(words))):
        out[:-k] += np.where(left[:-k] > k, words[k:] * up[k], np.uint64(0))
    return mix(out)


def ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, each text's first one (one more than texts), and a hash of each word sequence.

    Every text must have a word. One of fewer than ``n`` words has one n-gram of all its words.
    """
    words, _, firsts = word_hashes(data, offsets)
    counts = np.diff(firsts)
    position = np.arange(len(words)) - np.repeat(firsts[:-1], counts)
    keep = (position == 0) | (position <= np.repeat(counts, counts) - n)
    kept = np.maximum(counts - n + 1, 1)
    return window_hashes(words, firsts, n)[keep], np.r_[0, np.cumsum(kept)], run_sums(words, firsts[:-1])
