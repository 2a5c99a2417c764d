"""Finds stretches of a text that repeat themselves: runs of words with a period, such as a paragraph pasted ten times.

Two occurrences of a phrase form a maximal pair if neither their left nor their right words agree. If such a pair lies no
further apart than the phrase is long, it spans a run, which starts at the first word of the first and ends at the last word of
the second. So no run needs to be extended. The phrases come from the intervals of a text's longest common prefixes,
merged from the longest up. Positions are classed by their left word: phrases with a single left word have no maximal pair
and are left out before anything is sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.words import groups, mix, run_sums, text_bytes, window_hashes

MIN_LENGTH = 12
FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"

_IS_GAP = np.zeros(256, bool)
_IS_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)
_PIECE_BYTES = 1 << 17
_BEGIN = np.uint64(0)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and byte length of every word between ASCII white space, and each text's first word (one more than texts)."""
    gap = _IS_GAP[data]
    first = ~gap
    first[1:] &= gap[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = ~gap[begins]
    starts = np.flatnonzero(first)
    lengths = np.add.reduceat(~gap, starts, dtype=np.int64) if len(starts) else starts
    values, hashes = np.where(gap, np.uint64(0), _BYTE_VALUES[data]), np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + _PIECE_BYTES)))
        end = starts[upto] if upto < len(starts) else len(data)
        hashes[at:upto] = run_sums(values[starts[at]:end], starts[at:upto] - starts[at])
        at = upto
    return mix(hashes), starts, lengths, np.searchsorted(starts, offsets)


def _repeated_phrases(words: np.ndarray, firsts: np.ndarray, least: int) -> np.ndarray:
    """Words at which a phrase of ``least`` words begins that its text has more than once, after different left words."""
    counts = np.diff(firsts)
    text = np.repeat(np.arange(len(counts)), counts)
    begins = np.flatnonzero(np.arange(len(words)) + least <= firsts[1:][text])
    if not len(begins):
        return begins
    phrase = mix(window_hashes(words, firsts, least)[begins] ^ mix(text[begins].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(phrase)
    phrase, begins = phrase[order], begins[order]
    left = np.where(begins > firsts[text[begins]], words[begins - 1], _BEGIN)
    heads = np.flatnonzero(np.r_[True, phrase[1:] != phrase[:-1]])
    classes_differ = np.minimum.reduceat(left, heads) != np.maximum.reduceat(left, heads)
    return np.sort(begins[np.repeat(classes_differ, np.diff(np.r_[heads, len(phrase)]))])


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the rank of the phrase of so many words from each word on, until all differ. Phrases cut by the end are unique."""
    n = len(words)
    levels, size = [np.unique(words, return_inverse=True)[1]], 1
    while size < n and levels[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:n - size] = levels[-1][size:] + 1
        levels.append(np.unique(levels[-1].astype(np.int64) * (n + 1) + after, return_inverse=True)[1].astype(np.int32))
        size *= 2
    return levels


def _common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that agree from ``a`` and from ``b`` on."""
    n, common = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = np.maximum(i, j) < n
        common += (inside & (levels[k][np.minimum(i, n - 1)] == levels[k][np.minimum(j, n - 1)])) << k
    return common


def find_runs(words: np.ndarray, begins: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of one text, from the places of its repeated phrases."""
    levels = _ranks(words)
    order = begins[np.argsort(levels[-1][begins])]
    common = np.r_[_common_words(levels, order[:-1], order[1:]), 0]
    left = np.r_[_BEGIN, words[:-1]].tolist()
    least, found, open_intervals = -(-min_length // 2), {}, []

    def merged(a: list[int], b: list[int], depth: int) -> list[int]:
        # A run's period is smallest, so it joins neighbouring occurrences: others need no look.
        few, many = sorted((a, b), key=len)
        for x in few:
            at = bisect_left(many, x)
            for y in many[max(at - 1, 0):at + 1]:
                start, period = min(x, y), abs(x - y)
                if period <= depth and period + depth >= min_length and left[x] != left[y]:
                    span = (start, period + depth)
                    found[span] = min(period, found.get(span, period))
        if len(few) * 8 < len(many):
            for x in few:
                insort(many, x)
            return many
        return sorted(many + few)

    for begin, depth in zip(order.tolist(), common.tolist()):
        interval = [begin]
        while open_intervals and open_intervals[-1][0] > depth:
            longer, before = open_intervals.pop()
            if longer >= least:
                interval = merged(before, interval, longer)
        open_intervals.append((depth, interval))
    return sorted((start, length, period) for (start, length), period in found.items())


def _found(texts: pa.Array, min_length: int) -> pa.Array:
    data, offsets = text_bytes(texts)
    words, starts, lengths, firsts = split_words(data, offsets)
    begins = _repeated_phrases(words, firsts, -(-min_length // 2))
    runs, n_runs, dropped = [], np.zeros(len(texts), np.int32), np.zeros(len(words) + 1, np.int64)
    bounds = np.searchsorted(begins, firsts)
    for text in np.flatnonzero(np.diff(bounds)):
        first, last = firsts[text], firsts[text + 1]
        here = find_runs(words[first:last], begins[bounds[text]:bounds[text + 1]] - first, min_length)
        runs += here
        n_runs[text] = len(here)
        for start, length, period in here:
            dropped[first + start + period] += 1
            dropped[first + start + length] -= 1
    kept = np.cumsum(dropped[:-1]) == 0

    stays = np.zeros(len(data), bool)
    stays[~_IS_GAP[data]] = np.repeat(kept, lengths)
    spaced = kept.copy()  # a text's first word is always kept, and needs no space before it
    spaced[firsts[:-1][firsts[:-1] < firsts[1:]]] = False
    data = data.copy()
    data[starts[spaced] - 1] = 32
    stays[starts[spaced] - 1] = True
    ends = np.r_[0, np.cumsum(stays)][offsets].astype(np.int32)
    collapsed = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.tobytes()), pa.py_buffer(data[stays].tobytes()))
    columns = np.array(runs, np.int64).reshape(-1, 3).T
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_runs)].astype(np.int32)), rows)
    return pa.StructArray.from_arrays([lists, collapsed], ["runs", "collapsed"])


def periodic_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """The runs of each whole text, and the text without their repetitions, as a struct (runs, collapsed).

    A word is what stands between ASCII white space; case counts. A run is a stretch of at least ``min_length`` words, and of at least two
    periods, in which words one period apart are equal and that no neighbouring word extends. Its period is the smallest.
    ``runs`` holds (start, length, period) in words, by start, then period. ``collapsed`` keeps the words of a run's first period
    only, joined by single spaces. Null and empty texts have no runs and an empty ``collapsed``.
    """
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        ends = text_bytes(texts)[1]
        parts = [_found(texts.slice(first, last - first), min_length) for first, last in groups(ends)]
        return pa.concat_arrays(parts) if parts else _found(texts, min_length)

    return found(text)


def with_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with the columns ``runs`` and ``collapsed`` of ``periodic_runs``; columns of these names are replaced.

    Every row is looked at by itself, so repeated rows get equal results, and an empty table stays empty.
    """
    others = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.withColumn("runs", periodic_runs(F.col(text_col), min_length)).select(*others, "runs.runs", "runs.collapsed")
