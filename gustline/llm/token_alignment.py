"""Aligns the tokens that two tokenizers make of the same text, and counts which tokens go together in the whole corpus.

Each tokenizer's tokens end at certain byte offsets. Offsets where tokens of both end cut the text into the smallest groups
that cover the same bytes. The last tokens of a group end together, which links their ids. One of two linked tokens is a
suffix of the other, so there are at most as many different links as bytes in both vocabularies: a few hundred thousand,
whatever the corpus. Their counts therefore fit every task.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate, chain, compress, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm.words import groups, text_bytes

ALIGNED = "struct<n_a: long, n_b: long, groups: string, links: binary>"
#: Of phrases whose alignment is kept.
CACHED_CHARACTERS = 3_000_000
#: Before spaces that follow another visible character and lead to one: neither tokenizer has a token across such a place.
_CUT = re.compile(r"(?<=\S)(?= +[^ ])")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself where visible, else the next free one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(others)}}


def common_ends(a_sizes: Iterable[int], b_sizes: Iterable[int]) -> list[tuple[int, int, int]]:
    """Where tokens of both sides end together: the byte offset, and the number of A and of B tokens up to it.

    The sizes are the byte lengths of both sides' tokens, which must spell the same bytes.
    """
    a_ends, b_ends = dict(zip(accumulate(a_sizes), count(1))), dict(zip(accumulate(b_sizes), count(1)))
    return [(end, a_ends[end], b_ends[end]) for end in sorted(a_ends.keys() & b_ends.keys())]


class Aligner:
    """Alignments of texts under a byte-level BPE tokenizer (A) and a SentencePiece BPE model (B) that puts a space before each text.

    Alignments are kept by phrase: no token of either kind spans a space after another character, so a phrase's tokens don't
    depend on its neighbours. Where a vocabulary or its settings don't promise that, whole texts are encoded.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a, self.b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        letters, parts = byte_letters(), json.loads(definition)
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters.get(c, 0) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        splits = parts["pre_tokenizer"] or {}
        self.by_phrase = (parts["normalizer"] is None and splits.get("type") == "ByteLevel" and splits["use_regex"]
                          and not any("▁" in p.lstrip("▁") for p in pieces) and self.b.decode(self.b.encode("a  b ")) == "a  b ")
        self.written = list(map(str, range(max(len(self.a_bytes), len(pieces)))))
        self.a_sizes, self.b_sizes = (list(map(len, x)) for x in (self.a_bytes, self.b_bytes))
        self.known: dict[str, tuple[int, int, str, bytes]] = {}
        self.unlike: set[str] = set()  # phrases that a tokenizer doesn't give back byte by byte
        self.room = CACHED_CHARACTERS

    def _learn(self, phrases: list[str]) -> None:
        """Align phrases, each with a space before it, as one text."""
        left = [x.ids for x in self.a.encode_batch_fast(phrases, add_special_tokens=False)]
        right, spelled = self.b.encode([p[1:] for p in phrases], num_threads=1), [p.encode() for p in phrases]
        self.room -= sum(map(len, phrases))
        fits = [b"".join([self.b_bytes[i] for i in b]) == s and b"".join([self.a_bytes[i] for i in a]) == s for a, b, s in zip(left, right, spelled)]
        self.unlike.update(p for p, fit in zip(phrases, fits) if not fit)
        self.known.update((p, (0, 0, "", b"")) for p, fit in zip(phrases, fits) if not fit)
        phrases, left, right, spelled = (list(compress(x, fits)) for x in (phrases, left, right, spelled))
        a, b, written = list(chain.from_iterable(left)), list(chain.from_iterable(right)), self.written
        told, links, groups_until, i, j = [], array("q"), {0: 0}, 0, 0
        for end, k, m in common_ends([self.a_sizes[x] for x in a], [self.b_sizes[x] for x in b]):
            if k - i == 1 == m - j:
                told.append(f"{written[a[i]]}|{written[b[j]]}")
            else:
                told.append(f"{','.join([written[x] for x in a[i:k]])}|{','.join([written[x] for x in b[j:m]])}")
            links.append(a[k - 1] << 32 | b[m - 1])
            groups_until[end] = len(told)
            i, j = k, m
        links, first = links.tobytes(), 0
        for phrase, x, y, end in zip(phrases, left, right, accumulate(map(len, spelled))):
            last = groups_until[end]
            self.known[phrase] = len(x), len(y), ";".join(told[first:last]), links[8 * first:8 * last]
            first = last

    def align(self, texts: list[str | None]) -> list[tuple[int, int, str, bytes]]:
        """Number of A and of B tokens, groups as text, and links as 64-bit integers, A's id in the upper half."""
        if self.room < 0:
            self.known, self.unlike, self.room = {}, set(), CACHED_CHARACTERS
        split = [[] if not t else _CUT.split(f" {t}") if self.by_phrase else [f" {t}"] for t in texts]
        self._learn(list({p for phrases in split for p in phrases}.difference(self.known)))
        out = []
        for phrases in split:
            if phrases and self.unlike.isdisjoint(phrases):
                a, b, told, links = zip(*map(self.known.__getitem__, phrases))
                out.append((sum(a), sum(b), ";".join(told), b"".join(links)))
            else:
                out.append((0, 0, "", b""))
        return out


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One aligner a worker process, whatever the number of its tasks."""
    return Aligner(definition, model)


def with_alignment(docs: DataFrame, a_file: str, b_file: str, text_col: str = "text", out_col: str = "alignment") -> DataFrame:
    """``docs`` with the alignment of each whole text, a space before it, as a struct in place of the text; a column named ``out_col`` is replaced.

    ``n_a`` and ``n_b`` count tokens. ``groups`` lists the ids in order, like ``a1,a2|b1;a3|b2,b3``. ``links`` holds the pair of ids
    that end each group, for ``link_counts`` and ``with_link_counts``. ``a_file`` is a byte-level BPE file of ``tokenizers``, ``b_file`` a
    SentencePiece model; names of special tokens in a text are plain text. Texts that are null or empty, and those that either tokenizer
    can't give back byte by byte, have no tokens, groups or links.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches):
        aligner = _aligner(*files.value)
        for batch in batches:
            for first, last in groups(text_bytes(batch.column("_text"))[1], 1 << 18):  # the output is several times as large as the text
                part = batch.slice(first, last - first)
                n_a, n_b, told, links = zip(*aligner.align(part.column("_text").to_pylist()))
                found = pa.StructArray.from_arrays([pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(told, pa.string()),
                                                    pa.array(links, pa.binary())], ["n_a", "n_b", "groups", "links"])
                yield pa.RecordBatch.from_arrays([part.column("row"), found], ["row", "found"])

    others = [c for c in docs.columns if c not in (text_col, out_col)]
    row = F.struct(F.lit(0).alias("_"), *others)
    rows = docs.select(row.alias("row"), F.col(text_col).alias("_text"))
    found = rows.mapInArrow(align, f"row {rows.schema['row'].dataType.simpleString()}, found {ALIGNED}")
    return found.select(*(F.col(f"row.`{c}`") for c in others), F.col("found").alias(out_col))


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Links of all rows, one after another, and the first of each row (one more than rows)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.r_[0, np.cumsum(pa.compute.binary_length(column).to_numpy(zero_copy_only=False))] // 8
    return np.frombuffer(b"".join(column.to_pylist()), "<i8"), ends


def link_counts(links: DataFrame) -> DataFrame:
    """(link, n): how often each pair of ids is linked in a table whose only column holds links. At most as many rows as both vocabularies have bytes."""
    def counted(batches):
        _aligner.cache_clear()  # worker processes are used again, and would keep tokenizers and phrases that counting doesn't need
        found, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            more, times = np.unique(_links(batch.column(0))[0], return_counts=True)
            found, place = np.unique(np.r_[found, more], return_inverse=True)
            n = np.bincount(place, np.r_[n, times], len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["link", "n"])

    return links.mapInArrow(counted, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def with_link_counts(table: DataFrame, counts: DataFrame, links_col: str = "links", out_col: str = "counted") -> DataFrame:
    """``table`` with a struct for each row's links: ``n`` of them, ``n_best`` whose count no other link of the same B id exceeds, and
    ``count_sum``, the sum of their counts. ``counts`` comes from ``link_counts`` over all rows; it is small by its nature. Null has no links."""
    known = counts.orderBy("link").toPandas()
    pairs, n = known["link"].to_numpy("int64"), known["n"].to_numpy("int64")
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, n)
    shared = table.sparkSession.sparkContext.broadcast((pairs, n, n == most[pairs & 0xFFFFFFFF]))

    @F.arrow_udf("struct<n: long, n_best: long, count_sum: long>")
    def counted(column: pa.Array) -> pa.Array:
        pairs, n, best = shared.value
        links, ends = _links(column)
        at = np.searchsorted(pairs, links)
        sums = [np.r_[0, np.cumsum(values[at], dtype=np.int64)][ends] if len(at) else ends for values in (best, n)]
        return pa.StructArray.from_arrays([pa.array(np.diff(x).astype(np.int64)) for x in (ends, *sums)], ["n", "n_best", "count_sum"])

    return table.withColumn(out_col, counted(links_col))
