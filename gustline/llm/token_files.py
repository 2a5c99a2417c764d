"""Token files: texts as token ids in a compact byte code that numpy decodes by table lookup.

Ids are replaced by their frequency rank, so the most frequent 256 tokens take one byte each. A block keeps the
byte lengths of its ids apart from their bytes: two bits an id in control bytes, four ids to each. A token file is a
Parquet folder of such blocks in ascending order of document id, beside the table of ranks. Spark's writer commits
the parts, so a lost executor leaves no half-written block, and any store that Spark reaches can hold them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm.tables import saved

BLOCK_IDS = 1 << 20
#: Of words whose ids are kept.
CACHED_CHARACTERS = 10_000_000

#: Byte length of each of the four ids that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of non-negative integers below 2^32."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks >> 8 > 0) + (ranks >> 16 > 0) + (ranks >> 24 > 0)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that ``pack`` coded."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    data = np.frombuffer(data, np.uint8)
    out = data[at].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > k)
        out[longer] |= data[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


class Encoder:
    """Token ids of texts as ``tokenizers`` gives them, without special tokens around them.

    Where the tokenizer drops white space and lower-cases, no token spans two words and a word's ids don't depend on
    its neighbours. Ids are then kept by word, and a new word of plain letters goes straight to the merge model.
    Other tokenizers get whole texts.
    """

    _letters = "A-Za-zÀ-ÖØ-öø-ÿ"
    _plain = re.compile(f"([{_letters}]+)([!-&(-/:-@\\[-`{{-~]*)")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        parts = json.loads(definition)
        steps = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = (steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 2 and splits[0]["type"] == "Split"
                        and splits[0]["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"))
        self.known: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {"": b""}
        self.room = CACHED_CHARACTERS
        if self.by_word:
            letters = [chr(c) for c in range(97, 256) if re.match(f"[{self._letters}]", chr(c)) and chr(c).islower()]
            self.spelled = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            tokens = self.tokenizer.model.tokenize(piece.translate(self.spelled))
            ids = self.pieces[piece] = np.array([x.id for x in tokens], self.dtype).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        if found := self._plain.fullmatch(word):
            return self._piece(found[1].lower()) + self._piece(found[2])
        return self._whole(word)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text, each as two or four bytes (``dtype``)."""
        for text in texts:
            if not self.by_word:
                yield self._whole(text or "")
                continue
            words = (text or "").replace("\n", " ").split(" ")
            for word in set(words).difference(self.known):
                self.known[word] = self._word(word)
                self.room -= len(word)
            yield b"".join(map(self.known.__getitem__, words))
            if self.room < 0:
                self.known, self.pieces, self.room = {"": b""}, {"": b""}, CACHED_CHARACTERS


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """One encoder a worker process, whatever the number of its tasks."""
    return Encoder(definition)


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """A table (doc_id, row, ids) of each text's ids with the end id, and the numpy type of ``ids``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    dtype, definition = Encoder(definition).dtype, spark.sparkContext.broadcast(definition)

    def run(batches):
        encoder = _encoder(definition.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                ids = pa.array([x + end for x in encoder.encode(part.column(2).to_pylist())], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), ids], ["doc_id", "row", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    return saved(rows.mapInArrow(run, "doc_id long, row long, ids binary"), "token-ids"), dtype


def frequency_ranks(tokens: DataFrame, dtype: str) -> DataFrame:
    """Each token id that occurs with its rank, most frequent first, then by id. At most as many rows as the vocabulary."""
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            _, offsets, data = batch.column(0).cast(pa.large_binary()).buffers()
            found = np.bincount(np.frombuffer(data, dtype)) if len(batch) and data is not None else total[:0]
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write blocks in ascending document order to ``path``.

    Null text counts as empty. Null ids come first; rows that share an id keep the order of the input. An empty table
    gives files without blocks. Columns other than the two named are ignored.
    """
    tokens, dtype = encoded(docs, tokenizer_file, end_id, id_col, text_col)
    spark = docs.sparkSession
    frequency_ranks(tokens, dtype).coalesce(1).write.parquet(f"{path}/ranks")
    by_rank = spark.read.parquet(f"{path}/ranks").select("id", "rank").toPandas()
    ranks = np.zeros(int(by_rank["id"].max()) + 1 if len(by_rank) else 1, np.uint32)
    ranks[by_rank["id"]] = by_rank["rank"]
    ranks = spark.sparkContext.broadcast(ranks)

    def blocks(batches):
        before = 0
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(2).to_pylist()], np.int64) // np.dtype(dtype).itemsize
            at = 0
            while at < len(batch):
                upto = max(at + 1, int(np.searchsorted(np.cumsum(sizes[at:]), BLOCK_IDS, "right")) + at)
                part, n = batch.slice(at, upto - at), sizes[at:upto]
                ids = np.frombuffer(b"".join(part.column(2).to_pylist()), dtype)
                control, data = pack(ranks.value[ids])
                yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "before": before, "n_ids": len(ids),
                                                   "doc_ids": part.column(0).to_pylist(), "sizes": n.tolist(), "control": control, "data": data}], SCHEMA)
                before, at = before + len(ids), upto

    ordered = tokens.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    packed = ordered.mapInArrow(blocks, "part int, before long, n_ids long, doc_ids array<long>, sizes array<long>, control binary, data binary")
    packed.write.option("parquet.enable.dictionary", "false").option("compression", "zstd").parquet(f"{path}/blocks")


SCHEMA = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and ``ids``, its
    token ids as little-endian unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``)."""
    by_rank = spark.read.parquet(f"{path}/ranks").select("id", "rank").toPandas().sort_values("rank")
    ids_of = spark.sparkContext.broadcast(by_rank["id"].to_numpy("<u4"))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per file part: its place in the order is known from the parts before it.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = ids_of.value[unpack(row["control"], row["data"], row["n_ids"])]
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["part_start"] + row["before"] + ends - sizes), pa.array(sizes),
                    pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(parts), "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
