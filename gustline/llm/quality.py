"""Text quality from bytes: a small convolutional network in numpy.

Every text is read whole, as chunks of 16 bytes that start every 8 bytes. Learned filters answer to each chunk, each
filter keeps its strongest answer in the text, and these maxima combine into one probability. It learns from labelled
documents, so that it needs no word list and works for any language and script.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.words import groups, text_bytes

STEP = 8
DEPTH = 8
FILTERS = 32
#: Texts longer than this are read piece by piece.
PIECE_BYTES = 1 << 20


class ByteNetwork:
    """Byte vectors, filters over two neighbouring steps, and the weights of the filters' maxima."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            "filters": rng.normal(0, 1 / np.sqrt(2 * STEP * DEPTH), (2 * STEP * DEPTH, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 0.3, FILTERS).astype(np.float32),
            "offset": np.zeros(1, np.float32),
        }

    @staticmethod
    def _steps(text: np.ndarray) -> np.ndarray:
        """A text as rows of STEP bytes, zeros behind it, so that every byte is in two chunks or in the first."""
        rows = len(text) // STEP + 2
        out = np.zeros(rows * STEP, np.uint8)
        out[:len(text)] = text
        return out.reshape(rows, STEP)

    def _answers(self, steps: np.ndarray) -> np.ndarray:
        """Each filter's answer to each chunk: a row of steps and the row after it."""
        x = self.weights["bytes"][steps].reshape(len(steps), STEP * DEPTH)
        half = STEP * DEPTH
        return x[:-1] @ self.weights["filters"][:half] + x[1:] @ self.weights["filters"][half:]

    def _combine(self, most: np.ndarray) -> np.ndarray:
        hidden = np.maximum(most + self.weights["bias"], 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.weights["out"] + self.weights["offset"][0], -30, 30)))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality of each text, given as bytes and offsets."""
        most = np.full((len(offsets) - 1, FILTERS), -np.inf, np.float32)
        for first, last in groups(offsets, PIECE_BYTES // 4):
            if last - first == 1:
                text = data[offsets[first]:offsets[last]]
                for at in range(0, max(1, len(text)), PIECE_BYTES):  # the next piece repeats the step that chunks share
                    answers = self._answers(self._steps(text[at:at + PIECE_BYTES + STEP]))
                    most[first] = np.maximum(most[first], answers.max(0))
                continue
            steps = [self._steps(data[offsets[i]:offsets[i + 1]]) for i in range(first, last)]
            starts = np.r_[0, np.cumsum([len(x) for x in steps])]
            answers = self._answers(np.concatenate(steps))
            answers[starts[1:-1] - 1] = -np.inf  # chunks across two texts
            most[first:last] = np.maximum.reduceat(answers, starts[:-1])
        return self._combine(most)

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
        """Adam on the log loss. Only the chunk with a filter's strongest answer passes its gradient on."""
        rng, half = np.random.default_rng(seed), STEP * DEPTH
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        steps, t = [self._steps(np.frombuffer(x, np.uint8)) for x in texts], 0
        for epoch in range(epochs):
            for part in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
                chunks, most = np.empty((len(part), FILTERS, 2 * STEP), np.uint8), np.empty((len(part), FILTERS), np.float32)
                for row, i in enumerate(part):
                    text = steps[i]
                    if rng.random() < 0.25:  # now and then a passage, since short texts are rare but must be judged too
                        first = rng.integers(len(text) - 1)
                        text = text[first:first + rng.integers(3, 20)]
                    answers = self._answers(text)
                    at = answers.argmax(0)
                    most[row] = answers[at, np.arange(FILTERS)]
                    chunks[row] = np.concatenate([text[at], text[at + 1]], 1)
                error = ((self._combine(most) - labels[part]) / len(part)).astype(np.float32)
                hidden = np.maximum(most + self.weights["bias"], 0)
                back = error[:, None] * self.weights["out"] * (hidden > 0)
                x = self.weights["bytes"][chunks].reshape(len(part), FILTERS, 2 * half)
                to_bytes = np.zeros_like(self.weights["bytes"])
                np.add.at(to_bytes, chunks, (back[:, :, None] * self.weights["filters"].T).reshape(*chunks.shape, DEPTH))
                slopes = {"bytes": to_bytes, "filters": np.einsum("nf,nfk->kf", back, x), "bias": back.sum(0), "out": error @ hidden,
                          "offset": error.sum(keepdims=True)}
                t += 1
                for k, slope in slopes.items():
                    mean, square = moments[k]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    self.weights[k] -= rate * (1 - epoch / epochs) * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
        return self


def held_out(doc_id) -> F.Column:
    """Documents whose labels are kept for measuring: a quarter, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most_docs: int = 3000, most_bytes: int = 24 << 20,
          longest: int = 1 << 20) -> ByteNetwork:
    """Fit a network to a sample of the labelled documents that aren't held out.

    The sample is bounded, whatever the size of the tables: ``most_docs`` documents, half of each label if there are
    as many, and ``most_bytes`` bytes of whole texts, none above ``longest`` bytes, so that one huge text can't take all
    the room. It goes by a hash of the id, so that reruns take the same.
    Rows without an id, a text or a label teach nothing; without any labelled row every text scores 0.5 or near.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id")).select("doc_id", "quality").dropDuplicates(["doc_id"])
    known = known.withColumn("turn", F.xxhash64(F.lit(11), "doc_id"))
    chosen = known.filter("quality = 0").orderBy("turn").limit(most_docs // 2).union(known.filter("quality = 1").orderBy("turn").limit(most_docs // 2))
    texts = docs.filter(F.octet_length("text") <= longest).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    # At most ``most_docs`` rows reach this window.
    texts = texts.withColumn("bytes", F.sum(F.octet_length("text")).over(Window.orderBy("turn")))
    rows = texts.filter(F.col("bytes") <= most_bytes).select("text", "quality").collect()
    network = ByteNetwork()
    return network.fit([r["text"].encode() for r in rows], np.array([r["quality"] for r in rows], np.float32)) if rows else network


def scored(docs: DataFrame, network: ByteNetwork, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is of good quality. Null counts as empty; empty texts have a score too."""
    weights = docs.sparkSession.sparkContext.broadcast(network.weights)

    @F.pandas_udf("double")
    def score(texts):
        network = ByteNetwork()
        network.weights = weights.value
        return texts.__class__(network.scores(*text_bytes(pa.array(texts, pa.large_string()))).astype(float))

    return docs.withColumn(score_col, score(text_col))
