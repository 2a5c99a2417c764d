"""Similarity join of texts: links every two texts whose sets of five-word n-grams have a Jaccard similarity of 0.8 or more.

Texts with the same words in the same order form one node. MinHash signatures of the nodes are cut into bands, and
nodes that agree in a band meet in a bucket. There, their full n-gram sets are compared. Tasks return each node's number
of links and its group, never the pairs themselves, so a group of thousands of near copies costs comparisons but no
rows. Large buckets are compared block by block in as many tasks as they need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import saved
from gustline.llm.words import groups, mix, ngrams, spaced, text_bytes

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9999
ROWS = 4
#: Limits of one side of a comparison in a task.
BLOCK_TEXTS = 512
BLOCK_BYTES = 2 << 20


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Fewest bands of ``rows`` hashes in which two sets of this similarity agree at least once with this probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def signatures(data: np.ndarray, offsets: np.ndarray, bands: int, rows: int = ROWS) -> tuple[np.ndarray, np.ndarray]:
    """MinHash bands of each text, and a hash of its word sequence."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, (bands, rows, 2), dtype=np.uint64) | np.uint64(1)
    out, sequence = np.empty((len(offsets) - 1, bands), np.uint64), np.empty(len(offsets) - 1, np.uint64)
    for first, last in groups(offsets, 1 << 18):
        grams, firsts, sequence[first:last] = ngrams(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], NGRAM)
        for band in range(bands):
            held = np.zeros(last - first, np.uint64)
            for factor, plus in factors[band]:
                held = mix(held ^ np.minimum.reduceat(grams * factor + plus, firsts[:-1]))
            out[first:last, band] = held
    return out, sequence


def compared(texts: list[str], copies: np.ndarray, bands: np.ndarray, band: int, left: np.ndarray, right: np.ndarray,
             similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of linked documents of each text, and the first text of its group.

    Texts at ``left`` are compared with those at ``right``; if both are the same block, each pair once. Pairs that agree
    in an earlier band count there.
    """
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    grams, firsts, _ = ngrams(data, offsets, NGRAM)
    sets = [np.unique(grams[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
    sizes = np.array([len(x) for x in sets])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    links, group = np.zeros(len(texts), np.int64), np.arange(len(texts))
    same = left[0] == right[0]
    ordered = np.concatenate([ids[starts[i]:starts[i + 1]] for i in right])
    begins = np.r_[0, np.cumsum(sizes[right])[:-1]]
    flags = np.zeros(len(values), np.uint16)
    for k, a in enumerate(left):
        here = slice(k + 1 if same else 0, None)
        others = right[here]
        if not len(others):
            continue
        own = ids[starts[a]:starts[a + 1]]
        flags[own] = 1
        common = np.add.reduceat(flags[ordered[begins[here][0]:]], begins[here] - begins[here][0], dtype=np.int64)
        flags[own] = 0
        near = common >= similarity * (sizes[a] + sizes[others] - common) - 1e-9
        near &= ~(bands[others, :band] == bands[a, :band]).any(1)
        near = others[near]
        if len(near):
            links[a] += copies[near].sum()
            links[near] += copies[a]
            joined = np.unique(group[np.r_[a, near]])
            group[np.isin(group, joined)] = joined[0]
    return links, group


def _star(edges: DataFrame) -> DataFrame:
    """One round of joining: every node's neighbours move to the least of them. Edges lead from larger to smaller nodes."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(a, b) for every node ``a`` of the undirected graph and the least node ``b`` it is connected to, but for b itself."""
    edges, before = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        edges = saved(edges, "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges
        edges, before = _star(edges), now


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.withColumn("text_hash", F.xxhash64("text"))


def _words(text: str) -> Column:
    """The words of a text column in lower case. A text without any has a word that only equal texts share."""
    return F.when(F.col(text).rlike(r"[\p{L}\p{M}\p{N}]"), spaced(F.lower(text))).otherwise(F.sha2(text, 256))


def _graph(docs: DataFrame, similarity: float, recall: float, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Signatures of all rows, and the nodes they form with their links and the root of their class."""
    n_bands = bands_for(similarity, recall)

    def sign(batches):
        for batch in batches:
            bands, sequence = signatures(*text_bytes(batch.column(3)), n_bands)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sequence.view(np.int64)), pa.FixedSizeListArray.from_arrays(
                pa.array(bands.view(np.int64).reshape(-1)), n_bands).cast(pa.list_(pa.int64()))], ["doc_id", "text_hash", "bytes", "words", "bands"])

    rows = _rows(docs, id_col, text_col)
    signed = rows.select("doc_id", "text_hash", F.octet_length("text").alias("bytes"), _words("text").alias("text"))
    signed = saved(signed.mapInArrow(sign, "doc_id long, text_hash long, bytes int, words long, bands array<long>"), "signatures")

    nodes = signed.groupBy("words", "bands").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "bytes")).alias("one"),
                                                 F.min("doc_id").alias("least_id"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = nodes.select("node", F.col("one.bytes").alias("bytes"), F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("who"))
    # Buckets with the same members would repeat the same comparisons: the first stands for all.
    buckets = buckets.filter("n > 1").groupBy("n", "who", "bytes").agg(F.min(F.struct("band", "value")).alias("first"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("bytes") / BLOCK_BYTES)).cast("int")
    buckets = buckets.select("first.*", blocks.alias("blocks"))
    met = saved(members.drop("bytes").join(buckets, ["band", "value"]), "buckets")

    wanted = met.select("node").distinct().join(nodes, "node").select("node", "copies", "bands", "one.doc_id", "one.text_hash")
    same = rows["doc_id"].eqNullSafe(wanted["doc_id"]) & (rows["text_hash"] == wanted["text_hash"])
    texts = rows.join(wanted, same).select("node", "copies", "bands", _words("text").alias("text")).dropDuplicates(["node"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")}).drop("other", "blocks")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        band, bands = int(frame["band"].iat[0]), np.stack(frame["bands"].to_numpy())
        left = np.flatnonzero(frame["own"] == frame["left"])
        right = np.flatnonzero(frame["own"] == frame["right"])
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "n": [], "first": []})
        n, group = compared(frame["text"].tolist(), frame["copies"].to_numpy(), bands, band, left, right, similarity)
        node = frame["node"].to_numpy()
        return pd.DataFrame({"node": node, "n": n, "first": node[group]})[n > 0]

    found = placed.join(texts, "node").groupBy("band", "value", "left", "right").applyInPandas(compare, "node long, n long, first long")
    found = saved(found, "links")
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("node").alias("a"), F.col("first").alias("b"))).withColumnsRenamed({"a": "node", "b": "root"})
    return signed, nodes.join(links, "node", "left").join(roots, "node", "left").select(
        "words", "bands", "one", "least_id", F.coalesce("root", "node").alias("root"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def linked(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``class_id`` (least id of all it is linked to, directly or over others) and
    ``n_links`` (rows with a similar text, copies included).

    Case and punctuation of any script don't count. Where a script has no spaces between words, such as Chinese, each
    character is a word. A text of fewer than five words is one n-gram; texts without any word, null as
    empty among them, are linked where they are equal. ``recall`` is the least probability with which a pair of just
    this similarity is found. Rows without an id take part; a class of only such rows has no id.
    """
    signed, nodes = _graph(docs, similarity, recall, id_col, text_col)
    classes = nodes.groupBy("root").agg(F.min("least_id").alias("class_id"))
    return signed.join(nodes.join(classes, "root"), ["words", "bands"]).select("doc_id", "class_id", "n_links")


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class that ``linked`` finds: the one with the least id."""
    _, nodes = _graph(docs, similarity, recall, id_col, text_col)
    kept = saved(nodes.groupBy("root").agg(F.min("one").alias("one")).select(F.col("one.doc_id").alias("_id"), F.col("one.text_hash").alias("_text")), "kept")
    text = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.withColumn("_hash", text).join(kept, F.col(id_col).cast("long").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")))
    return rows.dropDuplicates([id_col, "_hash"]).drop("_hash", "_id", "_text")
