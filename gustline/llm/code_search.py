"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code is the sign of each of its numbers. Codes are cut into four segments of 16 bits, each with a table of
its own. A search looks up all segment values within radius 0, then 1, 2 and so on. Codes that differ in at most
4 * (radius + 1) - 1 bits agree within the radius in some segment, so once the k-th distance found is no larger, nothing
nearer can be missing. Queries and codes meet in blocks; each block is searched exactly and the nearest of all blocks stay.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_BITS = 16
BLOCK_CODES = 1 << 16
BLOCK_QUERIES = 1 << 12


@lru_cache(maxsize=None)
def _masks(radius: int) -> np.ndarray:
    """All segment values with just ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.uint16)


def search(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distances and ids of each query's ``k`` nearest codes, by distance and then id. Codes are rows of 16-bit segments."""
    order = np.argsort(codes, axis=0, kind="stable")
    tables = [np.searchsorted(codes[order[:, s], s], np.arange((1 << SEGMENT_BITS) + 1)) for s in range(codes.shape[1])]
    out = []
    for query in queries:
        found = np.zeros(len(codes), bool)
        near, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for s, table in enumerate(tables):
                values = (_masks(radius) ^ query[s]).astype(np.int64)
                starts, n = table[values], table[values + 1] - table[values]
                found[order[np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum()), s]] = True
            near = np.flatnonzero(found)
            distance = np.bitwise_count(codes[near] ^ query).sum(1, dtype=np.int64)
            covered = codes.shape[1] * (radius + 1) - 1
            if np.count_nonzero(distance <= covered) >= min(k, len(codes)):
                break
        best = np.lexsort((ids[near], distance))[:k]
        out.append((distance[best], ids[near][best]))
    return out


def with_codes(vectors: DataFrame, dims: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, code) of every vector: a bit for each number above 0. Missing numbers, null and NaN count as 0; null vectors have no code."""
    segments = -(-dims // SEGMENT_BITS)

    @F.pandas_udf("binary")
    def code(column):
        bits = np.zeros((len(column), segments * SEGMENT_BITS), bool)
        for row, vector in zip(bits, column):
            row[:min(len(vector), dims)] = np.nan_to_num(np.array(vector[:dims], float)) > 0
        return pd.Series(map(bytes, np.packbits(bits, axis=1)))

    return vectors.filter(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), code(vector_col).alias("code"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, dims: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, distance): for each row that ``is_query`` marks, the ``k`` other rows with the nearest codes.

    Ranks go from 1 by distance, then id. Rows with the query's own id aren't its neighbours, and rows that repeat an id
    with the same code count once. Rows without an id or a vector take no part. ``dims`` is the longest vector's length.
    """
    dims = dims or vectors.agg(F.max(F.size(vector_col))).first()[0] or SEGMENT_BITS
    coded = with_codes(vectors, dims, id_col, vector_col).distinct()
    queries = with_codes(vectors.filter(is_query), dims, id_col, vector_col).distinct()
    # Of rows with one code only the k + 1 least ids can be among the nearest.
    coded = coded.withColumn("nth", F.row_number().over(Window.partitionBy("code").orderBy("id"))).filter(F.col("nth") <= k + 1).drop("nth")
    n_codes, n_queries = coded.count(), queries.count()
    code_blocks, query_blocks = -(-n_codes // BLOCK_CODES) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "code"), F.lit(n)).cast("int")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    codes = coded.select("id", "code", F.lit(False).alias("asks"), block(code_blocks).alias("codes"), every(query_blocks).alias("queries"))
    asked = queries.select("id", "code", F.lit(True).alias("asks"), every(code_blocks).alias("codes"), block(query_blocks).alias("queries"))

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        segments = np.frombuffer(b"".join(frame["code"]), np.uint16).reshape(len(frame), -1)
        ids, asks = frame["id"].to_numpy(), frame["asks"].to_numpy(bool)
        found = search(segments[~asks], ids[~asks], segments[asks], k + 1) if not asks.all() else []
        rows = [pd.DataFrame({"query_id": q, "query_code": c, "id": i, "distance": d}) for q, c, (d, i) in zip(ids[asks], frame["code"][asks], found)]
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "query_code": [], "id": [], "distance": []})

    found = codes.union(asked).groupBy("codes", "queries").applyInPandas(run, "query_id long, query_code binary, id long, distance long")
    place = Window.partitionBy("query_id", "query_code").orderBy("distance", "id")
    return found.filter("id <> query_id").withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
