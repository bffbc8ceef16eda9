"""Nearest neighbours by inner product, as a block matrix join.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one
task. There vectors are rounded to int8; the product of two int8 tiles gives every inner
product within a bound that follows from the rounding errors. Pairs whose upper bound stays
below the k-th best lower bound of their query cannot be among its nearest and are dropped; the
rest are computed in double precision. Heaps merge the blocks' results of each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.frames import ARROW

BLOCK = 8192  # vectors of a block; a task holds two blocks
TILE = 256  # queries multiplied at a time
PAIRS = 50_000  # surviving pairs recomputed at a time

FOUND = pa.schema([("query_id", ARROW["bigint"]), ("vec_id", ARROW["bigint"]), ("score", ARROW["double"])])


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    values = table["vector"].combine_chunks()
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in getattr(values, "chunks", [values])])
    return ids, flat.reshape(len(ids), -1)


def rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, the length of the rounded vectors and of the rounding errors."""
    scale = np.abs(x).max(axis=1, keepdims=True) / 127
    code = np.rint(x / scale).astype(np.int8)
    back = code * scale
    return code, scale[:, 0], np.linalg.norm(back, axis=1), np.linalg.norm(x - back, axis=1)


def search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k nearest candidates of each query in one pair of blocks."""
    if not len(queries) or not len(candidates):
        return FOUND.empty_table()
    (qid, q), (cid, c) = matrix(queries), matrix(candidates)
    (qcode, qscale, qlen, qerr), (ccode, cscale, clen, cerr) = rounded(q), rounded(c)
    # Products of int8 codes are whole numbers, which single precision holds exactly up to 2^24.
    exact = np.float32 if q.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    right = ccode.astype(exact).T
    parts = []
    for at in range(0, len(qid), TILE):
        rows = slice(at, at + TILE)
        near = (qcode[rows].astype(exact) @ right) * np.outer(qscale[rows], cscale)
        slack = np.outer(qlen[rows], cerr) + np.outer(qerr[rows], clen + cerr)
        slack += 1e-6 * np.outer(qlen[rows], clen)  # for the arithmetic itself
        near[qid[rows, None] == cid] = -np.inf
        low = near - slack
        bar = np.partition(low, -k, axis=1)[:, -k] if len(cid) > k else np.full(len(low), -np.inf)
        i, j = np.nonzero((near + slack >= bar[:, None]) & (near > -np.inf))
        score = np.concatenate([(q[at + i[s:s + PAIRS]] * c[j[s:s + PAIRS]]).sum(axis=1)
                                for s in range(0, max(len(i), 1), PAIRS)])
        order = np.lexsort((cid[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        best = place < k
        parts.append(pa.table([qid[at + i[best]], cid[j[best]], score[best]], schema=FOUND))
    return pa.concat_tables(parts)


def merged(batches, k: int):
    """One heap of at most k results per query; its top is the worst of them."""
    heaps: dict[int, list[tuple[float, int]]] = {}
    for batch in batches:
        for query, vec, score in zip(*(batch.column(n).to_pylist() for n in FOUND.names)):
            heap = heaps.setdefault(query, [])
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec))
    rows = [(query, rank, -vec, score) for query, heap in heaps.items()
            for rank, (score, vec) in enumerate(sorted(heap, reverse=True), 1)]
    for at in range(0, len(rows), 100_000):
        query, rank, vec, score = zip(*rows[at:at + 100_000])
        yield pa.record_batch([pa.array(query, pa.int64()), pa.array(rank, pa.int32()), pa.array(vec, pa.int64()),
                               pa.array(score, pa.float64())], names=["query_id", "rank", "vec_id", "score"])


def nearest(df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            block: int = BLOCK) -> DataFrame:
    """For each row that ``is_query`` selects, its k nearest other rows: query_id, rank, vec_id, score.

    Nearest is the largest inner product of the original vectors in double precision; ties go
    to the smaller id. With fewer candidates all are returned. Vectors that are null, zero, or
    hold null or non-finite components take no part; vectors of different lengths are not
    compared. Rows of one id are never neighbours of each other. Extra columns are ignored.
    """
    v = F.col("vector")
    rows = df.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                     F.coalesce(is_query, F.lit(False)).alias("is_query")) \
        .filter(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0))
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = -(-n // block) or 1, -(-asked // block) or 1
    dealt = rows.withColumn("size", F.size("vector")).withColumn("spread", F.xxhash64("vec_id"))

    def grid(part: DataFrame, own: int, other: int, name: str, of: str) -> DataFrame:
        """Each row once for every block that its own meets."""
        return part.select("vec_id", "vector", "size", F.pmod("spread", F.lit(own)).cast("int").alias(name),
                           F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(of)).groupBy("size", "across", "down")

    candidates = grid(dealt, across, down, "across", "down")
    queries = grid(dealt.filter("is_query"), down, across, "down", "across")
    found = queries.cogroup(candidates).applyInArrow(lambda q, c: search(q, c, k), "query_id bigint, vec_id bigint, score double")
    return found.repartition("query_id").mapInArrow(lambda it: merged(it, k),
                                                    "query_id bigint, rank int, vec_id bigint, score double")
