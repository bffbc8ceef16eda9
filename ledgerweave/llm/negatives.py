"""Mines hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Anchors and candidates are dealt into blocks of bounded size, and each pair of blocks is one
task. There anchors are clustered by direction. No member of a cluster can score more with a
candidate than their lengths and the angle left between the candidate and the cluster's rim
allow. So candidates are sorted by this bound once per cluster, and all members walk the
shared list. Each stops where the bound of what follows is below what it has already found, or
below the least score that counts: the rest of the list cannot matter to it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.llm.frames import settled

BLOCK = 8192  # rows of a block; a task holds two blocks
MEMBERS = 256  # searches of a cluster, on average
STEP = 1024  # candidates by which a walk goes on
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

FOUND = pa.schema([("anchor_id", pa.int64()), ("high", pa.int64()), ("positive_id", pa.int64()),
                   ("vec_id", pa.int64()), ("score", pa.int64())])


def matrix(codes: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in codes.chunks]).reshape(rows, -1)


def directions(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and unit vectors; a zero vector stays as it is."""
    x = x.astype(np.float64)
    length = np.sqrt((x * x).sum(axis=1))
    return length, x / np.where(length > 0, length, 1)[:, None]


def clusters(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centre of each cluster and the cluster of each row, by k-means on directions."""
    centres = unit[np.linspace(0, len(unit) - 1, -(-len(unit) // MEMBERS)).astype(int)]
    for _ in range(4):
        own = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        centres = directions(sums)[1]
    return centres, (unit @ centres.T).argmax(axis=1)


def upper_bounds(centre: np.ndarray, members: np.ndarray, length: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """The most that a member of length 1 can score with each candidate."""
    rim = np.arccos(np.clip(members @ centre, -1, 1)).max(initial=0)
    apart = np.arccos(np.clip(unit @ centre, -1, 1))
    return length * (np.cos(np.maximum(apart - rim, 0)) + 1e-6)  # a little more, for the arithmetic itself


def ranked(who: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best of each search: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, who))
    sorted_who = who[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_who, sorted_who) < k]


def search(searches: pa.Table, candidates: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The k best candidates of each search in one pair of blocks."""
    if not len(searches) or not len(candidates):
        return FOUND.empty_table()
    candidates = candidates.sort_by("vec_id")
    q, c = matrix(searches["code"], len(searches)), matrix(candidates["code"], len(candidates))
    anchor, qlabel, low, high = (searches[n].to_numpy() for n in ("anchor_id", "label", "low", "high"))
    ids, clabel = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * q.shape[1]
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    (qlen, qunit), (clen, cunit) = directions(q), directions(c)
    q, c = q.astype(exact), c.astype(exact)
    centres, own = clusters(qunit)
    parts = []
    for cluster, centre in enumerate(centres):
        members = np.flatnonzero(own == cluster)
        if not len(members):
            continue
        bound = upper_bounds(centre, qunit[members[qlen[members] > 0]], clen, cunit)
        walk = np.argsort(-bound, kind="stable")
        who, vec, score = (np.empty(0, dtype=np.int64) for _ in range(3))
        bar = low.copy()
        for at in range(0, len(walk), STEP):
            going = members[qlen[members] * bound[walk[at]] >= bar[members]]
            if not len(going):
                break
            here = walk[at:at + STEP]
            _, first, of = np.unique(anchor[going], return_index=True, return_inverse=True)
            near = (q[going[first]] @ c[here].T)[of].astype(np.int64)
            fits = (qlabel[going, None] == clabel[here]) == same_label
            fits &= (anchor[going, None] != ids[here]) & (near >= bar[going, None]) & (near <= high[going, None])
            if len(here) > k:  # others of this step are behind k better ones
                fits &= near >= np.partition(np.where(fits, near, LOWEST), -k, axis=1)[:, -k, None]
            i, j = np.nonzero(fits)
            who, vec, score = np.append(who, going[i]), np.append(vec, ids[here[j]]), np.append(score, near[i, j])
            best = ranked(who, vec, score, k)
            who, vec, score = who[best], vec[best], score[best]
            last = np.flatnonzero(np.arange(len(who)) - np.searchsorted(who, who) == k - 1)
            bar[who[last]] = score[last]
        parts.append(pa.table([anchor[who], high[who], searches["positive_id"].to_numpy()[who], vec, score], schema=FOUND))
    return pa.concat_tables(parts)


def mine_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Per anchor and positive, the best rows of another label that score between ``percent`` of
    the positive's score and all of it: anchor_id, positive_id, rank, negative_id and both scores.

    A component x counts as floor(scale * x), so scores are whole numbers, exact below 2^63. The
    positives are the anchor's best other rows of its label. Higher scores come first, then
    smaller ids; where fewer rows qualify, all are returned. Rows with a null id or label take
    no part, nor do vectors that are null or hold null or non-finite components; vectors of
    different lengths are not compared. Of rows that repeat an id, the least by label and then
    vector takes part. Extra columns are ignored.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = df.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).cast("bigint").alias("label"), v.alias("vector"),
                       F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")) \
        .filter("vec_id is not null and label is not null") \
        .filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0))
    rows = settled(usable.select("vec_id", F.struct("label", F.transform("vector", lambda x: F.floor(x * scale)).alias("code"),
                                                    "is_anchor").alias("row"))
                   .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    # Both sides of a cogroup come from one table, so one of them needs columns of its own.
    anchors = rows.filter("is_anchor").select("vec_id", F.col("label").alias("l"), F.col("code").alias("c")) \
        .toDF("anchor_id", "label", "code")
    n, asked = rows.agg(F.count("*"), F.count_if("is_anchor")).first()

    def best(searches: DataFrame, count: int, k: int, same_label: bool) -> DataFrame:
        across, down = -(-n // BLOCK) or 1, -(-count // BLOCK) or 1

        def grid(part: DataFrame, key: str, own: int, other: int, name: str, of: str) -> DataFrame:
            """Each row once for every block that its own meets. Positives are sought within a label."""
            return part.select("*", F.size("code").alias("size"), F.pmod(F.xxhash64(key), F.lit(own)).cast("int").alias(name),
                               F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(of)) \
                .groupBy("size", *(["label"] if same_label else []), "across", "down")

        return grid(searches, "anchor_id", down, across, "down", "across") \
            .cogroup(grid(rows.drop("is_anchor"), "vec_id", across, down, "across", "down")) \
            .applyInArrow(lambda s, c: search(s, c, k, same_label),
                          "anchor_id bigint, high bigint, positive_id bigint, vec_id bigint, score bigint") \
            .withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))) \
            .filter(F.col("rank") <= k)

    close = best(anchors.select("*", F.col("anchor_id").alias("positive_id"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")),
                 asked, positives, same_label=True)
    least = -F.floor(-F.col("score") * percent / F.lit(100).cast("decimal(3,0)"))
    bounded = anchors.join(settled(close.select("anchor_id", F.col("vec_id").alias("positive_id"), least.cast("bigint").alias("low"),
                                                F.col("score").alias("high"))), "anchor_id")
    return best(bounded, asked * positives, negatives, same_label=False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"))
