"""Jaro-Winkler similarity over UTF-8 bytes, vectorised with numpy.

Variant: the match window is max(max(|a|, |b|) div 2 - 1, 0); walking ``a`` left to right,
each byte matches the first unused equal byte of ``b`` inside the window; ``t`` is the number
of matched bytes out of order, div 2; jaro = (m/|a| + m/|b| + (m - t)/m) / 3, or 0 when
m = 0; only when jaro > 0.7 is the prefix bonus p * 0.1 * (1 - jaro) added, p being the
common prefix length capped at 4. Two empty strings score 0.

Spark has no Jaro-Winkler built-in, so scores are computed by these numpy kernels inside
Arrow-batched pandas UDFs and grouped-map functions; the pairs themselves are always formed
and distributed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

BONUS_THRESHOLD = 0.7
PREFIX_SCALE = 0.1
MAX_PREFIX = 4
SCORE_DIGITS = 9
# Scores equal after rounding to SCORE_DIGITS places may differ by up to half a unit there.
_TIE = 1e-9
# Pairs scored per numpy step; bounds the temporary arrays to a few megabytes.
_SLICE = 16384
# Pairs scored per numpy step, few enough for the processor's cache.
_STEP = 8192
# Pairs bounded per numpy step.
_BOUNDS = 1 << 21
# The same where pairs joined in an earlier step are left out.
_LINKED = 1 << 17


def _encode(values) -> list[bytes | None]:
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and np.isnan(v)):
            out.append(None)
        else:
            out.append(v.encode("utf-8") if isinstance(v, str) else bytes(v))
    return out


def _pad(blobs: list[bytes], fill: int) -> tuple[np.ndarray, np.ndarray]:
    lens = np.fromiter((len(b) for b in blobs), dtype=np.int64, count=len(blobs))
    width = max(int(lens.max()) if len(blobs) else 0, 1)
    arr = np.full((len(blobs), width), fill, dtype=np.int16)
    for i, b in enumerate(blobs):
        if b:
            arr[i, : len(b)] = np.frombuffer(b, dtype=np.uint8)
    return arr, lens


def _score_padded(A: np.ndarray, la: np.ndarray, B: np.ndarray, lb: np.ndarray) -> np.ndarray:
    """Scores of aligned pairs of padded byte rows (A[i], B[i])."""
    n = A.shape[0]
    if n == 0:
        return np.zeros(0)
    wa, wb = A.shape[1], B.shape[1]
    window = np.maximum(np.maximum(la, lb) // 2 - 1, 0)
    used_b = np.zeros((n, wb), dtype=bool)
    hit_a = np.zeros((n, wa), dtype=bool)
    jpos = np.arange(wb)[None, :]
    rows = np.arange(n)
    for i in range(wa):
        live = i < la
        if not live.any():
            break
        lo = np.maximum(i - window, 0)
        hi = np.minimum(i + window + 1, lb)
        cand = (B == A[:, i : i + 1]) & ~used_b & (jpos >= lo[:, None]) & (jpos < hi[:, None])
        cand &= live[:, None]
        has = cand.any(axis=1)
        if has.any():
            first = cand.argmax(axis=1)
            r = rows[has]
            used_b[r, first[has]] = True
            hit_a[r, i] = True
    m = hit_a.sum(axis=1)
    # Matched bytes in order on each side; compare position by position.
    order_a = np.argsort(~hit_a, axis=1, kind="stable")
    order_b = np.argsort(~used_b, axis=1, kind="stable")
    k = min(wa, wb)
    seq_a = np.take_along_axis(A, order_a, axis=1)[:, :k]
    seq_b = np.take_along_axis(B, order_b, axis=1)[:, :k]
    within = np.arange(k)[None, :] < m[:, None]
    t = ((seq_a != seq_b) & within).sum(axis=1) // 2
    limit = np.minimum(np.minimum(la, lb), MAX_PREFIX)
    prefix = np.zeros(n, dtype=np.int64)
    same = np.ones(n, dtype=bool)
    for p in range(min(MAX_PREFIX, wa, wb)):
        same &= (A[:, p] == B[:, p]) & (p < limit)
        prefix += same
    return _formula(m, t, la, lb, prefix)


def _formula(m: np.ndarray, t: np.ndarray, la: np.ndarray, lb: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        mf = m.astype(np.float64)
        jaro = (mf / la + mf / lb + (mf - t) / mf) / 3.0
    jaro = np.where(m > 0, jaro, 0.0)
    bonus = prefix * PREFIX_SCALE * (1.0 - jaro)
    return np.where(jaro > BONUS_THRESHOLD, jaro + bonus, jaro)


def _heads(blobs: list[bytes], fill: int) -> np.ndarray:
    heads = np.full((len(blobs), MAX_PREFIX), fill, dtype=np.int16)
    for i, x in enumerate(blobs):
        heads[i, :min(len(x), MAX_PREFIX)] = list(x[:MAX_PREFIX])
    return heads


WORDS = 2  # 64-bit integers for the places in a text


def _reach() -> np.ndarray:
    """By word, place in the first text and match window: the bits of the places it may match."""
    place, window = np.ogrid[:64 * WORDS, :32 * WORDS]

    def below(end, word):
        n = np.clip(end - 64 * word, 0, 64).astype(np.uint64)
        return np.where(n == 64, ~np.uint64(0), (np.uint64(1) << np.minimum(n, np.uint64(63))) - np.uint64(1))
    return np.stack([below(place + window + 1, w) & ~below(place - window, w) for w in range(WORDS)])


REACH = _reach()


class TextPairs:
    """Scores and bounds of pairs of texts from two lists.

    The places of each byte in a text of the second list are the bits of ``WORDS`` integers, so
    that one step of the walk handles many pairs at once. Longer texts are scored byte by byte.
    """

    def __init__(self, a: list[bytes], b: list[bytes]):
        self.a, self.b = a, b
        self.la = np.fromiter(map(len, a), dtype=np.int64, count=len(a))
        self.lb = np.fromiter(map(len, b), dtype=np.int64, count=len(b))
        self.heads_a, self.heads_b = _heads(a, -1), _heads(b, -2)
        longest = 64 * WORDS
        short = [x if len(x) <= longest else b"" for x in b]
        seen = np.unique(np.frombuffer(b"".join(short), dtype=np.uint8))
        code = np.zeros(256, dtype=np.int64)  # 0: a byte that no b has
        code[seen] = np.arange(1, len(seen) + 1)
        self.places = np.zeros((WORDS, len(seen) + 1, len(b)), dtype=np.uint64)
        for j, x in enumerate(short):
            at, byte = np.arange(len(x)), code[np.frombuffer(x, dtype=np.uint8)]
            np.bitwise_or.at(self.places, (at >> 6, byte, j), np.uint64(1) << (at & 63).astype(np.uint64))
        self.codes = np.zeros((int(self.la.clip(max=longest).max(initial=0)), len(a)), dtype=np.int64)
        for i, x in enumerate(a):
            if len(x) <= longest:
                self.codes[:len(x), i] = code[np.frombuffer(x, dtype=np.uint8)]

    def score(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Scores of the pairs (a[i], b[j])."""
        out = np.empty(len(i))
        words = np.where(self.la[i] > 64 * WORDS, WORDS, np.maximum(self.lb[j] - 1, 0) // 64).clip(max=WORDS)
        for w in range(WORDS + 1):
            chosen = np.flatnonzero(words == w)
            for s in range(0, len(chosen), _STEP):
                part = chosen[s : s + _STEP]
                if w < WORDS:
                    out[part] = self._score_bits(i[part], j[part], w + 1)
                else:
                    A, la = _pad([self.a[k] for k in i[part]], -1)
                    B, lb = _pad([self.b[k] for k in j[part]], -2)
                    out[part] = _score_padded(A, la, B, lb)
        return out

    def _score_bits(self, i: np.ndarray, j: np.ndarray, words: int) -> np.ndarray:
        la, lb = self.la[i], self.lb[j]
        window = np.maximum(np.maximum(la, lb) // 2 - 1, 0)
        steps, width = int(la.max()), len(self.b)
        used = [np.zeros(len(i), dtype=np.uint64) for _ in range(words)]
        places = np.empty((steps, words, len(i)), dtype=np.uint64)
        hits = np.zeros((steps, len(i)), dtype=bool)
        for k in range(steps):
            at = self.codes[k].take(i)
            at *= width
            at += j
            for w in range(words):
                self.places[w].take(at, out=places[k, w], mode="clip")
                free = REACH[w, k].take(window)
                free &= places[k, w]
                free &= ~used[w]
                free &= -free
                if w:
                    free *= ~hits[k]
                used[w] |= free
                hits[k] |= free != 0
        m = hits.sum(axis=0)
        # Matched bytes in order on each side; compare them one by one.
        moved = np.zeros(len(i), dtype=np.int64)
        for k in range(steps):
            left = hits[k]
            for w in range(words):
                first = -used[w]
                first &= used[w]
                first *= left
                used[w] ^= first
                moved += places[k, w] & first != first
                if w + 1 < words:
                    left = left & (first == 0)
        prefix = np.logical_and.accumulate(self.heads_a[i] == self.heads_b[j], axis=1).sum(axis=1)
        return _formula(m, moved // 2, la, lb, prefix)

    def bounds(self, count: int = _BOUNDS) -> Iterator[tuple[int, np.ndarray]]:
        """An upper bound of the score of every pair, far cheaper than the score: rows of a matrix
        (first a, bounds of the next a by b), a few million pairs at a time.

        At most c bytes match, c being the size of the byte-multiset intersection, and the score
        rises with the matches and the common prefix p, so jaro <= (c/|a| + c/|b| + 1) / 3 and
        score <= jaro + p * 0.1 * (1 - jaro) if jaro > 0.7. c is the product of two 0/1 rows with
        one place per byte and repetition of it. A pair that shares its first byte counts as p = 4.
        """
        counts = [np.array([np.bincount(np.frombuffer(x, dtype=np.uint8), minlength=256) for x in side],
                           dtype=np.int32).reshape(-1, 256) for side in (self.a, self.b)]
        most = np.minimum(*(c.max(axis=0, initial=0) for c in counts))
        byte = np.repeat(np.arange(256), most)
        nth = np.arange(len(byte)) - np.repeat(np.cumsum(most) - most, most)
        inverse = [(1 / np.maximum(n, 1)).astype(np.float32) for n in (self.la, self.lb)]
        b = (counts[1][:, byte] > nth).astype(np.float32).T
        step = max(1, count // max(1, len(self.b)))
        for s in range(0, len(self.a), step):
            c = (counts[0][s : s + step, byte] > nth).astype(np.float32) @ b
            jaro = c * (inverse[0][s : s + step, None] + inverse[1])
            jaro += 1
            jaro /= 3
            # The slack covers the rounding of single precision.
            jaro += np.float32(1e-5)
            bonus = (self.heads_a[s : s + step, :1] == self.heads_b[:, 0]) & (jaro > BONUS_THRESHOLD)
            jaro += bonus * (np.float32(MAX_PREFIX * PREFIX_SCALE) * (1 - jaro).clip(min=0))
            yield s, jaro


def jaro_winkler_pairs(a_values, b_values) -> np.ndarray:
    """Scores of aligned pairs; NaN where either side is null."""
    a = _encode(a_values)
    b = _encode(b_values)
    out = np.full(len(a), np.nan)
    idx = np.flatnonzero(np.array([x is not None and y is not None for x, y in zip(a, b)], dtype=bool))
    for s in range(0, len(idx), _SLICE):
        part = idx[s : s + _SLICE]
        same = np.arange(len(part))
        out[part] = TextPairs([a[i] for i in part], [b[i] for i in part]).score(same, same)
    return out


def _given(values) -> tuple[np.ndarray, list[bytes]]:
    """Places and bytes of the values that are not null."""
    blobs = _encode(values)
    at = [i for i, x in enumerate(blobs) if x is not None]
    return np.array(at, dtype=np.int64), [blobs[i] for i in at]


def jaro_winkler_cross(a_values, b_values, threshold: float):
    """All (i, j, score) with score > threshold between two lists, scored block by block.

    Used inside a Spark grouped-map task on one bounded block of names and one bounded block
    of assets; only pairs above the threshold leave the task.
    """
    (ai, a), (bj, b) = _given(a_values), _given(b_values)
    pairs = TextPairs(a, b)
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for s, bound in pairs.bounds():
        i, j = np.nonzero(bound > threshold)
        score = pairs.score(i + s, j)
        keep = score > threshold
        found.append((ai[i[keep] + s], bj[j[keep]], score[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _best(pairs: TextPairs, rows: np.ndarray, bound: np.ndarray, threshold: float):
    """The (place in rows, j, score) pairs with the best score of each row, if above the threshold.

    The b with the greatest upper bound is scored first; then only those whose bound reaches
    the score already found. Returns every pair tied for a row's best.
    """
    best = np.maximum(threshold, pairs.score(rows, bound.argmax(axis=1)))
    i, j = np.nonzero(bound >= (best - _TIE)[:, None])
    score = pairs.score(rows[i], j)
    np.maximum.at(best, i, score)
    keep = (score >= best[i] - _TIE) & (np.round(score, SCORE_DIGITS) > threshold)
    return i[keep], j[keep], score[keep]


def closest(a_values, b_values, threshold: float, a_spans=None, b_spans=None):
    """For each a the (i, j, score) pairs with its best score among b, if that exceeds the threshold.

    With spans, pairs of (since, until) for each value, two values meet only where their spans
    overlap, and each a takes the best of those that it meets first.
    """
    (ai, a), (bj, b) = _given(a_values), _given(b_values)
    pairs = TextPairs(a, b)
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for s, bound in pairs.bounds() if b else ():
        rows = np.arange(len(bound)) + s
        if a_spans is None:
            i, j, score = _best(pairs, rows, bound, threshold)
            found.append((ai[rows[i]], bj[j], score))
            continue
        (a_since, a_until), (b_since, b_until) = np.asarray(a_spans)[ai[rows]].T, np.asarray(b_spans)[bj].T
        met = np.maximum(a_since[:, None], b_since)
        never = np.iinfo(met.dtype).max
        met[(met >= np.minimum(a_until[:, None], b_until)) | (bound <= threshold)] = never
        while True:
            first = met.min(axis=1)
            going = first < never
            if not going.any():
                break
            rows, bound, met = rows[going], bound[going], met[going]
            now = met == first[going, None]
            i, j, score = _best(pairs, rows, np.where(now, bound, -1), threshold)
            found.append((ai[rows[i]], bj[j], score))
            met[now] = never
            met[i] = never
    return tuple(np.concatenate(x) for x in zip(*found))


def linked(a_values, b_values, threshold: float) -> list[tuple[str, str]]:
    """Links that join the same texts of two lists as all pairs scoring at least ``threshold`` do:
    (text, least text that it reaches). A pair is scored with its lesser text first, and only if
    no pair before it has joined the two."""
    texts = sorted({*a_values, *b_values})
    place = {t: k for k, t in enumerate(texts)}
    at, bt = (np.array([place[t] for t in side], dtype=np.int64) for side in (a_values, b_values))
    group = np.arange(len(texts))
    pairs = TextPairs(*([t.encode() for t in side] for side in (a_values, b_values)))
    turned = TextPairs(pairs.b, pairs.a)

    def join(i, j):
        ahead = at[i] < bt[j]
        score = np.empty(len(i))
        score[ahead] = pairs.score(i[ahead], j[ahead])
        score[~ahead] = turned.score(j[~ahead], i[~ahead])
        near = score >= threshold - _TIE / 2
        ends = np.unique(np.stack([group[at[i[near]]], group[bt[j[near]]]], axis=1), axis=0)
        root = np.arange(len(texts))

        def top(k):
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k
        for x, y in ends.tolist():
            x, y = top(x), top(y)
            root[max(x, y)] = min(x, y)
        while (root[root] != root).any():
            root = root[root]
        group[:] = root[group]

    for s, bound in pairs.bounds(_LINKED):
        rows = np.arange(len(bound))
        join(rows + s, bound.argmax(axis=1))
        i, j = np.nonzero((bound >= threshold - _TIE) & (group[at[rows + s]][:, None] != group[bt]))
        join(i + s, j)
    return [(t, texts[g]) for t, g in zip(texts, group) if texts[g] != t]


@F.pandas_udf(T.DoubleType())
def jaro_winkler(a: pd.Series, b: pd.Series) -> pd.Series:
    """Spark column function: Jaro-Winkler similarity of two string columns (null gives null)."""
    scores = jaro_winkler_pairs(a.tolist(), b.tolist())
    return pd.Series(scores, dtype="float64")


def jaro_winkler_one(a: str | None, b: str | None) -> float | None:
    """Score of a single pair, for small checks and tests."""
    if a is None or b is None:
        return None
    return float(jaro_winkler_pairs([a], [b])[0])
