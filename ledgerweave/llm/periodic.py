"""Finds passages in which the same words come again and again, and collapses them.

A run is a stretch of words with smallest period q (words q apart are the same) that is long
enough and that no neighbouring word extends. It is found in these steps:

1. Periods are split into octaves, from 2^k to below 2^(k+1). For each, a text is cut into
   overlapping tiles as wide as the octave needs, one around each of its evenly spaced
   boundaries. Every run of the octave crosses a boundary. Where no eight words beside it
   recur at a distance of the octave, none does, and the tile is left out.
2. Tiles are dealt to all tasks and solved on their own: Z-functions of the words after and
   before the boundary tell, for every period, how far words agree with those one period on.
3. Fragments are shuffled by text and period, and those that touch are stitched. A stretch that
   several periods share is a run of the smallest.

So a very long text is worked on by many tasks, and the work is in proportion to its length
times the logarithm of the longest period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerweave.llm.frames import lookup, map_batches, settled

LENGTH = 24  # words of the shortest run
TIMES = 3  # periods that a run has at least
GRAM = 8  # neighbouring words that must recur beside a boundary of a run
SPACING = 2 * GRAM  # of boundaries for short periods: the words that agree in any run are no fewer
ODD = np.uint64(0x9E3779B97F4A7C15)

TILE = {"doc_id": "bigint", "digest": "bigint", "octave": "int", "at": "bigint", "before": "int", "words": "array<int>"}


def split(text: str) -> list[bytes]:
    """The words of a text, between ASCII white space."""
    return text.encode("utf-8", "replace").split()


def numbered(words: list[bytes]) -> np.ndarray:
    """Equal words as equal numbers."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int32, count=len(words))


def tiles(words: np.ndarray):
    """(octave, boundary, words of the tile before the boundary, tile) wherever a run may cross."""
    n = len(words)
    if n < LENGTH:
        return
    grams = np.zeros(n - GRAM + 1, dtype=np.uint64)
    for i in range(GRAM):
        grams = grams * ODD + words[i:n - GRAM + 1 + i].astype(np.uint64)
    _, kinds = np.unique(grams, return_inverse=True)
    if kinds.max() == len(kinds) - 1:
        return  # no eight words come twice
    places = np.sort(kinds * n + np.arange(len(kinds)))

    def recurs(at: np.ndarray, period: int) -> np.ndarray:
        """Whether the gram at each place comes again one period of the octave further on."""
        inside = (at >= 0) & (at < len(kinds))
        own = kinds[np.clip(at, 0, len(kinds) - 1)] * n
        following = np.append(places, 1 << 62)[np.searchsorted(places, own + at + period)]
        return inside & (following < np.minimum(own + at + 2 * period, own + n))

    octave = 0
    while TIMES << octave <= n:
        period = 1 << octave
        spacing = max(SPACING, 2 * period)
        boundaries = np.arange(0, n, spacing)
        for b in boundaries[recurs(boundaries, period) | recurs(boundaries - GRAM, period)].tolist():
            first = max(b - spacing, 0)
            yield octave, b, b - first, words[first:b + spacing + 2 * period]
        octave += 1


def z_function(s: list[int]) -> list[int]:
    """How many words from each place on agree with the beginning."""
    n = len(s)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def fragments(octave: int, before: int, words: list[int]):
    """(period, start, stop) of the stretches across a tile's boundary in which every word equals
    the one a period later; places count from the boundary."""
    period = 1 << octave
    spacing = max(SPACING, 2 * period)
    after = z_function(words[before:])
    reach = min(before + 2 * period, len(words))
    back = z_function(words[:before][::-1] + [-1] + words[:reach][::-1])
    for p in range(period, min(2 * period, len(words) - before + 1)):
        ahead = min(after[p], spacing) if p < len(after) else 0
        behind = min(back[before + 1 + reach - before - p], spacing) if p <= reach - before and before else 0
        if ahead + behind >= GRAM:
            yield p, -behind, ahead


def solved(batches):
    """Fragments of tiles, as rows (doc_id, digest, period, start, stop)."""
    for batch in batches:
        found = []
        for doc, digest, octave, at, before, words in zip(*(batch.column(n) for n in TILE)):
            found += [(doc.as_py(), digest.as_py(), p, at.as_py() + start, at.as_py() + stop)
                      for p, start, stop in fragments(octave.as_py(), before.as_py(), words.values.to_pylist())]
            if len(found) > 100_000:
                yield fragment_batch(found)
                found = []
        yield fragment_batch(found)


def fragment_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 5)],
                           names=["doc_id", "digest", "period", "start", "stop"])


def cut(batches):
    """The tiles of every text, in batches of bounded size."""
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int32())]

    def ready(rows):
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)], names=list(TILE))

    for batch in batches:
        rows, size = [], 0
        for doc, digest, text in zip(*(batch.column(n) for n in ("doc_id", "digest", "text"))):
            for tile in tiles(numbered(split(text.as_py()))):
                rows.append((doc.as_py(), digest.as_py(), *tile))
                size += len(tile[-1])
                if size > 1_000_000:
                    yield ready(rows)
                    rows, size = [], 0
        yield ready(rows)


def find_runs(rows: DataFrame) -> DataFrame:
    """Runs of the texts in rows (doc_id, digest, text): doc_id, digest, start, length, period."""
    parts = rows.mapInArrow(cut, ", ".join(f"{n} {t}" for n, t in TILE.items())) \
        .repartition("doc_id", "digest", "octave", "at") \
        .mapInArrow(solved, "doc_id bigint, digest bigint, period bigint, start bigint, stop bigint")
    text = ["doc_id", "digest"]
    along = Window.partitionBy(*text, "period").orderBy("start", "stop")
    reached = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    stretches = parts.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int")) \
        .withColumn("stretch", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*text, "period", "stretch").agg(F.min("start").alias("start"), (F.max("stop") + F.col("period")).alias("stop")) \
        .filter((F.col("stop") - F.col("start") >= F.greatest(F.lit(LENGTH), TIMES * F.col("period"))))
    return stretches.groupBy(*text, "start", "stop").agg(F.min("period").alias("period")) \
        .select(*text, "start", (F.col("stop") - F.col("start")).alias("length"), "period")


def collapsed(text: str, runs: list[dict] | None) -> str:
    """The words outside runs and of each run's first period, joined by one space."""
    words = split(text)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for run in runs or []:
        change[run["start"] + run["period"]] += 1
        change[run["start"] + run["length"]] -= 1
    if runs:
        words = [w for w, dropped in zip(words, np.cumsum(change).tolist()) if not dropped]
    return b" ".join(words).decode("utf-8")


def collapse_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, runs (an array of start, length and period by start, then period) and the
    collapsed text, in which every run keeps only its first period.

    Null texts and texts without words have no runs and an empty collapsed text. Rows may
    repeat an id, also with other texts, and have a null id: each gets the result of its own
    text. Extra columns are ignored. Words are told apart exactly.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    found = settled(find_runs(rows))
    by_text = found.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("sorted"))
    runs = lookup(by_text.toDF("run_doc", "run_digest", "runs"), found.count())
    joined = rows.join(runs, F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.col("digest") == F.col("run_digest")), "left") \
        .select(F.struct("doc_id", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs")).alias("row"), "text", "runs")
    return map_batches(joined, lambda c: {"collapsed": [collapsed(t, r) for t, r in zip(c["text"], c["runs"])]},
                       {"collapsed": "string"}).select("row.doc_id", "row.runs", "collapsed")


def run_report(found: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: the number of runs, the one with the most periods (ties: the
    first, then the shortest period) and digests of all runs and of the collapsed text."""
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    best = F.when(F.size("runs") > 0, F.reduce("runs", F.get("runs", F.lit(0)), more))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")) \
        .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                F.floor(1000 * F.col("best.length") / F.col("best.period").cast("decimal(20,0)")).cast("bigint").alias("exponent_milli"),
                "runs_sha256", "collapsed_sha256")
