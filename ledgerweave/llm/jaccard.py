"""Groups documents whose word shingles are alike, by an exact Jaccard similarity join.

Links are pairs of documents that share at least 75 % of their distinct five-word shingles;
the result is the groups that links connect. The work is arranged so that no step pairs up all
members of a group of copies:

1. Documents with equal shingle sets are one from here on.
2. Each takes a few min-hash keys and is compared with the smallest document of the same key.
   This joins most near copies to their group by one link each.
3. Two linked documents must share one of the shingles that come first in a common order, in
   which widespread shingles come last. Shingles that only documents of one group have there
   need no more work. For the others, signature trees find the pairs that may be similar. How
   many first shingles a pair has in common bounds what it can share in all; pairs that can
   still be links are compared exactly. So every link between two groups is found.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.llm.frames import ARROW, lookup, map_batches, settled, texts
from ledgerweave.llm.signature_tree import pairs, signature, tree
from ledgerweave.operators.graph import connected_components

WORDS = 5
PERCENT = 75
KEYS = 3  # min-hash keys of step 2; more only shift work between steps
SAMPLE = 10_000  # documents in which widespread shingles are counted
SPREAD = 5  # documents of the sample that have a widespread shingle
GROUP = 1000  # documents with a shingle in common that one signature tree holds
CACHED_WORDS = 100_000

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
               dtype=np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, kept until there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = h = int.from_bytes(blake2b(word, digest_size=8).digest())
        return h


HASHES = WordHashes()


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread one-to-one function of 64-bit numbers."""
    x = x + np.uint64(salt)
    x = (x ^ (x >> np.uint64(31))) * ODD[1]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the distinct shingles. A to Z are lower-cased; words lie between ASCII
    white space; a text of fewer than five words is one shingle, one without words none."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total += mixed(hashes[i:len(words) - width + 1 + i] * ODD[i])
    return np.unique(mixed(total))


def later(n: int) -> int:
    """How many shingles of a set of n come after its leading ones."""
    return -(-PERCENT * n // 100) - 1


def profile(text: str, common: np.ndarray) -> tuple[int, bytes | None, list[int], list[int], int, bytes | None]:
    """Size, digest of the set, min-hash keys, leading shingles, the place of the last of these
    in the common order, and signature of a text."""
    tokens = shingle_set(text)
    n = len(tokens)
    if not n:
        return 0, None, [], [], 0, None
    keys = [int(mixed(tokens, 1 + salt).min().astype(np.int64)) for salt in range(KEYS)]
    leading, spread = n - later(n), 0
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        widespread = common[at] == tokens
        rare = tokens[~widespread][:leading]
        first = np.concatenate([rare, tokens[widespread][:leading - len(rare)]])
        spread = int(len(rare) < leading)
    else:
        first = tokens[:leading]
    return n, blake2b(tokens.tobytes(), digest_size=16).digest(), keys, first.astype(np.int64).tolist(), \
        spread << 62 | int(first[-1]) >> 2, signature(tokens)


def widespread_shingles(rows: DataFrame) -> np.ndarray:
    """Shingles that many documents of a bounded sample have. They only set the order in which
    shingles are looked at, so results do not depend on the sample."""
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = rows.join(F.broadcast(chosen), "doc_id", "left_semi")
    found = map_batches(sample, lambda c: {"tokens": [shingle_set(t).astype(np.int64).tolist() for t in c["text"]]},
                        {"tokens": "array<bigint>"}) \
        .select(F.explode("tokens").alias("h")).groupBy("h").count().filter(F.col("count") >= SPREAD).select("h").toArrow()
    return np.sort(found["h"].to_numpy().astype(np.uint64))


def alike(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those that are links, by comparing the whole sets."""
    needed = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = map_batches(rows.join(needed, "doc_id", "left_semi"),
                       lambda c: {"doc_id": c["doc_id"], "tokens": [shingle_set(t).tobytes() for t in c["text"]]},
                       {"doc_id": "bigint", "tokens": "binary"}, rows=200)
    both = candidates.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a bigint, b bigint")


def needed(a: list, b: list) -> int:
    """How many leading shingles two members must have in common to be a link.

    All that they share up to the place where the first of the two ends its leading shingles
    is among the leading ones of both. Beyond, they share at most what that one has left.
    """
    (n, last), (m, other) = (a[3], a[4]), (b[3], b[4])
    rest = later(n) if last < other else later(m) if other < last else max(later(n), later(m))
    return -(-PERCENT * (n + m) // (100 + PERCENT)) - rest


def tree_pairs(batches):
    """Candidate pairs of different groups with the number of shingles by which they were
    found, from rows that arrive sorted by shingle and blocks."""
    found: dict[tuple[int, int], list[int]] = {}

    def search(key, members):
        _, left, right = key
        sides = [[m for m in members if m[0] == side] for side in ((left,) if left == right else (left, right))]
        if not all(sides):
            return
        trees = [tree([(m[3], m[5]) for m in side]) for side in sides]
        for i, j in pairs(trees[0], trees[-1], PERCENT):
            a, b = sides[0][i], sides[-1][j]
            if a[2] != b[2]:
                found.setdefault((min(a[1], b[1]), max(a[1], b[1])), [0, needed(a, b)])[0] += 1

    def ready():
        rows = [(a, b, times, least) for (a, b), (times, least) in found.items()]
        found.clear()
        return pa.record_batch([pa.array(c, ARROW["bigint"]) for c in (zip(*rows) if rows else [()] * 4)],
                               names=["a", "b", "times", "least"])

    key, members = None, []
    for batch in batches:
        for h, left, right, *member in zip(*(c.to_pylist() for c in batch.columns)):
            if (h, left, right) != key:
                if len(members) > 1:
                    search(key, members)
                    if len(found) > 30_000:
                        yield ready()
                key, members = (h, left, right), []
            members.append(member)
    if len(members) > 1:
        search(key, members)
    yield ready()


def across_groups(sets: DataFrame) -> DataFrame:
    """Pairs of documents of different groups that may be linked (step 3)."""
    tokens = sets.select("doc_id", "component", F.explode("leading").alias("h"))
    shared = lookup(settled(tokens.groupBy("h").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
                     .filter("low <> high").select("h", (F.ceil(F.col("n") / GROUP)).cast("int").alias("blocks"))))
    # A shingle of many documents is dealt into pairs of blocks, each with a bounded number of them.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = tokens.join(shared, "h").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("h", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "doc_id", "component")
    return dealt.join(sets.select("doc_id", "n", "last", "signature"), "doc_id") \
        .select("h", "left", "right", "own", "doc_id", "component", "n", "last", "signature") \
        .repartition("h", "left", "right").sortWithinPartitions("h", "left", "right") \
        .mapInArrow(tree_pairs, "a bigint, b bigint, times bigint, least bigint") \
        .groupBy("a", "b").agg(F.sum("times").alias("times"), F.first("least").alias("least")) \
        .filter("times >= least").select("a", "b")


def group_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, and component_id, the smallest id that links reach.

    Null texts and texts without words have no shingles, link with nothing and are their own
    component. Texts under five words link if their words are the same. Rows that repeat an id
    give repeated results. Extra columns are ignored. Shingles are told apart by 64-bit hashes.
    """
    spark: SparkSession = df.sparkSession
    rows = texts(df, id_col, text_col)
    common = spark.sparkContext.broadcast(widespread_shingles(rows))

    def describe(cols):
        found = [profile(t, common.value) for t in cols["text"]]
        return {"doc_id": cols["doc_id"]} | {name: [f[i] for f in found]
                                            for i, name in enumerate(("n", "same", "keys", "leading", "last", "signature"))}

    profiles = settled(map_batches(rows, describe, {
        "doc_id": "bigint", "n": "bigint", "same": "binary", "keys": "array<bigint>", "leading": "array<bigint>",
        "last": "bigint", "signature": "binary"}, rows=500))
    firsts = profiles.filter("n > 0").groupBy("same").agg(F.min("doc_id").alias("first"))
    equal = settled(profiles.select("doc_id", "n", "same").join(firsts, "same", "left")
                    .select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")))
    # Only the few rows about copies travel; the wide profiles stay where they are.
    copies = lookup(settled(equal.filter("doc_id <> first").select("doc_id").distinct()))
    sets = profiles.filter("n > 0").join(copies, "doc_id", "left_anti")

    keyed = sets.select("doc_id", F.posexplode("keys").alias("place", "key"))
    leaders = keyed.groupBy("place", "key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    led = keyed.join(leaders, ["place", "key"]).filter("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    near = settled(alike(settled(led), rows))
    grouped = lookup(settled(connected_components(near)))

    labelled = sets.join(grouped, sets["doc_id"] == grouped["node"], "left").select(
        "doc_id", "n", "leading", "last", "signature", F.coalesce("component", "doc_id").alias("component"))
    rest = settled(alike(settled(across_groups(labelled)), rows))
    everything = connected_components(near.union(rest))
    return equal.join(everything, equal["first"] == everything["node"], "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
