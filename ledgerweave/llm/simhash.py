"""Groups documents whose SimHash fingerprints differ in at most three bits, by pigeonring filtering.

The 64 bits of a fingerprint form a ring of four segments. If two fingerprints differ in at most
three bits, there is a segment from which every chain of 1, 2, 3 and 4 segments has at most 0, 1,
2 and 3 differing bits. So a link has an equal segment, followed by one with at most one
differing bit, of which three quarters must then be equal. These 28 bits are the key by which
candidates meet: 16 keys for each distinct fingerprint. Longer chains drop most candidates
before whole fingerprints are compared.

Copies share a fingerprint and are one from the start. Members of a key return only the links
that hold them together, never all pairs, and a key of many members is dealt into blocks.
"""

from __future__ import annotations

from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerweave.llm.frames import lookup, map_batches, settled, texts
from ledgerweave.operators.graph import connected_components

WORDS = 3
SEED = 42
RADIUS = 3  # bits in which linked fingerprints may differ
SEGMENTS = 4
BITS = 64 // SEGMENTS
QUARTER = BITS // 4
GROUP = 4096  # fingerprints of one key that are compared with each other in one step
HEAVY = 10_000  # a fingerprint with more than this part of all documents is joined by broadcast
COUNTED = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: str) -> int:
    """The SimHash of a text's word shingles, repeats included; zero without words. A to Z are
    lower-cased, words lie between ASCII white space, and fewer than three words are one shingle."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(WORDS, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[at:at + COUNTED].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def chain(start: int, length: int) -> int:
    """The bits of ``length`` segments of the ring from ``start`` on."""
    return sum(((1 << BITS) - 1) << BITS * ((start + i) % SEGMENTS) for i in range(length))


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def keys(fingerprints: Column) -> Column:
    """For every start and every quarter left out of the segment after it: the bits that remain.
    The number of the key takes the place of segments that it does not use."""
    found = []
    for start in range(SEGMENTS):
        free = BITS * ((start + 2) % SEGMENTS)
        for quarter in range(4):
            left_out = ((1 << QUARTER) - 1) << BITS * ((start + 1) % SEGMENTS) + QUARTER * quarter
            kept = fingerprints.bitwiseAND(F.lit(signed(chain(start, 2) & ~left_out)))
            found.append(F.struct(F.lit(start).alias("start"), kept.bitwiseOR(F.lit(signed((quarter + 1) << free))).alias("key")))
    return F.array(*found)


def within_budgets(differences: np.ndarray, start: int) -> np.ndarray:
    """Places of the differences that keep to the budget of every chain from ``start``; the last
    chain is the whole ring."""
    left = np.arange(len(differences))
    for length in range(2, SEGMENTS + 1):
        ones = np.bitwise_count(differences[left] & np.uint64(chain(start, length)))
        left = left[ones <= length * RADIUS // SEGMENTS]
    return left


def holding_links(members: np.ndarray, start: int):
    """Links that join the members of a key just as all links among them would."""
    rest, reached = members, []
    while len(rest):
        if reached:
            here = reached.pop()
        else:
            here, rest = rest[0], rest[1:]
        near = within_budgets(rest ^ here, start)
        if len(near):
            yield np.full(len(near), here), rest[near]
            reached.extend(rest[near])
            rest = np.delete(rest, near)


def links_by_key(batches):
    """Links from rows (start, key, left, right, fingerprint) that arrive sorted by the first four."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found, size = [], 0

    def ready():
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    for (start, *_), members in groupby(rows, key=itemgetter(0, 1, 2, 3)):
        for link in holding_links(np.fromiter((m[4] for m in members), dtype=np.int64).view(np.uint64), start):
            found.append(link)
            size += len(link[0])
        if size > 100_000:
            yield ready()
            found, size = [], 0
    if found:
        yield ready()


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints within the radius that connect all such pairs."""
    keyed = fingerprints.select("fingerprint", F.inline(keys(F.col("fingerprint"))))
    shared = lookup(settled(keyed.groupBy("start", "key").count().filter("count > 1")
                            .select("start", "key", F.ceil(F.col("count") / GROUP).cast("int").alias("blocks"))))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    return keyed.join(shared, ["start", "key"]).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("start", "key", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "fingerprint") \
        .repartition("start", "key", "left", "right").sortWithinPartitions("start", "key", "left", "right") \
        .mapInArrow(links_by_key, "a bigint, b bigint")


def group_by_fingerprint(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, fingerprint (a signed 64-bit number), and component_id, the smallest id
    that links reach.

    Null texts and texts without words have fingerprint zero and are linked like any other. Rows
    that repeat an id give a result each. Rows with a null id belong to their group, but do not
    name it; a group without any id has a null component_id. Extra columns are ignored.
    """
    rows = settled(map_batches(texts(df, id_col, text_col),
                               lambda c: {"doc_id": c["doc_id"], "fingerprint": [signed(fingerprint(t)) for t in c["text"]]},
                               {"doc_id": "bigint", "fingerprint": "bigint"}))
    distinct = settled(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    linked = settled(connected_components(near_links(distinct)).join(distinct, F.col("node") == F.col("fingerprint"))
                     .select("fingerprint", "component", "first"))
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = distinct.join(linked.join(least, "component").select("fingerprint", "least"), "fingerprint", "left") \
        .select("fingerprint", "n", F.coalesce("least", "first").alias("component_id"))
    # Few fingerprints can have so many documents; the others are spread evenly by a shuffle.
    heavy = F.col("n") > rows.count() / HEAVY
    few, others = (F.broadcast(settled(named.filter(heavy).drop("n"))), named.filter(~heavy).drop("n"))
    return rows.join(few, "fingerprint").unionByName(rows.join(few, "fingerprint", "left_anti").join(others, "fingerprint")) \
        .select("doc_id", "fingerprint", "component_id")
