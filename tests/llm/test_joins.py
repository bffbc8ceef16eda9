"""Operators that compare rows with each other, against brute force. All rows are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerweave.llm import contamination, jaccard, neighbours, signature_tree


def components(rows):
    """Sizes of shingle sets and least ids of the groups, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def near_copies(seed, passage=()):
    """Groups of copies with a few words changed, some of them sharing a passage."""
    rng = random.Random(seed)
    words, texts = [f"w{i}" for i in range(200)], []
    for _ in range(15):
        base = rng.choices(words, k=rng.randint(8, 120)) + list(passage) * rng.randint(0, 1)
        for _ in range(rng.choice([1, 1, 4, 15])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("group, sample", [(1000, 10_000), (5, 0)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, group, sample):
    """Also with blocks of a few documents and without known widespread shingles."""
    monkeypatch.setattr(jaccard, "GROUP", group)
    monkeypatch.setattr(jaccard, "SAMPLE", sample)
    texts = near_copies(6, passage=[f"p{i}" for i in range(60)])
    texts += [None, "", " \n", "Only two", "only  TWO", "Ünï", "ünï", "v " * 20_000, " ".join(f"l{i}" for i in range(20_000))]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component int")
    assert {r[0]: (r[1], r[2]) for r in jaccard.group_similar(df).collect()} == components(rows)


def test_groups_of_an_empty_table(spark):
    assert jaccard.group_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signature_tree_loses_no_similar_pair():
    rng = random.Random(8)
    sets = [jaccard.shingle_set(t) for t in near_copies(9)]
    rng.shuffle(sets)
    node = signature_tree.tree([(len(s), signature_tree.signature(s)) for s in sets])
    found = {tuple(sorted(p)) for p in signature_tree.pairs(node, node, 75)}
    shared = lambda a, b: len(np.intersect1d(a, b))
    similar = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
               if i < j and 100 * shared(a, b) >= 75 * (len(a) + len(b) - shared(a, b))}
    assert similar and similar <= found


@pytest.mark.parametrize("block", [7, 8192])
def test_nearest_equal_a_full_search(spark, block):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 5)).round(1)
    vectors[10:30] = vectors[9]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(100, None, 0), (120, [0.0] * 5, 0), (140, [1.0, None, 0.0, 0.0, 0.0], 0), (160, [float("nan")] * 5, 0), (180, [float("inf")] * 5, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    want = []
    for q in range(0, 60, 20):
        score = (vectors * vectors[q]).sum(axis=1)
        order = sorted((i for i in range(60) if i != q), key=lambda i: (-score[i], i))[:20]
        want += [(q, rank, i, score[i]) for rank, i in enumerate(order, 1)]
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, block=block)
    assert sorted(map(tuple, got.collect())) == want
    few = neighbours.nearest(df.filter("vec_id in (0, 3, 5)"), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {3, 5}
    assert neighbours.nearest(df.limit(0), F.lit(True)).collect() == []


def test_contamination_equals_a_search_of_all_windows(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    items = [rng.choices(words, k=rng.randint(12, 40)) for _ in range(12)] + [rng.choices(words, k=k) for k in (40, 60)]
    texts = []
    for i in range(60):
        text = rng.choices(words, k=rng.randint(0, 150))
        if i % 2:
            passage = list(rng.choice(items))
            if i % 4 == 1:
                passage[-1] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = passage
        texts.append(" ".join(text).upper())
    for item in items[-2:]:
        half = len(item) // 2
        texts.append(" ".join(rng.choices(words, k=50) + item[half:] + item[:half] + rng.choices(words, k=50)))
    shingles = lambda w: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
    want = set()
    for d, text in enumerate(texts):
        w = text.lower().split()
        for i, item in enumerate(items):
            for s in range(max(1, len(w) - len(item) + 1)):
                a, b = shingles(w[s:s + len(item)]), shingles(item)
                if w and len(a & b) >= 0.75 * len(a | b):
                    want.add((d, i))
    docs = spark.createDataFrame([*((d, t, 0) for d, t in enumerate(texts)), (900, None, 0), (901, " ", 0), (902, "v " * 20_000, 0)],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (50, None), (51, "")], "item_id long, text string")
    got = contamination.contaminated(docs, bench).collect()
    assert {(60, 12), (61, 13)} <= want
    assert len(want) > 20 and {(r.doc_id, r.item_id) for r in got} == want
    assert contamination.contaminated(docs, bench.limit(0)).collect() == []
    assert contamination.contaminated(docs.limit(0), bench).collect() == []


def test_contamination_by_repeated_and_by_few_words(spark):
    words = [f"w{i}" for i in range(400)]
    # 396 of 436 shingles in common; most others are one that repeats.
    item, changed = words + ["a"] * 40, words + ["b"] * 40
    docs = spark.createDataFrame([(1, " ".join(["x", *changed, "y"])), (2, "so New York it is"), (3, "new york"), (4, "york new"),
                                  (5, "new"), (5, "in new york")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "New York"), (3, "it")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.first_word) for r in contamination.contaminated(docs, bench).collect()}
    assert got == {(1, 1): (round(396 / 476, 3), 0), (2, 2): (1, 1), (2, 3): (1, 3), (3, 2): (1, 0), (5, 2): (1, 1)}
