"""Fingerprint groups, hard negatives and periodic runs, against brute force. All rows are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerweave.llm import negatives, periodic, simhash


def linked_groups(fingerprints):
    """The least number of each group of fingerprints that differ in three bits or fewer."""
    label = list(range(len(fingerprints)))
    for i, a in enumerate(fingerprints):
        for j in range(i):
            if (a ^ fingerprints[j]).bit_count() <= 3 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("group", [4096, 6])
def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch, group):
    """Also with keys dealt into blocks of a few fingerprints."""
    monkeypatch.setattr(simhash, "GROUP", group)
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            prints.add(x)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                x ^= 1 << bit
    prints = sorted(prints)
    df = spark.createDataFrame([(simhash.signed(x),) for x in prints], "fingerprint long")
    found = [(a % (1 << 64), b % (1 << 64)) for a, b in simhash.near_links(df).collect()]
    assert all(a != b and (a ^ b).bit_count() <= 3 for a, b in found)
    label, place = list(range(len(prints))), {x: i for i, x in enumerate(prints)}
    for a, b in found:
        low, high = sorted((label[place[a]], label[place[b]]))
        label = [low if x == high else x for x in label]
    assert label == linked_groups(prints) and len(set(label)) < len(prints)


def test_fingerprint_counts_every_shingle():
    hashes = [simhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b a", b"b a b", b"a b a")]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 3)
    assert simhash.fingerprint("A b\n a\tB a") == want
    assert simhash.fingerprint("One two") == simhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(" \x0b") == 0


def test_groups_of_documents(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (7, None), (2, ""), (2, ""), (None, text), (None, "alone here"),
            (8, "v " * 100_000), (1, "something else entirely")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    got = simhash.group_by_fingerprint(df).collect()
    label = linked_groups([simhash.fingerprint(t or "") for _, t in rows])
    least = {g: min((i for (i, _), x in zip(rows, label) if x == g and i is not None), default=None) for g in label}
    want = [(i, simhash.signed(simhash.fingerprint(t or "")), least[g]) for (i, t), g in zip(rows, label)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert least[label[0]] == 3 and least[label[7]] is None
    assert simhash.group_by_fingerprint(df.limit(0)).collect() == []


def expected_negatives(rows, every):
    found = []
    codes = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    label = {i: l for i, _, l in rows}
    for a in (i for i in codes if i % every == 0):
        score = {i: int(codes[i] @ codes[a]) for i in codes if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            fit = [i for i in order if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, step", [(8192, 1024), (40, 7)])
def test_negatives_equal_a_full_search(spark, monkeypatch, block, step):
    """Also in many blocks, with walks of short steps and several clusters."""
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "STEP", step)
    monkeypatch.setattr(negatives, "MEMBERS", 256 if step > 7 else 4)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 4))
    vectors = (centres[rng.integers(0, 6, 150)] + rng.normal(size=(150, 4)) / 5).round(2)
    vectors[40:80] = vectors[39]  # ties
    vectors[90] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (210, [1.0, None, 0.0, 0.0], 1), (220, [float("nan")] * 4, 1), (230, [1.0] * 4, None), (None, [1.0] * 4, 1),
           (240, [1.0] * 3, 0), (250, [], 0), rows[10]]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, score int")
    got = negatives.mine_negatives(df, F.col("vec_id") % 10 == 0)
    want = expected_negatives(rows, 10)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100
    if step > 7:
        assert negatives.mine_negatives(df.limit(0), F.lit(True)).collect() == []


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def repeating_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        base = [str(rng.randint(0, rng.choice([1, 2, 100]))) for _ in range(rng.choice([1, 2, 3, 7, 8, 15, 16, 17, 31, 40]))]
        words += (base * 8)[:rng.randint(1, 6 * len(base) + 20)] + [str(rng.randint(0, 50)) for _ in range(rng.choice([0, 1, 10]))]
    return " ".join(words)


def test_runs_equal_a_comparison_of_all_periods(spark):
    rng = random.Random(2)
    texts = [repeating_text(rng) for _ in range(300)] + [None, "", " \n ", "x " * 5000, " ".join(f"l{i % 9000}" for i in range(30_000))]
    rows = [*enumerate(texts), (0, texts[0]), (0, "y " * 30), (None, "z " * 24), (None, "Z " * 23)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    want = []
    for doc, text in rows:
        words = (text or "").split()
        runs = expected_runs(words) if len(words) < 5000 else [(0, 1, 5000)] if words[0] == "x" else [(0, 9000, 30_000)]
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        want.append((doc, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    got = periodic.collapse_runs(df)
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()), key=repr) == sorted(want, key=repr)
    assert sum(len(runs) for _, runs, _ in want) > 300
    assert periodic.collapse_runs(df.limit(0)).collect() == []


def test_report_names_the_run_with_most_periods(spark):
    df = spark.createDataFrame([(1, "a b " * 12 + "c " * 24 + "d e f " * 24), (2, "c " * 30 + "a " + "b " * 30), (3, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in periodic.run_report(periodic.collapse_runs(df)).collect()}
    assert got == {1: (3, 24, 24, 1, 24_000), 2: (2, 0, 30, 1, 30_000), 3: (0, None, None, None, None)}
