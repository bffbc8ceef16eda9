"""Fuzzy matching on the sample tables against brute-force scoring of every pair."""

import os

import pytest

from ledgerweave.functions.similarity import jaro_winkler_one
from ledgerweave.operators import matching
from ledgerweave.plans.build import Build


@pytest.fixture(scope="module")
def build(spark, data_dir):
    return Build.from_dir(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def texts(build):
    names = sorted({r[0] for r in build.local_names().select("asset_local_name_txt").collect() if r[0] is not None})
    assets = {r["asset_name_txt"]: r["asset_id"] for r in build.keyed_assets().collect()}
    return names, assets


@pytest.fixture(scope="module")
def brute(texts):
    names, assets = texts
    return {(n, a): round(jaro_winkler_one(n, a), 9) for n in names for a in assets}


def test_similarity_join_equals_brute_force(build, brute):
    got = {(r["asset_local_name_txt"], r["asset_name_txt"]): r["match_score"]
           for r in build.similarity_join().collect()}
    expected = {k: v for k, v in brute.items() if v > 0.7}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_best_match_equals_brute_force(build, brute, texts):
    names, assets = texts
    expected = {}
    for n in names:
        score, asset = min((-brute[n, a], assets[a]) for a in assets)
        if -score > 0.7:
            expected[n] = (round(-score, 9), asset)
    got = {r["asset_local_name_txt"]: (round(r["match_score"], 9), r["asset_id"]) for r in build.best_match().collect()}
    assert got == expected


def test_name_clusters_equal_brute_force_components(build, texts):
    names, _ = texts
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if round(jaro_winkler_one(a, b), 9) >= 0.92:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in names:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(m, key=lambda s: s.encode()), len(m)) for m in members.values() for n in m}
    got = {r["asset_local_name_txt"]: (r["cluster_name"], r["cluster_size"])
           for r in matching.fund_name_clusters(build.local_names()).collect()}
    assert got == expected
