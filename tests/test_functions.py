"""Scalar building blocks: similarity, conversions, keys and calendar rules."""

import datetime as dt
from decimal import Decimal

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerweave.functions.calendar import date_key, fiscal_year_end, period_cutoff, uk_fiscal_year
from ledgerweave.functions.convert import SURE_DATE, SURE_MONEY, to_date, to_integer, to_money
from ledgerweave.functions.keys import surrogate_key
from ledgerweave.functions.similarity import TextPairs, closest, linked, jaro_winkler_cross, jaro_winkler_one, jaro_winkler_pairs
from ledgerweave.functions.text import fold, strip


def brute_jaro_winkler(a: str, b: str) -> float:
    """Direct loop transcription of the definition over UTF-8 bytes."""
    x, y = a.encode(), b.encode()
    la, lb = len(x), len(y)
    if la == 0 and lb == 0:
        return 0.0
    w = max(max(la, lb) // 2 - 1, 0)
    used = [False] * lb
    ma = []
    for i in range(la):
        for j in range(max(0, i - w), min(lb, i + w + 1)):
            if not used[j] and y[j] == x[i]:
                used[j] = True
                ma.append(x[i])
                break
    m = len(ma)
    if m == 0:
        return 0.0
    mb = [y[j] for j in range(lb) if used[j]]
    t = sum(1 for p, q in zip(ma, mb) if p != q) // 2
    jaro = (m / la + m / lb + (m - t) / m) / 3
    if jaro <= 0.7:
        return jaro
    p = 0
    for k in range(min(4, la, lb)):
        if x[k] != y[k]:
            break
        p += 1
    return jaro + p * 0.1 * (1 - jaro)


@pytest.mark.parametrize("a,b,expected", [
    ("MARTHA", "MARHTA", 0.961111), ("DIXON", "DICKSONX", 0.813333), ("DWAYNE", "DUANE", 0.84),
    ("ABCDEFGH", "ABXXXXXX", 0.5), ("CAFÉ", "CAFE", 0.848333), ("", "", 0.0), ("ABC", "ABC", 1.0),
])
def test_similarity_known_values(a, b, expected):
    assert round(jaro_winkler_one(a, b), 6) == expected


def test_similarity_null():
    assert jaro_winkler_one(None, "A") is None
    assert str(jaro_winkler_pairs([None], ["A"])[0]) == "nan"


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ABCDE É", max_size=12), st.text(alphabet="ABCDE É", max_size=12))
def test_similarity_matches_brute_force(a, b):
    assert abs(jaro_winkler_one(a, b) - brute_jaro_winkler(a, b)) < 1e-12


def test_cross_scores_only_above_threshold():
    names = ["MARTHA", "ZZZ", "DWAYNE"]
    assets = ["MARHTA", "DUANE", "QQQ"]
    i, j, s = jaro_winkler_cross(names, assets, 0.7)
    got = {(names[a], assets[b]): round(v, 6) for a, b, v in zip(i, j, s)}
    expected = {(n, m): round(brute_jaro_winkler(n, m), 6) for n in names for m in assets
                if brute_jaro_winkler(n, m) > 0.7}
    assert got == expected


def test_money_conversion(spark):
    rows = [("£1,234.50",), ("(12.50)",), ("1.00005",), (None,), ("n/a",), ("1.2.3",), (" £12.00 ",), ("-£10.00",), ("",)]
    df = spark.createDataFrame(rows, "m string")
    v, bad = to_money(F.col("m"))
    out = [(r[0], r[1]) for r in df.select(v, bad).collect()]
    assert out == [(Decimal("1234.5000"), False), (Decimal("12.5000"), False), (Decimal("1.0001"), False),
                   (None, False), (None, True), (None, True), (Decimal("12.0000"), False),
                   (Decimal("-10.0000"), False), (None, True)]


def test_date_conversion(spark):
    rows = [("1/2/2024",), ("31/02/2024",), ("01/02/24",), ("29/02/2024",), (" 5/4/2024 ",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    v, bad = to_date(F.col("d"))
    out = [(r[0], r[1]) for r in df.select(v, bad).collect()]
    assert out == [(dt.date(2024, 2, 1), False), (None, True), (None, True), (dt.date(2024, 2, 29), False),
                   (dt.date(2024, 4, 5), False), (None, False)]


def test_values_of_a_sure_shape_convert(spark):
    days = ["28/2/2023", "1/1/1000", "29/2/2023", "0/1/2024", "28/13/2024", "28/12/0000", "30/02/2024", "28/02/2024\n"]
    amounts = ["-£999,999,999,999.99999999", "99999999999999.99999", "123456789012345", "1,,2", "5.", ".5", "--5", "£", "5-", "7\n"]
    for convert, texts, sure in ((to_date, days, SURE_DATE), (to_money, amounts, SURE_MONEY)):
        value, failed = convert(F.col("t"))
        got = spark.createDataFrame([(t,) for t in texts], "t string").select(value.isNull(), failed, F.col("t").rlike(sure)).collect()
        assert [r[0] for r in got] == [r[1] for r in got]
        assert 0 < sum(r[2] for r in got) < len(texts)


def test_integer_conversion(spark):
    df = spark.createDataFrame([("12",), (" 7 ",), ("1.5",), ("x",), ("99999999999",)], "i string")
    v, bad = to_integer(F.col("i"))
    assert [(r[0], r[1]) for r in df.select(v, bad).collect()] == [
        (12, False), (7, False), (None, True), (None, True), (None, True)]


def test_strip_and_fold_unicode(spark):
    # Tab, no-break space and ideographic space at the edges; an inner no-break space stays.
    df = spark.createDataFrame([("\t léa fund　 ",)], "s string")
    r = df.select(strip("s").alias("a"), fold("s").alias("b")).first()
    assert r["a"] == "léa fund"
    assert r["b"] == "LÉA FUND"


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("XS0000000001", dt.date(2024, 1, 31), None)], "isin string, d date, n string")
    r = df.select(surrogate_key("isin").alias("a"), surrogate_key("d", "isin").alias("b"),
                  surrogate_key("n").alias("c")).first()
    assert r["a"] == "2903fe895358e64a8b94aacc1cdb5402"
    assert r["b"] == "63e3d87a335ac7dd8d709d02fef05517"
    assert len(r["c"]) == 32


def test_calendar_rules(spark):
    days = [dt.date(2024, 4, 5), dt.date(2024, 4, 6), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 12, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(uk_fiscal_year("d"), fiscal_year_end("d"), period_cutoff("d"), date_key("d")).collect()
    assert [r[0] for r in rows[:2]] == ["2023/2024", "2024/2025"]
    assert [r[1] for r in rows[:2]] == [dt.date(2024, 4, 5), dt.date(2025, 4, 5)]
    assert [r[2] for r in rows[2:]] == [dt.date(2024, 2, 28), dt.date(2024, 3, 28), dt.date(2025, 1, 28)]
    assert rows[0][3] == 20240405


def _fund_names(count, seed):
    """Made-up fund names that share most of their words."""
    pick = random.Random(seed)
    words = (["Larkspur", "Quillon", "Índice"], ["Global", "UK", "Nordic Småbolag"], ["Equity", "Bond"], ["Fund", "Fd"], ["Acc", "Inc"])
    return sorted({" ".join([pick.choice(w) for w in words] + [chr(65 + pick.randrange(26)) * pick.randrange(4)]) for _ in range(count)})


def test_closest_equals_brute_force_and_scores_few_pairs(monkeypatch):
    names, others = [*_fund_names(150, 1), "", "Zzz 9999 Qqq", "x" * 200], [*_fund_names(150, 2), "x" * 199 + "y"]
    scored, score = [], TextPairs.score
    monkeypatch.setattr(TextPairs, "score", lambda self, i, j: scored.append(len(i)) or score(self, i, j))
    got = {(names[i], others[j]): round(s, 9) for i, j, s in zip(*closest(names, others, 0.7))}
    expected = {}
    for n in names:
        every = {o: round(brute_jaro_winkler(n, o), 9) for o in others}
        expected |= {(n, o): s for o, s in every.items() if s == max(every.values()) > 0.7}
    assert got == expected
    assert sum(scored) < len(names) * len(others) / 4


def test_closest_takes_the_best_of_the_first_met():
    names, others, pick = _fund_names(60, 4), _fund_names(60, 5), random.Random(6)
    spans = [[(since := pick.randrange(5), since + 1 + pick.randrange(4)) for _ in side] for side in (names, others)]
    got = {(i, j) for i, j, _ in zip(*closest(names, others, 0.9, *spans))}
    expected = set()
    for i, n in enumerate(names):
        near = [(max(spans[0][i][0], since), -score, j) for j, (o, (since, until)) in enumerate(zip(others, spans[1]))
                if max(spans[0][i][0], since) < min(spans[0][i][1], until) and (score := round(brute_jaro_winkler(n, o), 9)) > 0.9]
        expected |= {(i, j) for met, far, j in near if (met, far) == min(near)[:2]}
    assert got == expected and len({i for i, _ in got}) > 10


def test_links_join_what_all_close_pairs_join():
    names = _fund_names(200, 3)
    for left, right in ((names, names), (names[::2], names[1::2])):
        sets = {t: {t} for t in {*left, *right}}
        for a, b in ((min(a, b), max(a, b)) for a in left for b in right if a != b):
            if round(brute_jaro_winkler(a, b), 9) >= 0.95 and sets[a] is not sets[b]:
                sets[a] |= sets[b]
                for t in sets[b]:
                    sets[t] = sets[a]
        got = dict(linked(left, right, 0.95))
        assert {t: got.get(t, t) for t in sets} == {t: min(s) for t, s in sets.items()}
        assert 1 < len({min(s) for s in sets.values()}) < len(sets)
