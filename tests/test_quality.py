"""Data-quality checks find planted violations, and nulls fail only the null check."""

from collections import Counter

import pytest

from ledgerweave import jobs
from ledgerweave.operators import quality
from ledgerweave.operators.quality import Check
from ledgerweave.plans.build import Build
from ledgerweave.sources.landed import LANDED_TABLES

from .landed_case import build_landed


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([(1, "A", "X"), (1, "B", "X"), (2, "Z", "Y"), (None, None, None), (None, "A", "X"), (3, "Z", None)],
                                 "id int, code string, system string")


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame([("A", "X"), ("B", "Y"), (None, "X")], "code string, system string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_not_null(orders):
    assert rows(quality.check_not_null({"orders": orders})) == [
        ("orders", "code", 1), ("orders", "id", 2), ("orders", "system", 2)]


def test_unique(orders):
    assert rows(quality.check_unique([("orders", orders, "id")])) == [("orders", "id", "1", 2)]


def test_unique_combination_groups_nulls(orders):
    doubled = orders.union(orders.where("code is null"))
    assert rows(quality.check_unique_combination([("orders", doubled, ["code", "system"])])) == [
        ("orders", ["A", "X"], 2), ("orders", [None, None], 2)]


def test_accepted_values(orders):
    assert rows(quality.check_accepted_values([("orders", orders, "code", ["A", "B"])])) == [("orders", "code", "Z", 2)]


def test_relationship(orders, known):
    assert rows(quality.check_relationship([("orders", orders, "code", known, "code")])) == [("orders", "code", "Z", 2)]


def test_composite_relationship(orders, known):
    keys = ["code", "system"]
    assert rows(quality.check_composite_relationship([("orders", orders, keys, known, keys)])) == [
        ("orders", "B", "X", 1), ("orders", "Z", "Y", 1)]


def test_report_lists_every_check(orders, known):
    suite = [Check("orders", "not_null", ("id",), "warn"), Check("orders", "unique", ("id",)),
             Check("orders", "unique", ("id", "code")), Check("orders", "accepted_values", ("code",), "warn", ("A", "B", "Z")),
             Check("orders", "relationship", ("code", "system"), "error", (), "known", ("code", "system"))]
    assert rows(quality.quality_report({"orders": orders, "known": known}, suite)) == [
        ("orders", "accepted_values", "code", "warn", 0, "PASS"),
        ("orders", "not_null", "id", "warn", 2, "WARN"),
        ("orders", "relationship", "code,system", "error", 2, "ERROR"),
        ("orders", "unique", "id", "error", 1, "ERROR"),
        ("orders", "unique", "id,code", "error", 0, "PASS")]


def test_counts_taken_while_writing_equal_those_of_a_scan(spark, orders):
    suite = [Check("orders", "not_null", (c,), "warn") for c in orders.columns] \
        + [Check("orders", "accepted_values", ("code",), "warn", ("A", "B")), Check("orders", "unique", ("id",))]
    tally = quality.Tally()
    written = tally.watch(orders.repartition(3), suite[:4]).union(tally.watch(orders.limit(0), [
        Check("none", "not_null", ("id",))])).checkpoint()
    counted = tally.failures()
    assert counted == {("orders", "not_null", "id"): 2, ("orders", "not_null", "code"): 1, ("orders", "not_null", "system"): 2,
                       ("orders", "accepted_values", "code"): 2, ("none", "not_null", "id"): 0}
    tables = {"orders": written}
    assert rows(quality.quality_report(tables, suite, counted)) == rows(quality.quality_report(tables, suite))
    # A counted table is not looked at again: other rows in its place do not change the report.
    assert rows(quality.quality_report({"orders": written.limit(0)}, suite[:4], counted)) == rows(quality.quality_report(tables, suite[:4]))


def test_companies_are_checked_without_writing_the_ledgers(spark, tmp_path):
    landed = build_landed(spark)
    for name in LANDED_TABLES:
        landed.table(name).where("company_number_key is null or company_number_key <> '00000002'" if name == "providers" else "true") \
            .write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.check_composite_relationship(spark, str(tmp_path))
    # Read from the landed lines, not from a stored copy of either ledger.
    assert {"platform_trade_lines", "platform_cash_lines"} <= {f.split("/")[-2].removesuffix(".parquet") for f in found.inputFiles()}
    build = Build(landed)
    companies = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/providers.parquet")
                 .selectExpr("upper(trim(company_number_key))", "upper(trim(company_number_system_cd))").collect()}
    counts = Counter((table, r[0], r[1]) for table in ("trade_ledger", "cash_ledger")
                     for r in getattr(build, table)().select("company_number_key", "company_number_system_cd").collect()
                     if None not in tuple(r) and tuple(r) not in companies)
    assert counts and {tuple(r)[:3]: r[3] for r in found.collect()} == counts
