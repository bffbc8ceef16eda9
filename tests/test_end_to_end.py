"""The whole build on a small invented landing, with hand-computed expectations."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerweave import formats as fm
from ledgerweave.functions.keys import surrogate_key
from ledgerweave.plans import publish
from ledgerweave.plans.build import Build, Params

from .landed_case import build_landed


@pytest.fixture(scope="module")
def build(spark):
    return Build(build_landed(spark), Params(house_prefix="ACME "))


def isin_key(spark, isin):
    return spark.createDataFrame([(isin,)], "i string").select(surrogate_key("i")).first()[0]


def test_load_report(build):
    rep = {r["file_id"]: r for r in build.load_report().collect()}
    assert rep[207]["status"] == "REJECTED" and rep[207]["reason"] == "DATE"
    assert rep[205]["rows_guarded"] == 1 and rep[205]["rows_loaded"] == 3
    assert rep[101]["status"] == "LOADED" and rep[101]["rows_guarded"] == 1
    assert rep[203]["rows_in"] == 2  # the replayed line counts once


def test_contract_check_header_with_byte_order_mark(build):
    rows = {r["file_id"]: r for r in build.contract_check().collect()}
    assert rows[101]["status"] == "PASS" and rows[101]["contract"] == "assets"
    assert rows[205]["contract"] == "platform cash"


def test_current_statement_skips_rejected_file(build):
    cur = {(r["account_id"], r["file_name"]): r["file_id"] for r in build.current_statements().collect()}
    assert cur[(3, "platform_isa_transactions_statement.csv")] == 203


def test_daily_totals_match_hand_computed(spark, build):
    a = {i: isin_key(spark, f"XS000000000{i}") for i in range(1, 5)}
    w = {k: spark.createDataFrame([(k,)], "k string").select(surrogate_key("k")).first()[0]
         for k in ("PLAN", "WORK", "ISA", "SIPP")}
    got = {(r["transaction_date_key"], r["wrapper_id"], r["asset_id"]): (r["total_quantity_held"], r["daily_amount_gbp"])
           for r in build.daily_totals().collect()}
    expected = {
        (20240110, w["ISA"], a[1]): ("4.95", "990"),
        (20240115, w["PLAN"], a[3]): ("2", "300"),
        (20240128, w["WORK"], a[4]): ("320", "800"),
        (20240405, w["WORK"], a[4]): ("-50", "-130"),
        (20240405, w["WORK"], a[2]): ("1.3", "130"),
        (20240406, w["SIPP"], a[2]): ("10", "1000"),
        (20240406, w["SIPP"], None): ("1", "5"),
        (20240407, w["SIPP"], a[1]): ("0", "0"),
    }
    assert set(got) == set(expected)
    for k, (q, m) in expected.items():
        assert got[k] == (Decimal(q), Decimal(m)), k


def test_name_scores(build):
    m = {r["asset_local_name_txt"]: round(r["match_score"], 6) for r in build.best_match().collect()}
    assert m["ACME GLOBAL EQUITY INDEX FUND ACC"] == 0.975758
    assert m["ACME JAPAN EQUITY INDEX FUND"] == 0.870279
    assert "ACME ZZZ 9999 QQQ 8888" not in m
    assert m["BOREALIS HOLDINGS"] == 1.0


def test_cash_ledger_rows(build):
    rows = sorted((r["wrapper_key"], r["transfer_subtype_cd"], r["transfer_amount_gbp_num"])
                  for r in build.cash_ledger().collect())
    assert len(rows) == 14
    expected = sorted([
        ("PLAN", "NET CONTRIBUTION", Decimal("300")), ("PLAN", "DIVIDEND", Decimal("1.91265")),
        ("WORK", "EMPLOYER CONTRIBUTION", Decimal("300")), ("WORK", "NET CONTRIBUTION", Decimal("100")),
        ("WORK", "EMPLOYER CONTRIBUTION", Decimal("300")), ("WORK", "NET CONTRIBUTION", Decimal("100")),
        ("WORK", "SWITCH OUT", Decimal("-130")), ("WORK", "SWITCH IN", Decimal("130")),
        ("ISA", "NET CONTRIBUTION", Decimal("1000")), ("ISA", "PURCHASE", Decimal("-1000")),
        ("ISA", "ACCOUNT FEE", Decimal("-0.1")),
        ("SIPP", "NET CONTRIBUTION", Decimal("800")), ("SIPP", "TAX RELIEF", Decimal("200")),
        ("SIPP", "CASH ACCOUNT INTEREST", Decimal("-0.1")),
    ])
    assert rows == expected


def test_invariants(build):
    feeds = build.share_plan_trades().count() + build.workplace_trades().count() + build.platform_trades().count()
    assert build.trade_ledger().count() == feeds == 10
    assert build.resolve_assets().count() == feeds
    fact = build.fct_transactions().agg(F.sum("transaction_amount_gbp")).first()[0]
    totals = build.daily_totals().agg(F.sum("daily_amount_gbp")).first()[0]
    assert fact == totals


def test_staged_masters_fold_and_dedupe(build):
    assets = {r["isin"]: r for r in build.stage_assets().collect()}
    assert assets["XS0000000001"]["asset_class_cd"] == "FUND"
    assert build.stage_customers().count() == 1
    assert build.bronze(fm.CUSTOMERS).count() == 2


def test_published_tables_answer_sql(spark, build, monkeypatch):
    folder = f"{spark.sparkContext.getCheckpointDir()}/layers"
    for _ in range(2):
        counts = {(r.layer, r.table_name): (r.kind, r.row_count) for r in publish.publish(build, folder).collect()}
    assert len(counts) == 33 and counts["staging", "stage_customers"] == ("VIEW", 1) and counts["intermediate", "trade_ledger"] == ("TABLE", 10)
    total = "SELECT sum(daily_amount_gbp) AS s FROM marts.fct_transaction_total"
    before = spark.sql(total).first()["s"]
    assert before == build.fct_transactions().agg(F.sum("transaction_amount_gbp")).first()[0]
    monkeypatch.setattr(publish.quality, "blocking_failures", lambda report: report)  # every check fails
    with pytest.raises(publish.QualityGateError):
        publish.publish(build, folder)
    assert spark.sql(total).first()["s"] == before and spark.sql("SHOW TABLES IN marts").where("not isTemporary").count() == 10
