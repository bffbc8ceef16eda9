"""Account values over time on small hand-computed cases. All accounts and amounts are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from ledgerweave.operators import statements, valuation

D = dt.date
CASH = ("source_table string, customer_id string, wrapper_id string, transfer_dt date, transfer_subtype_cd string, "
        "transfer_amount_gbp_num decimal(28,8)")
TRADES = ("source_table string, line_id bigint, customer_id string, wrapper_id string, transaction_dt date, asset_id string, "
          "quantity_held decimal(18,4), market_unit_price_gbp decimal(18,4), extended_transaction_amount_gbp_num decimal(28,8)")


def account(spark, cash, trades, quotes):
    ledger = spark.createDataFrame(cash, CASH)
    bought = spark.createDataFrame(trades, TRADES)
    facts = bought.selectExpr("*", "cast(date_format(transaction_dt, 'yyyyMMdd') as int) transaction_date_key",
                              "extended_transaction_amount_gbp_num transaction_amount_gbp")
    prices = spark.createDataFrame(quotes, "asset_id string, quotation_date_key int, market_unit_price_gbp decimal(18,4)")
    return ledger, valuation.cash_moves(ledger, bought), facts, prices


@pytest.mark.parametrize("table", ["platform_cash_lines", "workplace_lines"])
def test_money_already_invested_is_not_also_cash(spark, table):
    # 1,000 buys 10 units at 100; half a year later 1,200 buys 10 more at 120; they end at 132.
    trade_table = table.replace("cash", "trade")
    cash = [(table, "c", "w", D(2024, 1, 1), "NET CONTRIBUTION", Decimal(1000)),
            (table, "c", "w", D(2024, 7, 1), "NET CONTRIBUTION", Decimal(1200))]
    if table == "platform_cash_lines":  # only platforms list the cash side of a trade
        cash += [(t, c, w, d, "PURCHASE", -a) for t, c, w, d, _, a in cash]
    tiny = Decimal("0.00000001")
    cash.append((table, "c", "w", D(2024, 3, 5), "DIVIDEND", tiny))
    trades = [(trade_table, 1, "c", "w", D(2024, 1, 1), "a", Decimal(10), Decimal(100), Decimal(1000)),
              (trade_table, 2, "c", "w", D(2024, 7, 1), "a", Decimal(10), Decimal(120), Decimal(1200))]
    case = account(spark, cash, trades, [("a", 20240701, Decimal(120)), ("a", 20241231, Decimal(132)), ("a", 20240702, None)])
    r = valuation.time_weighted_return(*case, D(2024, 12, 31)).first()
    assert (r["periods"], r["twr"]) == (2, pytest.approx(0.32))
    months = {m["month_end"]: m for m in valuation.monthly_report(*case, D(2024, 12, 30)).collect()}
    assert len(months) == 12 and D(2024, 12, 30) in months
    assert months[D(2024, 2, 29)]["closing_value"] == 1000 and months[D(2024, 2, 29)]["gain"] == 0
    july = months[D(2024, 7, 31)]
    assert (july["opening_value"], july["money_in"], july["gain"], july["closing_value"]) == (1000 + tiny, 1200, 200, 2400 + tiny)
    assert months[D(2024, 3, 31)]["gain"] == months[D(2024, 3, 31)]["income"] == tiny


def test_holdings_at_month_ends(spark):
    trades = [("platform_trade_lines", 1, "c", "w", D(2024, 1, 31), "a", Decimal(2), Decimal(5), Decimal(10)),
              ("platform_trade_lines", 2, "c", "w", D(2024, 1, 31), "a", Decimal(1), Decimal(6), Decimal(6)),
              ("platform_trade_lines", 3, "c", "w", D(2024, 4, 2), "a", Decimal(-3), Decimal(9), Decimal(-27)),
              ("platform_trade_lines", 4, "c", "w", D(2024, 4, 2), None, Decimal(1), Decimal(1), Decimal(1))]
    _, _, facts, quotes = account(spark, [], trades, [("a", 20240315, Decimal(7))])
    got = [(r["month_end"], r["units"], r["price"], r["price_date"], r["price_source"], r["value"])
           for r in valuation.holdings_history(facts, quotes, D(2024, 5, 30)).orderBy("month_end").collect()]
    assert got == [(D(2024, 1, 31), 3, 6, D(2024, 1, 31), "TRADE", 18), (D(2024, 2, 29), 3, 6, D(2024, 1, 31), "TRADE", 18),
                   (D(2024, 3, 31), 3, 7, D(2024, 3, 15), "QUOTE", 21)]


def counted(df):
    """The same rows, and how often one of them was worked out."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row
    return df.sparkSession.createDataFrame(df.rdd.map(read), df.schema), reads


def test_trades_are_read_once_for_all_holdings(spark):
    trades = [("platform_trade_lines", i, "c", "w", D(2024, i, 1), "a", Decimal(1), Decimal(5), Decimal(5)) for i in (1, 2, 4)]
    _, _, facts, quotes = account(spark, [], trades, [("b", 20240315, Decimal(7))])
    facts, reads = counted(facts)
    days = spark.createDataFrame([("c", "w", D(2023, 12, 31)), ("c", "w", D(2024, 2, 1)), ("c", "w", D(2024, 5, 1))],
                                 "customer_id string, wrapper_id string, d date")
    got = valuation.holdings_at(days, facts, quotes).orderBy("d").collect()
    assert [(r["d"], r["units"], r["value"]) for r in got] == [(D(2024, 2, 1), 2, 10), (D(2024, 5, 1), 3, 15)]
    assert reads.value == len(trades)


def test_monthly_report_reads_trades_for_their_start_and_for_the_holdings(spark):
    trades = [("platform_trade_lines", i, "c", "w", D(2024, i, 1), "a", Decimal(1), Decimal(5), Decimal(5)) for i in (1, 2, 4)]
    ledger, moves, facts, quotes = account(spark, [], trades, [])
    facts, reads = counted(facts)
    got = valuation.monthly_report(ledger, moves, facts, quotes, D(2024, 4, 30)).orderBy("month_end").collect()
    assert [r["closing_value"] for r in got] == [5, 10, 10, 15]
    assert reads.value == 2 * len(trades)


def test_gains_at_average_cost(spark):
    def t(i, wrapper, day, units, amount):
        return ("platform_trade_lines", i, "c", wrapper, day, "a", units and Decimal(units), None, amount and Decimal(amount))
    trades = [t(1, "taxed", D(2024, 1, 1), 10, 100), t(2, "taxed too", D(2024, 2, 1), 10, 300), t(3, "free", D(2024, 2, 1), 99, 1),
              t(4, "taxed", D(2024, 4, 5), -5, -150),                                     # costs 5 of 20 units that cost 400
              t(5, "taxed", D(2024, 4, 6), -20, -600), t(6, "taxed", D(2024, 4, 6), 1, 20),  # sells 4 more than there are
              t(7, "taxed", D(2024, 5, 1), -1, -9), t(8, "taxed", D(2024, 5, 2), None, None)]
    _, _, facts, _ = account(spark, [], trades, [])
    kinds = spark.createDataFrame([("taxed", "CAPITAL TAX"), ("taxed too", "CAPITAL TAX"), ("free", "TAX FREE")],
                                  "wrapper_id string, uk_tax_regime string")
    got = {r["uk_fiscal_year"]: (r["units_sold"], r["proceeds"], r["cost"], r["gain"])
           for r in valuation.taxable_gains(facts, kinds).collect()}
    assert got == {"2023/2024": (5, 150, 100.0, 50.0), "2024/2025": (21, 609, 320.0, 289.0)}


def test_statement_changes(spark):
    files = [(1, "LOADED", 7, "s.csv", 1), (2, "LOADED", 7, "s.csv", 2), (3, "REJECTED", 7, "s.csv", 3),
             (4, "LOADED", 7, "s.csv", 4), (5, "LOADED", 8, "s.csv", 5)]
    status = spark.createDataFrame(files, "file_id bigint, status string, account_id bigint, file_name string, landed_at int")
    lines = [(1, 1, "a"), (1, 1, "a"), (1, 5, "b"), (2, 1, "a"), (2, 5, "b"), (2, 5, "new"), (2, 6, "late"), (3, 1, "x"), (5, 1, "y")]
    values = spark.createDataFrame([(f, D(2024, 1, d), v) for f, d, v in lines], "file_id bigint, dated date, line string")
    changes = statements.line_changes(status.where("status = 'LOADED'"), values)
    got = sorted(tuple(r) for r in statements.change_report(changes).collect())
    assert got == [(2, 1, 7, "s.csv", 2, 2, 1, 1), (4, 2, 7, "s.csv", 0, 0, 0, 4)]
    assert {(r["file_id"], r["line"], r["times"]) for r in statements.dropped_lines(changes).collect()} == \
        {(2, "a", 1), (4, "a", 1), (4, "b", 1), (4, "new", 1), (4, "late", 1)}


def test_line_values_name_the_file_without_reading_lines_again(spark):
    lines = spark.createDataFrame([(1, 7, " a ", "x"), (2, 8, "b", "y")], "line_id long, file_id long, details string, customer_email_txt string")
    stage = lambda rows: rows.select("line_id", F.lit("2024-01-01").alias("transfer_dt"), "customer_email_txt", F.trim("details").alias("details"))
    got = statements.line_values(lines, stage)
    assert sorted(map(tuple, got.select("file_id", "line").collect())) == [
        (7, '{"transfer_dt":"2024-01-01","details":"a"}'), (8, '{"transfer_dt":"2024-01-01","details":"b"}')]
