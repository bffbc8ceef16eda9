"""Portfolio analytics on small hand-computed cases."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from ledgerweave.operators import analytics

D = dt.date


@pytest.fixture(scope="module")
def case(spark):
    # One made-up account: 1,000 paid in and invested at 100, another 1,000 at 120, valued at 132.
    cash = spark.createDataFrame([
        ("c", "w", D(2024, 1, 1), "NET CONTRIBUTION", Decimal("1000")),
        ("c", "w", D(2024, 1, 1), "PURCHASE", Decimal("-1000")),
        ("c", "w", D(2024, 7, 1), "NET CONTRIBUTION", Decimal("1000")),
        ("c", "w", D(2024, 7, 1), "PURCHASE", Decimal("-1000")),
    ], "customer_id string, wrapper_id string, transfer_dt date, transfer_subtype_cd string, "
       "transfer_amount_gbp_num decimal(28,8)")
    trades = spark.createDataFrame([
        (1, 20240101, "c", "w", "a", Decimal("10"), Decimal("100")),
        (2, 20240701, "c", "w", "a", Decimal("8.3333"), Decimal("120")),
    ], "line_id bigint, transaction_date_key int, customer_id string, wrapper_id string, asset_id string, "
       "quantity_held decimal(18,4), market_unit_price_gbp decimal(18,4)")
    quotes = spark.createDataFrame([
        ("a", 20240101, Decimal("100")), ("a", 20240701, Decimal("120")), ("a", 20241231, Decimal("132")),
    ], "asset_id string, quotation_date_key int, market_unit_price_gbp decimal(18,4)")
    return cash, trades, quotes


def test_asof_valuation(case):
    _, trades, quotes = case
    r = analytics.asof_valuation(trades, quotes, D(2024, 12, 31)).first()
    assert r["units"] == Decimal("18.3333") and r["price"] == Decimal("132") and r["price_source"] == "QUOTE"
    assert r["value"] == Decimal("2419.99560000")
    early = analytics.asof_valuation(trades, quotes.limit(0), D(2024, 8, 1)).first()
    assert early["price_source"] == "TRADE" and early["price"] == Decimal("120")


def test_smallest_root():
    # 1,000 in a year ago, 1,100 back now: 10% a year.
    assert analytics.smallest_root(np.array([1.0, 0.0]), np.array([-1000.0, 1100.0])) == pytest.approx(0.1, abs=1e-9)
    assert analytics.smallest_root(np.array([1.0]), np.array([-5.0])) is None


def test_running_balance(spark):
    fct = spark.createDataFrame([
        (1, 20240101, "c", "w", Decimal("10")), (2, 20240101, "c", "w", None), (3, 20240105, "c", "w", Decimal("-3")),
        (4, 20240106, "c", "w", None),
    ], "line_id bigint, transfer_date_key int, customer_id string, wrapper_id string, transfer_amount_gbp decimal(28,8)")
    rows = [(r["transfer_date_key"], r["day_amount"], r["running_balance"])
            for r in analytics.running_balance(fct).orderBy("transfer_date_key").collect()]
    assert rows == [(20240101, Decimal("10"), Decimal("10")), (20240105, Decimal("-3"), Decimal("7")),
                    (20240106, Decimal("0"), Decimal("7"))]


def test_smallest_root_near_the_ends_and_of_close_roots():
    assert analytics.smallest_root(np.array([1.0, 0.0]), np.array([-100.0, 2.0])) == pytest.approx(-0.98, abs=1e-9)
    # (u - 1.1)(u - 1.1001) has two roots that lie closer than any practical grid.
    close = analytics.smallest_root(np.array([2.0, 1.0, 0.0]), np.array([1.0, -2.2001, 1.1 * 1.1001]))
    assert close == pytest.approx(0.1, abs=1e-6)


def test_contributions_count_and_withdrawals_do_not(spark):
    rows = [("c", "isa", "NET CONTRIBUTION", "2024-04-05", 100.0), ("c", "isa", "NET CONTRIBUTION", "2024-04-06", None),
            ("c", "isa", "PAYMENT", "2022-05-01", -5.0), ("c", "gia", "NET CONTRIBUTION", "2024-04-06", 7.0)]
    cash = spark.createDataFrame(rows, "customer_id string, wrapper_key string, transfer_subtype_cd string, d string, a double") \
        .selectExpr("customer_id", "wrapper_key", "transfer_subtype_cd", "date(d) transfer_dt",
                    "cast(a as decimal(18,4)) transfer_amount_gbp_num")
    kinds = spark.createDataFrame([("isa", "ISA"), ("gia", "GENERAL")], "wrapper_key string, wrapper_type_cd string")
    got = {r[1]: tuple(map(float, r[2:])) for r in analytics.tax_year_contributions(cash, kinds).collect()}
    assert got == {"2023/2024": (100.0, 19900.0), "2024/2025": (0.0, 20000.0)}


def test_money_weighted_return_of_many_accounts(spark):
    # Made-up accounts: 100 paid in a year before, in one or two lines, worth 100 + n now; one has no flow and no value.
    day, on = D(2023, 12, 31), D(2024, 12, 30)
    paid = [(f"c{n}", "w", day, "NET CONTRIBUTION", Decimal(part)) for n in range(20) for part in ([100] if n % 2 else [60, 40])]
    cash = spark.createDataFrame(paid + [("unknown", None, day, "PAYMENT", None), ("c0", "w", day, "DIVIDEND", Decimal(9))],
                                 "customer_id string, wrapper_id string, transfer_dt date, transfer_subtype_cd string, "
                                 "transfer_amount_gbp_num decimal(28,8)")
    value = spark.createDataFrame([(f"c{n}", "w", Decimal(100 + n)) for n in range(20)],
                                  "customer_id string, wrapper_id string, value decimal(38,8)")
    got = {r.customer_id: (r.flows, r.irr) for r in analytics.money_weighted_return(cash, value, on).collect()}
    assert got.pop("unknown") == (1, None)
    assert got == {f"c{n}": (2 if n % 2 else 3, pytest.approx(n / 100, abs=1e-9)) for n in range(20)}
