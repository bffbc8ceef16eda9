"""Portfolio analytics over the published facts: balances, holdings, valuation, returns,
period and tax-year totals, fees, price gaps and approximate summaries.

Window functions run only after the data is pre-aggregated to one row per group and day, so
a window partition holds at most one row per calendar day whatever the trade volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import period_cutoff, uk_fiscal_year

TOTAL = "decimal(38,8)"
WIDE = "decimal(28,8)"
# Cash subtypes that move money into an account from outside, and the one that takes it out.
MONEY_IN = ("NET CONTRIBUTION", "EMPLOYER CONTRIBUTION", "TAX RELIEF", "TRANSFER IN")
MONEY_OUT = ("PAYMENT",)
# Subtypes counted as contributions when projecting forward.
CONTRIBUTIONS = ("NET CONTRIBUTION", "EMPLOYER CONTRIBUTION", "TAX RELIEF")
# Annual subscription allowance of an ISA, in pounds.
ISA_ALLOWANCE = 20000


def key_to_date(c: str) -> F.Column:
    return F.to_date(F.col(c).cast("string"), "yyyyMMdd")


def running_balance(fct_cash: DataFrame) -> DataFrame:
    """Day amount and running cash balance per (customer, account kind, day)."""
    daily = fct_cash.groupBy("customer_id", "wrapper_id", "transfer_date_key").agg(
        F.coalesce(F.sum(F.col("transfer_amount_gbp").cast(WIDE)), F.lit(0)).cast(TOTAL).alias("day_amount"))
    w = Window.partitionBy("customer_id", "wrapper_id").orderBy("transfer_date_key") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_balance", F.sum("day_amount").over(w).cast(TOTAL))


def holdings(daily_totals: DataFrame) -> DataFrame:
    """Units held per (customer, account kind, asset) after each trading day."""
    w = Window.partitionBy("customer_id", "wrapper_id", "asset_id").orderBy("transaction_date_key") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_totals.select(
        "customer_id", "wrapper_id", "asset_id", "transaction_date_key",
        F.sum(F.coalesce(F.col("total_quantity_held"), F.lit(0)).cast(WIDE)).over(w).cast(TOTAL).alias("units_held"))


def asof_valuation(fct_transactions: DataFrame, fct_quotes: DataFrame, on: dt.date) -> DataFrame:
    """Units held at ``on`` valued at the latest quote on or before it, else the last trade price.

    Both the unit totals and the latest prices are aggregates (max over a (date, price)
    struct), joined on asset: no per-row as-of search.
    """
    v = int(on.strftime("%Y%m%d"))
    trades = fct_transactions.where(F.col("asset_id").isNotNull() & (F.col("transaction_date_key") <= v))
    groups = trades.groupBy("customer_id", "wrapper_id", "asset_id").agg(
        F.sum(F.col("quantity_held").cast(WIDE)).cast(TOTAL).alias("units"),
        F.max(F.when(F.col("market_unit_price_gbp").isNotNull(),
                     F.struct("transaction_date_key", "line_id", "market_unit_price_gbp"))).alias("last_trade"))
    groups = groups.where(F.col("units") != 0)
    quotes = fct_quotes.where((F.col("quotation_date_key") <= v) & F.col("market_unit_price_gbp").isNotNull()) \
        .groupBy("asset_id").agg(F.max(F.struct("quotation_date_key", "market_unit_price_gbp")).alias("q"))
    j = groups.join(quotes, "asset_id", "left")
    has_quote = F.col("q").isNotNull()
    price = F.when(has_quote, F.col("q.market_unit_price_gbp")).otherwise(F.col("last_trade.market_unit_price_gbp"))
    pdate = F.when(has_quote, F.col("q.quotation_date_key")).otherwise(F.col("last_trade.transaction_date_key"))
    out = j.select(
        "customer_id", "wrapper_id", "asset_id", "units",
        price.cast("decimal(18,4)").alias("price"),
        F.to_date(pdate.cast("string"), "yyyyMMdd").alias("price_date"),
        F.when(has_quote, F.lit("QUOTE")).when(F.col("last_trade").isNotNull(), F.lit("TRADE")).alias("price_source"),
    )
    # units have at most 4 decimals (sums of decimal(18,4)); decimal(19,4) x decimal(18,4) is an
    # exact decimal(38,8).
    return out.withColumn("value", (F.col("units").cast("decimal(19,4)") * F.col("price")).cast(TOTAL))


def principal_vs_value(cash_ledger: DataFrame, fct_cash: DataFrame, valuation: DataFrame,
                       on: dt.date) -> DataFrame:
    """Money put in (contributions and transfers in, less payments out) against current value."""
    flows = cash_ledger.where((F.col("transfer_dt") <= F.lit(on))
                              & F.col("transfer_subtype_cd").isin(*MONEY_IN, *MONEY_OUT))
    principal = flows.groupBy("customer_id", "wrapper_id").agg(
        F.sum(F.col("transfer_amount_gbp_num").cast(WIDE)).alias("principal"))
    value = valuation.groupBy("customer_id", "wrapper_id").agg(F.sum("value").alias("value"))
    groups = fct_cash.select("customer_id", "wrapper_id").unionByName(
        valuation.select("customer_id", "wrapper_id")).distinct()
    j = groups.join(principal, ["customer_id", "wrapper_id"], "left").join(value, ["customer_id", "wrapper_id"], "left")
    # The difference of two decimals of full precision would lose a decimal place.
    p, val = (F.coalesce(F.col(c), F.lit(0)).cast(WIDE) for c in ("principal", "value"))
    return j.select("customer_id", "wrapper_id", p.cast(TOTAL).alias("principal"), val.cast(TOTAL).alias("value"),
                    (val - p).cast(TOTAL).alias("gain"))


def contribution_projection(pvv: DataFrame, cash_ledger: DataFrame, on: dt.date,
                            growth: float = 0.05, years: int = 30) -> DataFrame:
    """Value projected n years ahead from current value and the last year's monthly contributions:
    V0 (1+i)^k + c ((1+i)^k - 1) / i with i the monthly rate and k = 12 n."""
    try:
        start = on.replace(year=on.year - 1)
    except ValueError:
        start = on.replace(year=on.year - 1, day=28)
    recent = cash_ledger.where((F.col("transfer_dt") > F.lit(start)) & (F.col("transfer_dt") <= F.lit(on))
                               & F.col("transfer_subtype_cd").isin(*CONTRIBUTIONS)) \
        .groupBy("customer_id", "wrapper_id").agg(F.sum("transfer_amount_gbp_num").cast("double").alias("yearly"))
    j = pvv.select("customer_id", "wrapper_id", F.col("value").cast("double").alias("v0")) \
        .join(recent, ["customer_id", "wrapper_id"], "left")
    i = (1.0 + growth) ** (1.0 / 12.0) - 1.0
    n = F.explode(F.sequence(F.lit(1), F.lit(years))).alias("year_n")
    g = j.select("customer_id", "wrapper_id", "v0",
                 (F.coalesce(F.col("yearly"), F.lit(0.0)) / 12.0).alias("c"), n)
    growth_k = F.pow(F.lit(1.0 + i), F.col("year_n") * 12)
    annuity = (growth_k - 1.0) / F.lit(i) if i != 0 else F.col("year_n") * 12.0
    return g.select("customer_id", "wrapper_id", F.col("year_n").cast("int").alias("year_n"),
                    (F.col("v0") * growth_k + F.col("c") * annuity).alias("projected_value"))


_IRR_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("wrapper_id", T.StringType()),
    T.StructField("irr", T.DoubleType()),
])
IRR_LOW, IRR_HIGH = -0.99, 10.0


def smallest_root(t: np.ndarray, f: np.ndarray, lo: float = IRR_LOW, hi: float = IRR_HIGH) -> float | None:
    """Smallest x in (lo, hi) with sum f (1+x)^t = 0, for t >= 0.

    The sums of the positive and of the negative flows both rise with x. Their values at the
    ends of an interval therefore bound the total inside it, and an interval is only left out
    when these bounds exclude zero. The leftmost interval that remains is halved until it is a point.
    """
    if not ((f > 0).any() and (f < 0).any()):
        return None
    gains, losses = np.where(f > 0, f, 0.0), np.where(f < 0, -f, 0.0)

    def sums(u: float) -> tuple[float, float]:
        p = np.power(u, t)
        return float(p @ gains), float(p @ losses)

    left = [(1.0 + lo, 1.0 + hi, sums(1.0 + lo), sums(1.0 + hi))]
    while left:
        a, b, low, high = left.pop()
        if low[0] > high[1] or high[0] < low[1]:
            continue
        m = 0.5 * (a + b)
        if b - a <= 1e-14 * b or m in (a, b):
            return m - 1.0
        middle = sums(m)
        left += [(m, b, middle, high), (a, m, low, middle)]
    return None


def money_weighted_return(cash_ledger: DataFrame, valuation: DataFrame, on: dt.date) -> DataFrame:
    """Annualised internal rate of return per (customer, account kind) from dated flows.

    Flows are first summed per account and day, so an account is one row with at most one flow per
    calendar day, no matter how many cash lines it has. Many accounts are solved per Arrow batch.
    """
    amount = F.col("transfer_amount_gbp_num").cast("double")
    flows = cash_ledger.where((F.col("transfer_dt") <= F.lit(on))
                              & F.col("transfer_subtype_cd").isin(*MONEY_IN, *MONEY_OUT)) \
        .select("customer_id", "wrapper_id", "transfer_dt", (-amount).alias("flow"))
    value = valuation.groupBy("customer_id", "wrapper_id").agg(F.sum("value").cast("double").alias("flow"),
                                                               F.lit(1).alias("n"))
    counts = flows.groupBy("customer_id", "wrapper_id").agg(F.count(F.lit(1)).alias("n")) \
        .unionByName(value.select("customer_id", "wrapper_id", "n")) \
        .groupBy("customer_id", "wrapper_id").agg(F.sum("n").cast("long").alias("flows"))
    daily = flows.where(F.col("flow").isNotNull()).groupBy("customer_id", "wrapper_id", "transfer_dt") \
        .agg(F.sum("flow").alias("flow")) \
        .unionByName(value.select("customer_id", "wrapper_id", F.lit(on).alias("transfer_dt"), "flow")) \
        .select("customer_id", "wrapper_id",
                (F.datediff(F.lit(on), F.col("transfer_dt")) / 365.0).alias("t"), "flow")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for accounts in batches:
            rates = [smallest_root(np.asarray(t, float), np.asarray(flow, float)) for t, flow in zip(accounts["t"], accounts["flow"])]
            yield accounts[["customer_id", "wrapper_id"]].assign(irr=pd.Series(rates, accounts.index, float))

    by_day = F.sort_array(F.collect_list(F.struct("t", "flow")))
    irr = daily.groupBy("customer_id", "wrapper_id", "t").agg(F.sum("flow").alias("flow")) \
        .groupBy("customer_id", "wrapper_id").agg(by_day.alias("d")) \
        .select("customer_id", "wrapper_id", "d.t", "d.flow").mapInPandas(solve, _IRR_SCHEMA)
    return counts.join(irr, ["customer_id", "wrapper_id"], "left") \
        .select("customer_id", "wrapper_id", "flows", "irr")


def cutoff_period_totals(fct_transactions: DataFrame, cutoff_day: int = 28) -> DataFrame:
    """Units and amounts per statement period ending on the cut-off day."""
    d = key_to_date("transaction_date_key")
    return fct_transactions.groupBy(period_cutoff(d, cutoff_day).alias("period_end"),
                                    "customer_id", "wrapper_id", "asset_id").agg(
        F.sum(F.col("quantity_held").cast(WIDE)).cast(TOTAL).alias("quantity"),
        F.sum(F.col("transaction_amount_gbp").cast(WIDE)).cast(TOTAL).alias("amount_gbp"))


def cash_balance_reconciliation(cash_lines: DataFrame) -> DataFrame:
    """Dated cash lines whose stated balance is not the previous stated balance plus the amount.

    ``cash_lines`` are the bronze lines of current files (line_no carried). The previous line is
    found with ``lag`` over one statement file in line order; one file is one account's history.
    """
    w = Window.partitionBy("file_id").orderBy("line_no", "line_id")
    prev = F.lag("account_balance_gbp_num").over(w)
    first = F.row_number().over(w) == 1
    x = cash_lines.select("file_id", "line_no", prev.alias("previous_balance"),
                          F.col("transfer_amount_gbp_num").alias("amount"),
                          F.col("account_balance_gbp_num").alias("stated_balance"), first.alias("_first"))
    expected = F.col("previous_balance") + F.col("amount")
    diff = (F.col("stated_balance") - expected).cast("decimal(18,4)")
    bad = F.col("previous_balance").isNull() | F.col("amount").isNull() | F.col("stated_balance").isNull() \
        | (diff != 0)
    return x.where(~F.col("_first") & bad).select(
        "file_id", "line_no", "previous_balance", "amount", "stated_balance", diff.alias("difference"))


def dividend_income(cash_ledger: DataFrame) -> DataFrame:
    """Dividend cash per (customer, account kind, UK tax year)."""
    d = cash_ledger.where(F.col("transfer_subtype_cd") == "DIVIDEND")
    return d.groupBy("customer_id", "wrapper_id", uk_fiscal_year("transfer_dt").alias("uk_fiscal_year")).agg(
        F.sum(F.col("transfer_amount_gbp_num").cast(WIDE)).cast(TOTAL).alias("dividends"),
        F.count(F.lit(1)).alias("payments"))


def fee_totals(cash_ledger: DataFrame) -> DataFrame:
    """Account fees per (customer, provider, account kind, calendar year)."""
    d = cash_ledger.where(F.col("transfer_subtype_cd") == "ACCOUNT FEE")
    return d.groupBy("customer_id", "company_id", "wrapper_id", F.year("transfer_dt").alias("year")).agg(
        F.sum(F.col("transfer_amount_gbp_num").cast(WIDE)).cast(TOTAL).alias("fees_gbp"),
        F.count(F.lit(1)).alias("fee_rows"))


def price_gaps(fct_quotes: DataFrame, max_days: int = 7) -> DataFrame:
    """Consecutive distinct quote dates of an asset more than ``max_days`` apart."""
    dates = fct_quotes.select("asset_id", key_to_date("quotation_date_key").alias("d")).distinct()
    w = Window.partitionBy("asset_id").orderBy("d")
    nxt = dates.select("asset_id", F.col("d").alias("gap_start"), F.lead("d").over(w).alias("gap_end"))
    days = F.datediff("gap_end", "gap_start")
    return nxt.where(F.col("gap_end").isNotNull() & (days > max_days)) \
        .select("asset_id", "gap_start", "gap_end", days.cast("int").alias("days"))


def approx_distinct_holders(fct_transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per asset, with the exact trade count."""
    t = fct_transactions.where(F.col("asset_id").isNotNull())
    return t.groupBy("asset_id").agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("holders"),
                                     F.count(F.lit(1)).alias("trades"))


def approx_amount_quantiles(fct_transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per event kind (values of the data)."""
    t = fct_transactions.where(F.col("transaction_amount_gbp").isNotNull())
    q = F.percentile_approx(F.col("transaction_amount_gbp").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("event_categorisation_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return g.select("event_categorisation_id", "rows", F.col("q")[0].alias("q50"),
                    F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def tax_year_contributions(cash_ledger: DataFrame, wrappers: DataFrame,
                           allowance: int = ISA_ALLOWANCE) -> DataFrame:
    """Contributions into ISA-type accounts per customer and UK tax year, and the allowance left.

    ``wrappers`` is the staged wrapper table. Withdrawals do not restore the allowance.
    """
    isa = wrappers.where(F.col("wrapper_type_cd") == "ISA").select("wrapper_key")
    paid = cash_ledger.where(F.col("transfer_subtype_cd") == "NET CONTRIBUTION").join(isa, "wrapper_key", "left_semi")
    total = F.coalesce(F.sum(F.col("transfer_amount_gbp_num").cast(WIDE)), F.lit(0)).cast(TOTAL)
    return paid.groupBy("customer_id", uk_fiscal_year("transfer_dt").alias("uk_fiscal_year")) \
        .agg(total.alias("contributions")) \
        .withColumn("allowance_left", (F.lit(allowance).cast(WIDE) - F.col("contributions").cast(WIDE)).cast(TOTAL))


def split_reconciliation(stage_workplace_cash: DataFrame, split: DataFrame) -> DataFrame:
    """Per workplace contribution line: gross, the sum of its employer and employee rows, and
    their difference, which rounding keeps within 0.0001."""
    contrib = stage_workplace_cash.where(F.col("transfer_type_cd") == "CONTRIBUTION").select(
        "line_id", (F.col("quantity_num") * F.col("unit_price_gbp_num")).cast(WIDE).alias("gross"))
    parts = split.groupBy("line_id").agg(F.sum("transfer_amount_gbp_num").cast(WIDE).alias("split_total"))
    return contrib.join(parts, "line_id", "left").select(
        "line_id", "gross", "split_total", (F.col("split_total") - F.col("gross")).cast(WIDE).alias("difference"))
