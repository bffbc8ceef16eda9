"""Account values over time, and what follows from them: month-end holdings, time-weighted
returns, monthly account reports and taxable gains.

Trades and cash are first summed per day, so a window partition holds at most a few rows per
calendar day, whatever the number of trades.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..formats import PLATFORM_TRADES
from ..functions.calendar import uk_fiscal_year
from ..session import checkpointed
from .analytics import MONEY_IN, MONEY_OUT, TOTAL, WIDE, key_to_date

GROUP = ("customer_id", "wrapper_id")
INCOME = ("DIVIDEND", "CASH ACCOUNT INTEREST")
FEES = ("ACCOUNT FEE",)
CAPITAL_TAX = "CAPITAL TAX"


def total(amount: str | Column, when: Column | None = None) -> Column:
    """The exact sum, over the rows that meet a condition if there is one; 0 for none."""
    value = F.col(amount) if isinstance(amount, str) else amount
    value = value.cast(WIDE) if when is None else F.when(when, value.cast(WIDE))
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)


def narrow(column: str) -> Column:
    """The value, 0 for null, with room for the sum's extra digit: at full precision, Spark
    gives up a decimal place for it."""
    return F.coalesce(column, F.lit(0)).cast(WIDE)


def carried(facts: DataFrame, marks: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``marks`` (keys and day ``d``) with the last non-null value of each column up to that day."""
    empty = [F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in columns]
    both = facts.select(*keys, "d", *columns, F.lit(0).alias("mark")) \
        .unionByName(marks.select(*keys, "d", *empty, F.lit(1).alias("mark")))
    so_far = Window.partitionBy(*keys).orderBy("d", "mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.select(*keys, "d", "mark", *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns)) \
        .where("mark = 1").drop("mark")


def holdings_at(points: DataFrame, fct_transactions: DataFrame, fct_quotes: DataFrame) -> DataFrame:
    """What each group holds on each day of ``points`` (customer_id, wrapper_id, d), and its value.

    The price is the asset's latest quote up to that day, else the group's own latest trade
    price, ties to the greatest line_id. Trades without an asset count nowhere.
    """
    price = F.col("market_unit_price_gbp")
    daily = fct_transactions.where("asset_id is not null") \
        .groupBy(*GROUP, "asset_id", key_to_date("transaction_date_key").alias("d")) \
        .agg(total("quantity_held").alias("change"),
             F.max(F.when(price.isNotNull(), F.struct("line_id", price.alias("price")))).alias("last"))
    in_order = Window.partitionBy(*GROUP, "asset_id").orderBy("d")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    traded = F.when(F.col("last").isNotNull(), F.struct(F.col("d").alias("day"), "last.price"))
    # Each day's holding lasts until the next trade. A group's rows stay together for the join with its days.
    held = daily.repartition(*GROUP).select(
        *GROUP, "asset_id", "d", F.lead("d").over(in_order).alias("until"), F.sum("change").over(so_far).cast(TOTAL).alias("units"),
        F.last(traded, ignorenulls=True).over(so_far).alias("trade")).where("units <> 0")
    days = points.groupBy(*GROUP).agg(F.collect_list("d").alias("days"))
    lasting = F.filter("days", lambda day: (day >= F.col("d")) & (F.col("until").isNull() | (day < F.col("until"))))
    at = held.join(days, list(GROUP)).select(*GROUP, "asset_id", "units", "trade", F.explode(lasting).alias("d"))
    quotes = fct_quotes.where(price.isNotNull()).withColumn("d", key_to_date("quotation_date_key")) \
        .select("asset_id", "d", F.struct(F.col("d").alias("day"), price.alias("price")).alias("quote"))
    # Quotes are looked up once per asset and day, not per holding.
    quoted = carried(quotes, quotes.select("asset_id").distinct().crossJoin(points.select("d").distinct()), ["asset_id"], ["quote"])
    used = F.coalesce("quote", "trade")
    # Units have at most 4 decimals, so the product is exact.
    return at.join(quoted, ["asset_id", "d"], "left").select(
        "d", *GROUP, "asset_id", "units", used["price"].cast("decimal(18,4)").alias("price"), used["day"].alias("price_date"),
        F.when(F.col("quote").isNotNull(), "QUOTE").when(F.col("trade").isNotNull(), "TRADE").alias("price_source"),
        (F.col("units").cast("decimal(19,4)") * used["price"]).cast(TOTAL).alias("value"))


def month_ends(first: DataFrame, on: dt.date) -> DataFrame:
    """Per group, the last day of each month from that of day ``first`` on; ``on`` in its own month."""
    months = F.explode(F.sequence(F.trunc("first", "month"), F.trunc(F.lit(on), "month"), F.expr("interval 1 month")))
    return first.where(F.col("first") <= F.lit(on)).select(*GROUP, months.alias("month")) \
        .select(*GROUP, F.least(F.last_day("month"), F.lit(on)).alias("d"))


def holdings_history(fct_transactions: DataFrame, fct_quotes: DataFrame, on: dt.date) -> DataFrame:
    """Every holding at every month end up to ``on``, months without trades included."""
    first = checkpointed(fct_transactions.groupBy(*GROUP).agg(F.min(key_to_date("transaction_date_key")).alias("first")))
    points = month_ends(first, on).where("d = last_day(d)")
    return holdings_at(points, fct_transactions, fct_quotes).withColumnRenamed("d", "month_end")


def cash_moves(cash_ledger: DataFrame, trade_ledger: DataFrame) -> DataFrame:
    """What enters and leaves each group's cash: customer_id, wrapper_id, d, amount.

    Platform statements list the cash side of every trade. The other feeds only list the money
    paid in, so there the trade itself takes out what it cost.
    """
    spent = trade_ledger.where(F.col("source_table") != PLATFORM_TRADES.lines) \
        .select(*GROUP, F.col("transaction_dt").alias("d"), (-F.col("extended_transaction_amount_gbp_num")).cast(WIDE).alias("amount"))
    return cash_ledger.select(*GROUP, F.col("transfer_dt").alias("d"), F.col("transfer_amount_gbp_num").cast(WIDE).alias("amount")) \
        .unionByName(spent)


def values_at(points: DataFrame, moves: DataFrame, fct_transactions: DataFrame, fct_quotes: DataFrame) -> DataFrame:
    """``points`` with each group's value at the end of that day: its cash and its holdings."""
    so_far = Window.partitionBy(*GROUP).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = moves.groupBy(*GROUP, "d").agg(total("amount").alias("change")) \
        .select(*GROUP, "d", F.sum("change").over(so_far).cast(TOTAL).alias("cash"))
    held = holdings_at(points, fct_transactions, fct_quotes).groupBy(*GROUP, "d").agg(F.sum("value").alias("held"))
    return carried(balance, points, list(GROUP), ["cash"]).join(held, [*GROUP, "d"], "left") \
        .select(*GROUP, "d", (narrow("cash") + narrow("held")).cast(TOTAL).alias("value"))


def external(cash_ledger: DataFrame, on: dt.date) -> DataFrame:
    """Money that came into an account from outside or left it, up to ``on``."""
    return cash_ledger.where((F.col("transfer_dt") <= F.lit(on)) & F.col("transfer_subtype_cd").isin(*MONEY_IN, *MONEY_OUT))


def time_weighted_return(cash_ledger: DataFrame, moves: DataFrame, fct_transactions: DataFrame,
                         fct_quotes: DataFrame, on: dt.date) -> DataFrame:
    """Time-weighted return per (customer, account kind) up to ``on``.

    An account is valued at the end of each day with external flows, and on ``on``. A sub-period
    returns (value - flow) / previous value - 1; those that open at or below zero are skipped.
    The returns are chained by a product.
    """
    flows = external(cash_ledger, on).groupBy(*GROUP, F.col("transfer_dt").alias("d")) \
        .agg(total("transfer_amount_gbp_num").alias("flow"))
    points = flows.select(*GROUP, "d").unionByName(flows.select(*GROUP).distinct().withColumn("d", F.lit(on))).distinct()
    in_order = Window.partitionBy(*GROUP).orderBy("d")
    series = values_at(points, moves, fct_transactions, fct_quotes).join(flows, [*GROUP, "d"], "left") \
        .select(*GROUP, "d", F.col("value").cast("double"), F.coalesce("flow", F.lit(0)).cast("double").alias("flow"),
                F.lag(F.col("value").cast("double")).over(in_order).alias("before"))
    step = F.when(F.col("before") > 0, (F.col("value") - F.col("flow")) / F.col("before"))
    out = series.withColumn("step", step).groupBy(*GROUP).agg(
        F.count("step").alias("periods"), F.product("step").alias("growth"), F.min("d").alias("first"))
    years = F.datediff(F.lit(on), "first") / 365.0
    return out.select(*GROUP, "periods", (F.col("growth") - 1.0).alias("twr"),
                      F.when((years > 0) & (F.col("growth") > 0), F.pow("growth", 1.0 / years) - 1.0).alias("annualised_twr"))


def monthly_report(cash_ledger: DataFrame, moves: DataFrame, fct_transactions: DataFrame,
                   fct_quotes: DataFrame, on: dt.date) -> DataFrame:
    """Opening value, money in and out, income, fees, gain and closing value of each account
    kind, month by month from its first cash or trade row to ``on``, quiet months included."""
    starts = cash_ledger.select(*GROUP, F.col("transfer_dt").alias("d")) \
        .unionByName(fct_transactions.select(*GROUP, key_to_date("transaction_date_key").alias("d")))
    points = month_ends(checkpointed(starts.groupBy(*GROUP).agg(F.min("d").alias("first"))), on)
    amount, kind = F.col("transfer_amount_gbp_num"), F.col("transfer_subtype_cd")
    outside = kind.isin(*MONEY_IN, *MONEY_OUT)
    months = cash_ledger.where(F.col("transfer_dt") <= F.lit(on)) \
        .groupBy(*GROUP, F.least(F.last_day("transfer_dt"), F.lit(on)).alias("d")).agg(
            total(amount, outside & (amount > 0)).alias("money_in"), total(amount, outside & (amount < 0)).alias("money_out"),
            total(amount, kind.isin(*INCOME)).alias("income"), total(amount, kind.isin(*FEES)).alias("fees"))
    sums = [F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("money_in", "money_out", "income", "fees")]
    opening = F.coalesce(F.lag("value").over(Window.partitionBy(*GROUP).orderBy("d")), F.lit(0)).cast(TOTAL)
    rows = values_at(points, moves, fct_transactions, fct_quotes).join(months, [*GROUP, "d"], "left") \
        .select(*GROUP, F.col("d").alias("month_end"), opening.alias("opening_value"), *sums, F.col("value").alias("closing_value"))
    gain = narrow("closing_value") - narrow("opening_value") - narrow("money_in") - narrow("money_out")
    return rows.select(*GROUP, "month_end", "opening_value", "money_in", "money_out", "income", "fees",
                       gain.cast(TOTAL).alias("gain"), "closing_value")


def taxable_gains(fct_transactions: DataFrame, dim_wrapper: DataFrame) -> DataFrame:
    """Realised gains per customer, asset and UK tax year, at average cost.

    A customer's units of one asset form one pool across the accounts that pay capital tax. Each
    day's purchases join the pool before its sales leave it. Units sold beyond the pool have no cost.
    """
    taxed = dim_wrapper.where(F.col("uk_tax_regime") == CAPITAL_TAX).select("wrapper_id")
    units, paid = F.col("quantity_held"), F.col("transaction_amount_gbp")
    days = fct_transactions.where("asset_id is not null").join(taxed, "wrapper_id", "left_semi") \
        .groupBy("customer_id", "asset_id", key_to_date("transaction_date_key").alias("d")).agg(
            total(units, units > 0).alias("bought"), total(paid, units > 0).cast("double").alias("paid"),
            total(-units, units < 0).alias("sold"), total(-paid, units < 0).alias("proceeds"))
    # At most one entry per calendar day, folded in order of the days.
    pools = days.groupBy("customer_id", "asset_id").agg(F.sort_array(F.collect_list(F.struct("d", "bought", "paid", "sold", "proceeds"))).alias("days"))
    start = F.struct(F.lit(0).cast(TOTAL).alias("units"), F.lit(0.0).alias("cost"),
                     F.array().cast(f"array<struct<d:date,sold:{TOTAL},proceeds:{TOTAL},cost:double>>").alias("sales"))

    def trade(pool: Column, day: Column) -> Column:
        held, cost = (pool["units"] + day["bought"]).cast(TOTAL), pool["cost"] + day["paid"]
        out = F.when(day["sold"] >= held, cost).otherwise(cost * day["sold"].cast("double") / held.cast("double"))
        sale = F.struct(day["d"].alias("d"), day["sold"].alias("sold"), day["proceeds"].alias("proceeds"), out.alias("cost"))
        sells = day["sold"] > 0
        return F.struct(
            F.when(sells, F.greatest((held - day["sold"]).cast(TOTAL), F.lit(0).cast(TOTAL))).otherwise(held).alias("units"),
            F.when(sells, cost - out).otherwise(cost).alias("cost"),
            F.when(sells, F.concat(pool["sales"], F.array(sale))).otherwise(pool["sales"]).alias("sales"))

    sales = pools.select("customer_id", "asset_id", F.inline(F.aggregate("days", start, trade)["sales"]))
    return sales.groupBy("customer_id", "asset_id", uk_fiscal_year("d").alias("uk_fiscal_year")).agg(
        total("sold").alias("units_sold"), total("proceeds").alias("proceeds"), F.sum("cost").alias("cost")) \
        .withColumn("gain", F.col("proceeds").cast("double") - F.col("cost"))
