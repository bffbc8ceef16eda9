"""Published star schema: dimensions, facts, daily totals and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import date_key, fiscal_year_end, period_cutoff, uk_fiscal_year
from ..functions.keys import surrogate_key

TOTAL = "decimal(38,8)"
SUM_INPUT = "decimal(28,8)"
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2079, 12, 8)  # exclusive


def dim_asset(stage_assets: DataFrame) -> DataFrame:
    return stage_assets.select(
        surrogate_key("isin").alias("asset_id"), "isin",
        F.col("asset_name_txt").alias("asset_name"),
        F.col("asset_display_name_txt").alias("asset_display_name"),
        F.col("stock_market_name_txt").alias("stock_exchange"),
        F.col("asset_class_cd").alias("asset_class"),
        F.col("asset_type_cd").alias("asset_type"),
        F.col("asset_income_treatment_cd").alias("income_treatment"),
        F.col("asset_base_currency_cd").alias("base_currency"),
    )


def dim_company(stage_companies: DataFrame) -> DataFrame:
    return stage_companies.select(
        surrogate_key("company_number_key", "company_number_system_cd").alias("company_id"),
        "company_number_key", "company_number_system_cd",
        F.col("company_country_cd").alias("company_country"),
        F.col("firm_register_number_key").alias("firm_register_number"),
        F.col("company_name_txt").alias("company_name"),
        F.col("company_display_name_txt").alias("company_display_name"),
    )


def dim_customer(stage_customers: DataFrame) -> DataFrame:
    return stage_customers.select(surrogate_key("customer_email_txt").alias("customer_id"),
                                  F.col("customer_fullname_txt").alias("customer_name"))


def dim_wrapper(stage_wrappers: DataFrame) -> DataFrame:
    return stage_wrappers.select(
        surrogate_key("wrapper_key").alias("wrapper_id"),
        F.col("wrapper_name_txt").alias("wrapper_name"),
        F.col("wrapper_type_cd").alias("wrapper_type"),
        F.col("wrapper_subtype_cd").alias("wrapper_subtype"),
        F.col("tax_regime_uk_cd").alias("uk_tax_regime"),
    )


def dim_event_category(categories: DataFrame) -> DataFrame:
    return categories.select("event_categorisation_id", "event_categorisation_type", "event_type", "event_subtype")


def fct_quotes(stage_quotes: DataFrame) -> DataFrame:
    return stage_quotes.select(
        surrogate_key("quotation_dt", "isin").alias("asset_quotation_id"),
        date_key("quotation_dt").alias("quotation_date_key"),
        surrogate_key("isin").alias("asset_id"),
        F.col("market_unit_price_gbp_num").alias("market_unit_price_gbp"),
    )


def fct_transactions(resolved: DataFrame) -> DataFrame:
    """One row per ledger trade with its matched asset (``resolved`` is the resolved ledger)."""
    return resolved.select(
        "line_id", date_key("transaction_dt").alias("transaction_date_key"),
        "customer_id", "company_id", "wrapper_id", "asset_id", "event_categorisation_id",
        F.col("transaction_details_txt").alias("transaction_details"),
        F.col("quantity_held_num").alias("quantity_held"),
        F.col("market_unit_price_gbp_num").alias("market_unit_price_gbp"),
        F.col("extended_transaction_amount_gbp_num").alias("transaction_amount_gbp"),
    )


def fct_cash(cash: DataFrame) -> DataFrame:
    return cash.select(
        "line_id", date_key("transfer_dt").alias("transfer_date_key"),
        "customer_id", "company_id", "wrapper_id", "event_categorisation_id",
        F.col("transfer_amount_gbp_num").alias("transfer_amount_gbp"),
    )


def daily_totals(fact: DataFrame) -> DataFrame:
    """Exact sums of units and amounts per (day, customer, account kind, asset).

    Company is not in the grain; a null asset is one group. A hash aggregate with partial
    aggregation, so a hot fund or customer is combined inside each task before the shuffle.
    """
    return fact.groupBy("transaction_date_key", "customer_id", "wrapper_id", "asset_id").agg(
        F.sum(F.col("quantity_held").cast(SUM_INPUT)).cast(TOTAL).alias("total_quantity_held"),
        F.sum(F.col("transaction_amount_gbp").cast(SUM_INPUT)).cast(TOTAL).alias("daily_amount_gbp"),
    )


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end_exclusive: dt.date = CALENDAR_END,
             tax_month: int = 4, tax_day: int = 6, cutoff_day: int = 28) -> DataFrame:
    """One row per day from start to end (exclusive) with display, tax-year and cut-off columns.

    The day sequence is generated by ``spark.range`` over day offsets, so it is distributed.
    """
    days = (end_exclusive - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days).select(d.alias("date_day"))
    return base.select(
        date_key("date_day").alias("date_key"),
        "date_day",
        F.date_format("date_day", "dd/MM/yyyy").alias("display_date"),
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
        F.date_format("date_day", "EEEE").alias("day_of_week"),
        uk_fiscal_year("date_day", tax_month, tax_day).alias("uk_fiscal_year"),
        period_cutoff("date_day", cutoff_day).alias("last_day_of_the_month"),
        fiscal_year_end("date_day", tax_month, tax_day).alias("last_day_of_uk_fiscal_year"),
    )


def calendar_covering(fact_dates: DataFrame, column: str, spark: SparkSession | None = None) -> DataFrame:
    """The calendar from 1 January of the earliest fact year to the later of the default end
    and the day after the latest fact date (one small aggregate decides the bounds)."""
    spark = spark or fact_dates.sparkSession
    row = fact_dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    start = min(CALENDAR_START, dt.date(lo.year, 1, 1)) if lo else CALENDAR_START
    end = max(CALENDAR_END, hi + dt.timedelta(days=1)) if hi else CALENDAR_END
    return calendar(spark, start, end)
