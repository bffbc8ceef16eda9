"""Normalised statement feeds: current lines, stamped with the account and folded.

Inputs are bronze lines of current files already joined to their account stamp
(``statements.stamp``); these functions only select, rename and fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold

STAMP = ("customer_email_txt", "company_number_key", "company_number_system_cd", "wrapper_key")


def _stamp():
    return [F.col(c) for c in STAMP]


def stage_share_plan_trades(lines: DataFrame) -> DataFrame:
    """Purchase allocations (any case) as buy trades; dividends and awards are not trades."""
    return lines.where(fold("contribution_type_cd") == "PURCHASE").select(
        "line_id", F.col("allocation_date").alias("transaction_dt"), *_stamp(),
        fold("plan_name_txt").alias("asset_local_name_txt"),
        F.lit("BUY").alias("order_type_cd"),
        F.lit("ASSET ACQUISITION").alias("order_subtype_cd"),
        F.col("instrument_cd").alias("transaction_details_txt"),
        F.col("allocated_quantity_num").alias("quantity_held_num"),
        F.col("cost_basis_gbp_num").alias("market_unit_price_gbp_num"),
    )


def stage_workplace_trades(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_id", F.col("trade_date").alias("transaction_dt"), *_stamp(),
        fold("fund_name_txt").alias("asset_local_name_txt"),
        fold("transaction_type_cd").alias("transaction_type_cd"),
        F.col("trade_quantity_num").alias("quantity_held_num"),
        F.col("trade_price_gbp_num").alias("market_unit_price_gbp_num"),
    )


def stage_platform_trades(lines: DataFrame) -> DataFrame:
    """Platform trades keep the stated cost as the amount."""
    return lines.select(
        "line_id", F.col("trade_date").alias("transaction_dt"), *_stamp(),
        fold("asset_name_txt").alias("asset_local_name_txt"),
        F.col("trade_details_txt").alias("transaction_details_txt"),
        F.col("trade_quantity_num").alias("quantity_held_num"),
        F.col("trade_unit_price_num").alias("market_unit_price_gbp_num"),
        F.col("trade_amount_gbp_num").alias("extended_transaction_amount_gbp_num"),
    )


def stage_share_plan_cash(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_id", F.col("allocation_date").alias("transfer_dt"), *_stamp(),
        fold("contribution_type_cd").alias("transfer_subtype_cd"),
        "cost_basis_gbp_num", "allocated_quantity_num",
    )


def stage_workplace_cash(lines: DataFrame) -> DataFrame:
    """Units and price as stated (quantity is the traded units, price the trade price)."""
    return lines.select(
        "line_id", F.col("trade_date").alias("transfer_dt"), *_stamp(),
        fold("transaction_type_cd").alias("transfer_type_cd"),
        F.col("trade_quantity_num").alias("quantity_num"),
        F.col("trade_price_gbp_num").alias("unit_price_gbp_num"),
    )


def stage_platform_cash(lines: DataFrame) -> DataFrame:
    """Every dated cash line; the running balance is dropped."""
    return lines.select(
        "line_id", F.col("transfer_date").alias("transfer_dt"), *_stamp(),
        fold("transfer_details_txt").alias("transfer_details_txt"),
        F.col("transfer_amount_gbp_num"),
    )
