"""Trade and cash ledgers (unions of the classified feeds, duplicates kept) and the distinct
lists derived from them: provider fund names and event kinds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from .classify import CASH_COLUMNS, TRADE_COLUMNS

EVENT_COLUMNS = ("event_categorisation_id", "event_categorisation_type", "event_type", "event_subtype")
NAME_COLUMNS = ("asset_local_name_id", "asset_local_name_txt", "company_number_key", "company_number_system_cd")


def _union(feeds: dict[str, DataFrame], columns) -> DataFrame:
    """The feeds' rows with the line table that each comes from. Every line table numbers its
    own lines, so only both together name a line."""
    return reduce(lambda a, b: a.unionByName(b),
                  [f.select(F.lit(table).alias("source_table"), *columns) for table, f in feeds.items()])


def _account_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("customer_id", surrogate_key("customer_email_txt")) \
        .withColumn("company_id", surrogate_key("company_number_key", "company_number_system_cd")) \
        .withColumn("wrapper_id", surrogate_key("wrapper_key"))


def trade_ledger(feeds: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of the trade feeds, by line table, with customer, company, wrapper and event keys."""
    u = _account_keys(_union(feeds, TRADE_COLUMNS))
    return u.withColumn("event_categorisation_id",
                        surrogate_key(F.lit("ORDER"), "order_type_cd", "order_subtype_cd"))


def cash_ledger(feeds: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of the cash feeds, by line table, with customer, company, wrapper and event keys."""
    u = _account_keys(_union(feeds, CASH_COLUMNS))
    return u.withColumn("event_categorisation_id",
                        surrogate_key(F.lit("TRANSFER"), "transfer_type_cd", "transfer_subtype_cd"))


def local_name_id(name="asset_local_name_txt", number="company_number_key",
                  system="company_number_system_cd"):
    return surrogate_key(name, number, system)


def local_names(trades: DataFrame) -> DataFrame:
    """Distinct (local name, company number, system) of the trade ledger, with its key.

    Partial aggregation collapses the hot fund names inside each task before the shuffle.
    """
    d = trades.select("asset_local_name_txt", "company_number_key", "company_number_system_cd").distinct()
    return d.select(local_name_id().alias("asset_local_name_id"), *NAME_COLUMNS[1:])


def event_categories(trades: DataFrame, cash: DataFrame) -> DataFrame:
    """Distinct event kinds of both ledgers, UNDEFINED included, with their key."""
    orders = trades.select(F.lit("ORDER").alias("event_categorisation_type"),
                           F.col("order_type_cd").alias("event_type"),
                           F.col("order_subtype_cd").alias("event_subtype"))
    transfers = cash.select(F.lit("TRANSFER").alias("event_categorisation_type"),
                            F.col("transfer_type_cd").alias("event_type"),
                            F.col("transfer_subtype_cd").alias("event_subtype"))
    kinds = orders.unionByName(transfers).distinct()
    return kinds.select(surrogate_key("event_categorisation_type", "event_type", "event_subtype")
                        .alias("event_categorisation_id"), *EVENT_COLUMNS[1:])


def new_rows(candidates: DataFrame, existing: DataFrame | None, keys: list[str]) -> DataFrame:
    """Candidates whose key is not stored yet (anti-join); all of them when nothing is stored."""
    if existing is None:
        return candidates
    return candidates.join(existing.select(*keys).distinct(), keys, "left_anti")
