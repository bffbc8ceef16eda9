"""Master data: merge repeated deliveries into one current row per natural key and normalise.

Each master delivery repeats earlier rows and adds new ones; per folded natural key the line
from the newest file wins whole (latest landed_at, then greatest file_id, then the later
line), so a later delivery replaces every attribute, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from ..functions.text import fold

# Natural keys of each master, as bronze columns folded for comparison.
NATURAL_KEYS = {
    "assets": ("isin",),
    "companies": ("company_number_key", "company_number_system_cd"),
    "customers": ("customer_email_txt",),
    "wrappers": ("wrapper_key",),
    "quotes": ("quotation_date", "isin"),
}
ENTITY_NAMES = {"assets": "assets", "companies": "companies", "customers": "customers", "wrappers": "wrappers"}


def _key_expr(col: str) -> F.Column:
    return F.col(col) if col == "quotation_date" else fold(col)


def latest_per_key(bronze: DataFrame, files: DataFrame, kind: str) -> DataFrame:
    """One bronze row per folded natural key, from the newest delivery.

    Uses a max over a (landed_at, file_id, line order, row) struct with partial aggregation, so
    a key repeated in every delivery costs one row per task in the shuffle.
    """
    keys = NATURAL_KEYS[kind]
    files = files.select("file_id", "landed_at")
    data_cols = [c for c in bronze.columns]
    j = bronze.join(files, "file_id")
    key_cols = [_key_expr(k).alias("_k_" + k) for k in keys]
    order = F.struct("landed_at", "file_id", "line_id")
    agg = j.select(*key_cols, order.alias("_o"), F.struct(*data_cols).alias("_row")) \
        .groupBy(*["_k_" + k for k in keys]) \
        .agg(F.max(F.struct("_o", "_row")).alias("_w"))
    return agg.select(*["_k_" + k for k in keys], "_w._o.landed_at", "_w._row.*")


def upsert_report(winners: dict[str, DataFrame]) -> DataFrame:
    """One row per (entity, natural_key): the winning line of each master."""
    parts = []
    for kind, df in winners.items():
        keys = NATURAL_KEYS[kind]
        nk = F.concat_ws("-", *[F.col("_k_" + k) for k in keys]) if len(keys) > 1 else F.col("_k_" + keys[0])
        if len(keys) > 1:
            # A null key part keeps the whole natural key null rather than silently shortening it.
            nk = F.when(F.greatest(*[F.col("_k_" + k).isNull() for k in keys]), F.lit(None)).otherwise(nk)
        parts.append(df.select(F.lit(ENTITY_NAMES[kind]).alias("entity"), nk.alias("natural_key"),
                               "file_id", "line_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_assets(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.col("_k_isin").alias("isin"),
        fold("asset_name_txt").alias("asset_name_txt"),
        F.col("asset_shortname_txt").alias("asset_display_name_txt"),
        F.col("stock_market_name_txt"),
        fold("asset_class_cd").alias("asset_class_cd"),
        fold("asset_type_cd").alias("asset_type_cd"),
        fold("asset_income_treatment_cd").alias("asset_income_treatment_cd"),
        fold("asset_base_currency_cd").alias("asset_base_currency_cd"),
    )


def stage_companies(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.col("_k_company_number_key").alias("company_number_key"),
        F.col("_k_company_number_system_cd").alias("company_number_system_cd"),
        fold("company_country_cd").alias("company_country_cd"),
        fold("firm_register_number_key").alias("firm_register_number_key"),
        fold("company_name_txt").alias("company_name_txt"),
        fold("company_shortname_txt").alias("company_display_name_txt"),
    )


def stage_customers(latest: DataFrame) -> DataFrame:
    first = fold("customer_firstname_txt")
    last = fold("customer_lastname_txt")
    return latest.select(
        F.col("_k_customer_email_txt").alias("customer_email_txt"),
        first.alias("customer_firstname_txt"),
        last.alias("customer_lastname_txt"),
        F.concat(first, F.lit(" "), last).alias("customer_fullname_txt"),
    )


def stage_wrappers(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.col("_k_wrapper_key").alias("wrapper_key"),
        fold("wrapper_name_txt").alias("wrapper_name_txt"),
        fold("wrapper_type_cd").alias("wrapper_type_cd"),
        fold("wrapper_subtype_cd").alias("wrapper_subtype_cd"),
        fold("tax_regime_uk_cd").alias("tax_regime_uk_cd"),
    )


def stage_quotes(latest: DataFrame) -> DataFrame:
    return latest.select(
        F.col("_k_quotation_date").alias("quotation_dt"),
        F.col("_k_isin").alias("isin"),
        F.col("unit_market_value_gbp_num").alias("market_unit_price_gbp_num"),
    )


def keyed_assets(stage: DataFrame) -> DataFrame:
    """Staged assets with their hashed key."""
    return stage.select(surrogate_key("isin").alias("asset_id"), "*")
