"""The declared data-quality suite of a batch, over staged tables, classified feeds, both ledgers
and the trades with their assets.

Structural breaks of the star schema (repeated keys, masters without a key, and rows of unknown
customers, companies or account kinds) are errors and block publishing. Findings about provider
content (codes outside the accepted lists, missing values, unknown assets) are warnings: they are
reported but the batch still publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.quality import Check, Failures, Tally, quality_report
from .build import Build
from .grown import parallel

# Accepted code lists of the staged master data.
ASSET_CLASSES = ("EQUITY", "FUND", "DERIVATIVE", "FIXED INCOME", "CRYPTOCURRENCY")
ASSET_TYPES = ("SHARE", "PREFERRED SHARE", "EQUITY WARRANT", "ACTIVE FUND", "PASSIVE FUND",
               "EXCHANGE-TRADED FUND", "FUTURE", "OPTION", "SWAP", "FORWARD", "BOND", "TREASURY BILL",
               "CORPORATE LOAN", "CRYPTOCURRENCY")
INCOME_TREATMENTS = ("ACCUMULATION", "DISTRIBUTING")
CURRENCIES = ("EUR", "GBP", "USD")
COMPANY_SYSTEMS = ("CRN",)
COUNTRIES = ("GBR",)
WRAPPER_TYPES = ("GIA", "ISA", "PENSION", "PREMIUM BONDS")
WRAPPER_SUBTYPES = ("GIA", "SIP", "CASH ISA", "INNOVATIVE FINANCE ISA", "JUNIOR ISA", "LIFETIME ISA",
                    "STOCKS AND SHARES ISA", "WORKPLACE PENSION", "SIPP", "PREMIUM BONDS")
TAX_REGIMES = ("TAX FREE", "CAPITAL TAX", "INCOME TAX")

ACCEPTED = (
    ("stage_assets", "asset_class_cd", ASSET_CLASSES),
    ("stage_assets", "asset_type_cd", ASSET_TYPES),
    ("stage_assets", "asset_income_treatment_cd", INCOME_TREATMENTS),
    ("stage_assets", "asset_base_currency_cd", CURRENCIES),
    ("stage_companies", "company_number_system_cd", COMPANY_SYSTEMS),
    ("stage_companies", "company_country_cd", COUNTRIES),
    ("stage_wrappers", "wrapper_type_cd", WRAPPER_TYPES),
    ("stage_wrappers", "wrapper_subtype_cd", WRAPPER_SUBTYPES),
    ("stage_wrappers", "tax_regime_uk_cd", TAX_REGIMES),
)


# Accepted codes of the statement tables.
STATEMENT_CODES = (
    ("stage_share_plan_trades", "order_type_cd", ("BUY",)),
    ("stage_share_plan_trades", "order_subtype_cd", ("ASSET ACQUISITION",)),
    ("stage_workplace_trades", "transaction_type_cd", ("CONTRIBUTION", "SWITCH IN", "SWITCH OUT")),
    ("stage_share_plan_cash", "transfer_subtype_cd", ("PURCHASE", "DIVIDEND")),
    ("stage_workplace_cash", "transfer_type_cd", ("CONTRIBUTION", "SWITCH IN", "SWITCH OUT")),
    ("share_plan_trades", "order_type_cd", ("BUY", "SELL")),
    ("share_plan_trades", "order_subtype_cd", ("ASSET ACQUISITION", "ACCOUNT FEE", "SWITCH IN", "SWITCH OUT")),
    ("workplace_trades", "order_type_cd", ("BUY", "SELL")),
    ("workplace_trades", "order_subtype_cd", ("ASSET ACQUISITION", "SWITCH IN", "SWITCH OUT")),
    ("platform_trades", "order_type_cd", ("BUY", "SELL")),
    ("platform_trades", "order_subtype_cd", ("ASSET ACQUISITION", "ACCOUNT FEE")),
    ("share_plan_cash", "transfer_type_cd", ("DEPOSIT",)),
    ("share_plan_cash", "transfer_subtype_cd", ("NET CONTRIBUTION", "DIVIDEND")),
    ("contribution_split", "transfer_type_cd", ("DEPOSIT", "SWITCH")),
    ("contribution_split", "transfer_subtype_cd", ("NET CONTRIBUTION", "EMPLOYER CONTRIBUTION", "SWITCH IN", "SWITCH OUT")),
    ("isa_cash", "transfer_type_cd", ("DEPOSIT", "WITHDRAWAL")),
    ("isa_cash", "transfer_subtype_cd", ("NET CONTRIBUTION", "DIVIDEND", "PURCHASE", "CASH ACCOUNT INTEREST", "ACCOUNT FEE",
                                         "PAYMENT")),
    ("pension_cash", "transfer_type_cd", ("DEPOSIT", "WITHDRAWAL")),
    ("pension_cash", "transfer_subtype_cd", ("NET CONTRIBUTION", "TAX RELIEF", "TRANSFER IN", "DIVIDEND", "CASH ACCOUNT INTEREST",
                                             "PURCHASE", "TRANSFER OUT", "ACCOUNT FEE", "PAYMENT")),
)

# What identifies a row of each table. Line ids are unique within one landed table only.
KEYS = {
    "stage_assets": ("isin",),
    "stage_companies": ("company_number_key", "company_number_system_cd"),
    "stage_customers": ("customer_email_txt",),
    "stage_wrappers": ("wrapper_key",),
    "stage_quotes": ("quotation_dt", "isin"),
    **dict.fromkeys(("stage_share_plan_trades", "stage_workplace_trades", "stage_platform_trades", "stage_share_plan_cash",
                     "stage_workplace_cash", "stage_platform_cash", "share_plan_trades", "workplace_trades", "platform_trades",
                     "share_plan_cash", "isa_cash", "pension_cash"), ("line_id",)),
    "contribution_split": ("line_id", "transfer_subtype_cd"),
    "trade_ledger": ("source_table", "line_id"),
    "cash_ledger": ("source_table", "line_id", "transfer_subtype_cd"),
    "resolve_assets": ("source_table", "line_id"),
}
MASTERS = ("stage_customers", "stage_companies", "stage_wrappers")


def column_checks(table: str, columns: list[str]) -> list[Check]:
    """The checks of single columns: no nulls, and accepted codes."""
    vital = KEYS[table] if table in (*MASTERS, "stage_assets") else ()
    return [Check(table, "not_null", (col,), "error" if col in vital else "warn") for col in columns] \
        + [Check(table, "accepted_values", (col,), "warn", values) for t, col, values in ACCEPTED + STATEMENT_CODES if t == table]


def tallied(build: Build) -> Tally:
    """Makes the build count failures of column checks in every table that it writes from now on."""
    tally = Tally()
    build.watch = lambda name, df: tally.watch(df, column_checks(name, df.columns))
    return tally


def checked_tables(build: Build) -> dict[str, DataFrame]:
    """The tables that the suite covers."""
    tables = {name: getattr(build, name)() for name in KEYS if name != "resolve_assets"}
    return tables | {"resolve_assets": build.resolved().select("source_table", *build.resolve_assets().columns)}


def default_suite(tables: dict[str, DataFrame]) -> list[Check]:
    """No nulls in any column, unique keys, accepted codes, and known owners, companies, account
    kinds and assets."""
    suite = []
    for table, df in tables.items():
        suite += column_checks(table, df.columns)
        suite.append(Check(table, "unique", KEYS[table]))
        if table not in MASTERS:
            suite += [Check(table, "relationship", KEYS[m], "error", (), m, KEYS[m])
                      for m in MASTERS if set(KEYS[m]) <= set(df.columns)]
    suite.append(Check("stage_quotes", "relationship", ("isin",), "warn", (), "stage_assets", ("isin",)))
    suite.append(Check("stage_workplace_trades", "relationship", ("asset_local_name_txt",), "warn", (), "stage_assets",
                       ("asset_name_txt",)))
    return suite


def stored_report(build: Build, counted: Failures) -> DataFrame:
    """The report of a build whose tables are written, with the counts taken meanwhile."""
    tables = checked_tables(build)
    return quality_report(tables, default_suite(tables), counted)


def full_report(build: Build) -> DataFrame:
    """Writes the build's statement tables and ledgers out once, and reports on all tables."""
    tally = tallied(build)
    build.settle_feeds()
    parallel([build.trade_ledger, build.cash_ledger])
    return stored_report(build, tally.failures())
