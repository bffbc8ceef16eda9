"""The nine landed file formats: file-name pattern, header contract, guard and typed columns.

A format is data, so adding a provider means adding a spec, not a job. The header contract of
a format is the full list of its raw header names; the typed (bronze) table keeps the columns
with an output name, in order.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    source: str          # column of the landed line table
    header: str          # column name in the file's CSV header
    output: str | None   # bronze column, or None when the value is checked and dropped
    kind: str            # text, date, money, int, or skip (dropped unchecked)


@dataclass(frozen=True)
class Format:
    contract: str        # contract name reported by the header check
    key: str             # short identifier used for table names
    pattern: str         # glob on the file name
    lines: str           # landed table holding the file's lines
    guard: str           # source column whose null drops a line (footers)
    fields: tuple[Field, ...]
    statement: bool      # per-account statement (True) or master data (False)

    @property
    def required(self) -> list[str]:
        return [f.header for f in self.fields]

    @property
    def outputs(self) -> list[str]:
        return [f.output for f in self.fields if f.output]

    @property
    def bronze_columns(self) -> list[str]:
        lead = ["line_id", "file_id"] + (["account_id"] if self.statement else [])
        return lead + self.outputs


def _f(source, header, output, kind="text"):
    return Field(source, header, output, kind)


QUOTES = Format("quotes", "quotes", "asset_quotations.csv", "fund_prices", "quote_date_dt", (
    _f("quote_date_dt", "quote_date_dt", "quotation_date", "date"),
    _f("isin", "isin", "isin"),
    _f("asset_price_gbp_amt", "asset_price_GBP_amt", "unit_market_value_gbp_num", "money"),
), statement=False)

ASSETS = Format("assets", "assets", "dim_asset.csv", "fund_master", "fdasst_asset_id", (
    _f("fdasst_asset_id", "fdasst_asset_id", "asset_id", "int"),
    _f("isin", "isin", "isin"),
    _f("asset_nm", "asset_nm", "asset_name_txt"),
    _f("asset_short_nm", "asset_short_nm", "asset_shortname_txt"),
    _f("stock_market_nm", "stock_market_nm", "stock_market_name_txt"),
    _f("asset_class_nm", "asset_class_nm", "asset_class_cd"),
    _f("asset_type_nm", "asset_type_nm", "asset_type_cd"),
    _f("asset_income_treatment_nm", "asset_income_treatment_nm", "asset_income_treatment_cd"),
    _f("asset_base_currency_cd", "asset_base_currency_cd", "asset_base_currency_cd"),
), statement=False)

COMPANIES = Format("companies", "companies", "dim_company.csv", "providers", "company_number_key", (
    _f("company_number_key", "company_number_key", "company_number_key"),
    _f("company_number_system_cd", "company_number_system_cd", "company_number_system_cd"),
    _f("company_country_cd", "company_country_cd", "company_country_cd"),
    _f("firm_register_number", "firm_register_number", "firm_register_number_key"),
    _f("company_name_txt", "company_name_txt", "company_name_txt"),
    _f("company_shortname_txt", "company_shortname_txt", "company_shortname_txt"),
), statement=False)

CUSTOMERS = Format("customers", "customers", "dim_customer.csv", "investors", "customer_email_txt", (
    _f("customer_email_txt", "customer_email_txt", "customer_email_txt"),
    _f("customer_firstname", "customer_firstname", "customer_firstname_txt"),
    _f("customer_lastname", "customer_lastname", "customer_lastname_txt"),
), statement=False)

WRAPPERS = Format("wrappers", "wrappers", "dim_wrapper.csv", "account_kinds", "wrapper_key", (
    _f("wrapper_key", "wrapper_key", "wrapper_key"),
    _f("wrapper_name_txt", "wrapper_name_txt", "wrapper_name_txt"),
    _f("wrapper_type_cd", "wrapper_type_cd", "wrapper_type_cd"),
    _f("wrapper_subtype_cd", "wrapper_subtype_cd", "wrapper_subtype_cd"),
    _f("tax_regime_uk_cd", "tax_regime_uk_cd", "tax_regime_uk_cd"),
), statement=False)

SHARE_PLAN = Format("share plan", "share_plan", "share_plan_statement.csv", "plan_allocations",
                    "allocation_date", (
    _f("allocation_date", "Allocation date", "allocation_date", "date"),
    _f("plan", "Plan", "plan_name_txt"),
    _f("instrument_type", "Instrument type", "instrument_type_cd"),
    _f("instrument", "Instrument", "instrument_cd"),
    _f("contribution_type", "Contribution type", "contribution_type_cd"),
    _f("cost_basis", "Strike price / Cost basis", "cost_basis_gbp_num", "money"),
    _f("market_price", "Market price", "unit_market_value_gbp_num", "money"),
    _f("available_from", "Available from", None, "date"),
    _f("expiry_date", "Expiry date", None, "date"),
    _f("allocated_quantity", "Allocated quantity", "allocated_quantity_num", "money"),
    _f("outstanding_quantity", "Outstanding quantity", "outstanding_quantity_num", "money"),
    _f("available_quantity", "Available quantity", "available_quantity_num", "money"),
    _f("outstanding_value", "Estimated current outstanding value",
       "estimated_current_outstanding_value_gbp_num", "money"),
    _f("available_value", "Estimated current available value",
       "estimated_current_available_value_gbp_num", "money"),
), statement=True)

WORKPLACE = Format("workplace", "workplace", "workplace_statement.csv", "workplace_lines", "trade_date", (
    _f("trade_date", "Trade Date", "trade_date", "date"),
    _f("transaction_type", "Transaction Type", "transaction_type_cd"),
    _f("fund_name", "Fund name", "fund_name_txt"),
    _f("value", "Value", "trade_amount_gbp_num", "money"),
    _f("traded_units", "Traded Units", "trade_quantity_num", "money"),
    _f("trade_price", "Trade Price", "trade_price_gbp_num", "money"),
    _f("switch_no", "Switch No.", None, "skip"),
), statement=True)

PLATFORM_CASH = Format("platform cash", "platform_cash", "platform_*_cash_statement.csv",
                       "platform_cash_lines", "transfer_date", (
    _f("transfer_date", "Date", "transfer_date", "date"),
    _f("details", "Details", "transfer_details_txt"),
    _f("amount", "Amount", "transfer_amount_gbp_num", "money"),
    _f("balance", "Balance", "account_balance_gbp_num", "money"),
), statement=True)

PLATFORM_TRADES = Format("platform trades", "platform_trades", "platform_*_transactions_statement.csv",
                         "platform_trade_lines", "trade_date", (
    _f("trade_date", "Date", "trade_date", "date"),
    _f("investment_name", "InvestmentName", "asset_name_txt"),
    _f("transaction_details", "TransactionDetails", "trade_details_txt"),
    _f("quantity", "Quantity", "trade_quantity_num", "money"),
    _f("price", "Price", "trade_unit_price_num", "money"),
    _f("cost", "Cost", "trade_amount_gbp_num", "money"),
), statement=True)

FORMATS: tuple[Format, ...] = (QUOTES, ASSETS, COMPANIES, CUSTOMERS, WRAPPERS, SHARE_PLAN,
                               WORKPLACE, PLATFORM_CASH, PLATFORM_TRADES)
BY_KEY = {f.key: f for f in FORMATS}
BY_CONTRACT = {f.contract: f for f in FORMATS}
STATEMENTS = tuple(f for f in FORMATS if f.statement)
MASTERS = tuple(f for f in FORMATS if not f.statement)

# Conversion failures in the order they are reported as a file's rejection reason.
REASONS = ("CONTRACT", "DATE", "MONEY", "INTEGER")
KIND_REASON = {"date": "DATE", "money": "MONEY", "int": "INTEGER"}


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a file-name glob with '*' and '?'."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + "$"
