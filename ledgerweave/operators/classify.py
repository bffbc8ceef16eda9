"""Classification of the staged feeds into trades and cash movements.

Text rules match folded (upper-case) text; the first matching rule wins and anything else,
null included, is UNDEFINED. Products are exact decimals: the (18,4) x (18,4) product is cast
to decimal(28,8) before any further arithmetic so no digits are lost.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import first_keyword_rule
from .sizing import broadcast_if_small

AMOUNT = "decimal(28,8)"
UNDEFINED = "UNDEFINED"
STAMP = ("customer_email_txt", "company_number_key", "company_number_system_cd", "wrapper_key")
TRADE_COLUMNS = ("line_id", "transaction_dt", *STAMP, "asset_local_name_txt", "order_type_cd",
                 "order_subtype_cd", "transaction_details_txt", "quantity_held_num",
                 "market_unit_price_gbp_num", "extended_transaction_amount_gbp_num")
CASH_COLUMNS = ("line_id", "transfer_dt", *STAMP, "transfer_type_cd", "transfer_subtype_cd",
                "transfer_amount_gbp_num")

# Share-plan statements name the plan as the employer followed by this suffix.
PLAN_SUFFIX = " SIP"
# Platform statements may leave this fund-house prefix off their own funds.
HOUSE_PREFIX = "LARKSPUR "
# Share of a workplace contribution paid by the employee; the employer pays the rest.
EMPLOYEE_SHARE = Decimal("0.25")

# Platform trade subtype: (keywords, subtype) in order.
PLATFORM_TRADE_RULES = (
    (("FEE", "SELL", "SOLD"), "ACCOUNT FEE"),
    (("BOUGHT",), "ASSET ACQUISITION"),
)
# Cash subtypes of non-pension platform accounts, first contained keyword wins.
ISA_CASH_RULES = (
    (("FEE",), "ACCOUNT FEE"),
    (("DEPOSIT",), "NET CONTRIBUTION"),
    (("BOUGHT",), "PURCHASE"),
    (("INTEREST",), "CASH ACCOUNT INTEREST"),
    (("DIVIDEND",), "DIVIDEND"),
    (("SELL", "SOLD"), "ACCOUNT FEE"),
    (("WITHDRAWAL",), "PAYMENT"),
)
# Cash subtypes of pension platform accounts, first contained keyword wins.
PENSION_CASH_RULES = (
    (("TRANSFER IN",), "TRANSFER IN"),
    (("BOUGHT",), "PURCHASE"),
    (("TAX RELIEF",), "TAX RELIEF"),
    (("PENSION CONTRIBUTION",), "NET CONTRIBUTION"),
    (("INTEREST",), "CASH ACCOUNT INTEREST"),
    (("FEE", "SELL", "SOLD"), "ACCOUNT FEE"),
    (("DIVIDEND",), "DIVIDEND"),
    (("WITHDRAWAL",), "PAYMENT"),
)


def product(a: str, b: str) -> Column:
    """Exact, unrounded product of two decimal(18,4) columns as decimal(28,8)."""
    return (F.col(a) * F.col(b)).cast(AMOUNT)


def _sign_rule(amount: Column, positive: str, negative: str) -> Column:
    return F.when(amount > 0, F.lit(positive)).when(amount < 0, F.lit(negative)).otherwise(F.lit(UNDEFINED))


def share_plan_trades(staged: DataFrame, suffix: str = PLAN_SUFFIX) -> DataFrame:
    """Asset name without one trailing plan suffix; amount = quantity x price."""
    pattern = F.lit(_regex_literal(suffix) + "$")
    return staged.withColumn("asset_local_name_txt",
                             F.regexp_replace(F.col("asset_local_name_txt"), pattern, F.lit(""))) \
        .withColumn("extended_transaction_amount_gbp_num",
                    product("quantity_held_num", "market_unit_price_gbp_num")) \
        .select(*TRADE_COLUMNS)


def workplace_trades(staged: DataFrame) -> DataFrame:
    t = F.col("transaction_type_cd")
    order_type = F.when(t.isin("CONTRIBUTION", "SWITCH IN"), F.lit("BUY")) \
        .when(t == "SWITCH OUT", F.lit("SELL")).otherwise(F.lit(UNDEFINED))
    subtype = F.when(t == "CONTRIBUTION", F.lit("ASSET ACQUISITION")) \
        .when(t.startswith("SWITCH"), t).otherwise(F.lit(UNDEFINED))
    return staged.select(
        "line_id", "transaction_dt", *STAMP, "asset_local_name_txt",
        order_type.alias("order_type_cd"), subtype.alias("order_subtype_cd"),
        F.concat(t, F.lit(" "), F.col("asset_local_name_txt")).alias("transaction_details_txt"),
        "quantity_held_num", "market_unit_price_gbp_num",
        product("quantity_held_num", "market_unit_price_gbp_num").alias("extended_transaction_amount_gbp_num"),
    )


def platform_trades(staged: DataFrame, prefix: str = HOUSE_PREFIX) -> DataFrame:
    """Side from the stated amount's sign, subtype from keywords of the folded details, and
    the house prefix added to names that lack it."""
    name = F.col("asset_local_name_txt")
    amount = F.col("extended_transaction_amount_gbp_num")
    details = F.upper(F.col("transaction_details_txt"))
    return staged.select(
        "line_id", "transaction_dt", *STAMP,
        F.when(name.startswith(prefix), name).otherwise(F.concat(F.lit(prefix), name)).alias("asset_local_name_txt"),
        _sign_rule(amount, "BUY", "SELL").alias("order_type_cd"),
        first_keyword_rule(details, PLATFORM_TRADE_RULES).alias("order_subtype_cd"),
        "transaction_details_txt", "quantity_held_num", "market_unit_price_gbp_num",
        amount.cast(AMOUNT).alias("extended_transaction_amount_gbp_num"),
    )


def share_plan_cash(staged: DataFrame) -> DataFrame:
    """Every allocation is a deposit of cost basis x allocated quantity."""
    s = F.col("transfer_subtype_cd")
    subtype = F.when(s == "PURCHASE", F.lit("NET CONTRIBUTION")).when(s == "DIVIDEND", F.lit("DIVIDEND")) \
        .otherwise(F.lit(UNDEFINED))
    return staged.select(
        "line_id", "transfer_dt", *STAMP, F.lit("DEPOSIT").alias("transfer_type_cd"),
        subtype.alias("transfer_subtype_cd"),
        product("cost_basis_gbp_num", "allocated_quantity_num").alias("transfer_amount_gbp_num"),
    )


def contribution_split(staged: DataFrame, employee_share: Decimal = EMPLOYEE_SHARE) -> DataFrame:
    """A contribution becomes an employer row and an employee row, each rounded half away
    from zero to 4 places; a switch stays one row at gross; other kinds give one UNDEFINED row.

    One pass over the input: the rows are generated with ``inline`` over a conditional array,
    not by reading the feed twice and unioning.
    """
    share = Decimal(employee_share)
    t = F.col("transfer_type_cd")
    gross = product("quantity_num", "unit_price_gbp_num")

    def row(kind, sub, amount):
        return F.struct(F.lit(kind).alias("transfer_type_cd") if isinstance(kind, str) else kind.alias("transfer_type_cd"),
                        (F.lit(sub) if isinstance(sub, str) else sub).alias("transfer_subtype_cd"),
                        amount.cast(AMOUNT).alias("transfer_amount_gbp_num"))

    employer = F.round(gross * F.lit(Decimal(1) - share), 4)
    employee = F.round(gross * F.lit(share), 4)
    rows = F.when(t.startswith("SWITCH"), F.array(row("SWITCH", t, gross))) \
        .when(t == "CONTRIBUTION", F.array(row("DEPOSIT", "EMPLOYER CONTRIBUTION", employer),
                                           row("DEPOSIT", "NET CONTRIBUTION", employee))) \
        .otherwise(F.array(row(UNDEFINED, UNDEFINED, gross)))
    return staged.select("line_id", "transfer_dt", *STAMP, F.inline(rows))


def platform_cash(staged: DataFrame, rules) -> DataFrame:
    amount = F.col("transfer_amount_gbp_num")
    return staged.select(
        "line_id", "transfer_dt", *STAMP,
        _sign_rule(amount, "DEPOSIT", "WITHDRAWAL").alias("transfer_type_cd"),
        first_keyword_rule(F.col("transfer_details_txt"), rules).alias("transfer_subtype_cd"),
        amount.cast(AMOUNT).alias("transfer_amount_gbp_num"),
    )


def split_platform_cash(staged: DataFrame, account_kinds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Platform cash of pension accounts and of all other accounts; each line lands in one.

    ``account_kinds`` is the staged wrapper table (folded key and type).
    """
    kinds = account_kinds.select("wrapper_key", (F.col("wrapper_type_cd") == "PENSION").alias("_pension"))
    # A dozen kinds cover all lines, so shuffling the lines by kind would crowd a few tasks.
    tagged = staged.join(broadcast_if_small(kinds), "wrapper_key", "left")
    pension = F.coalesce(F.col("_pension"), F.lit(False))
    return (platform_cash(tagged.where(~pension), ISA_CASH_RULES),
            platform_cash(tagged.where(pension), PENSION_CASH_RULES))


def _regex_literal(text: str) -> str:
    out = []
    for ch in text:
        out.append(ch if ch.isalnum() or ch == " " else "\\" + ch)
    return "".join(out)
