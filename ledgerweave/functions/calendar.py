"""Calendar expressions: integer date keys, UK tax years and the 28th-day statement cut-off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The UK tax year starts on 6 April.
TAX_YEAR_START_MONTH = 4
TAX_YEAR_START_DAY = 6
# Statement periods end on this day of the month.
CUTOFF_DAY = 28


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def date_key(d: str | Column) -> Column:
    """yyyymmdd as an int."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def tax_year_start(d: str | Column, month: int = TAX_YEAR_START_MONTH,
                   day: int = TAX_YEAR_START_DAY) -> Column:
    """Calendar year in which the tax year holding the date began."""
    d = _col(d)
    y = F.year(d)
    return F.when(d >= F.make_date(y, F.lit(month), F.lit(day)), y).otherwise(y - 1)


def uk_fiscal_year(d: str | Column, month: int = TAX_YEAR_START_MONTH,
                   day: int = TAX_YEAR_START_DAY) -> Column:
    """Label such as '2023/2024'."""
    start = tax_year_start(d, month, day)
    return F.concat(start.cast("string"), F.lit("/"), (start + 1).cast("string"))


def fiscal_year_end(d: str | Column, month: int = TAX_YEAR_START_MONTH,
                    day: int = TAX_YEAR_START_DAY) -> Column:
    """Last day of the tax year holding the date (the day before the next start)."""
    start = tax_year_start(d, month, day)
    return F.date_sub(F.make_date(start + 1, F.lit(month), F.lit(day)), 1)


def period_cutoff(d: str | Column, cutoff_day: int = CUTOFF_DAY) -> Column:
    """The next cut-off day on or after the date: days past it roll to the next month."""
    d = _col(d)
    this_month = F.make_date(F.year(d), F.month(d), F.lit(cutoff_day))
    return F.when(F.dayofmonth(d) <= cutoff_day, this_month).otherwise(F.add_months(this_month, 1))
