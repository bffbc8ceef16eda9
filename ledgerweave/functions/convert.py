"""Conversion of statement text into typed values, with a flag for values that fail.

Every converter returns ``(value, failed)``: ``failed`` is true when the raw text is present
but cannot be converted, so a job can reject the whole file instead of loading partial data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip

MONEY_TYPE = "decimal(18,4)"
# Characters kept from money text before it is read as a decimal.
MONEY_JUNK = r"[^0-9.\-]"
# Day and month of one or two digits, a four-digit year.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
INTEGER_SHAPE = r"^-?[0-9]+$"
# Most dates and amounts have one of these shapes, which always convert: days that every month
# has, and amounts well inside MONEY_TYPE. One look at the text then replaces the conversion.
SURE_DATE = r"^(0?[1-9]|1[0-9]|2[0-8])/(0?[1-9]|1[0-2])/[1-9][0-9]{3}$"
SURE_MONEY = r"^-?£?[0-9][0-9,]{0,11}(\.[0-9]{1,8})?$"


def _failed(raw: Column, value: Column, sure: str) -> Column:
    """Whether text is there that does not convert; text of a sure shape is not converted for that."""
    return F.when(raw.rlike(sure), F.lit(False)).otherwise(raw.isNotNull() & value.isNull())


def to_text(raw: Column) -> tuple[Column, Column]:
    return strip(raw), F.lit(False)


def to_date(raw: Column) -> tuple[Column, Column]:
    """d/m/yyyy with a real calendar day; anything else present is a failure."""
    s = strip(raw)
    value = F.when(s.rlike(DATE_SHAPE), F.try_to_date(s, "d/M/yyyy"))
    return value, _failed(raw, value, SURE_DATE)


def to_money(raw: Column) -> tuple[Column, Column]:
    """Delete all but digits, '.' and '-', then read as decimal(18,4) rounded half up.

    '£1,234.50' gives 1234.5 and '(12.50)' gives 12.5. An empty or malformed remainder fails.
    """
    cleaned = F.regexp_replace(raw, MONEY_JUNK, "")
    value = cleaned.try_cast(MONEY_TYPE)
    return value, _failed(raw, value, SURE_MONEY)


def to_integer(raw: Column) -> tuple[Column, Column]:
    """A 32-bit integer written as plain digits."""
    s = strip(raw)
    value = F.when(s.rlike(INTEGER_SHAPE), s.try_cast("int"))
    return value, raw.isNotNull() & value.isNull()


CONVERTERS = {"text": to_text, "date": to_date, "money": to_money, "int": to_integer}
