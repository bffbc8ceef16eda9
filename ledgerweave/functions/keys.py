"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null field inside a surrogate key, so keys stay comparable with
# those of the warehouse models the star schema mirrors.
NULL_FIELD = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*fields: str | Column) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', a null field as NULL_FIELD.

    Dates render as yyyy-MM-dd. Like the model it mirrors, ("A-B", "C") and ("A", "B-C")
    share a key.
    """
    parts = [F.coalesce((F.col(f) if isinstance(f, str) else f).cast("string"), F.lit(NULL_FIELD))
             for f in fields]
    return F.md5(F.concat_ws("-", *parts))
