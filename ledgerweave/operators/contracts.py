"""Header contracts: match each landed file to the formats whose file-name pattern it fits and
report required header columns that are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..formats import FORMATS, Format, glob_to_regex

# A comma outside double quotes.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def contracts_frame(spark: SparkSession, formats: tuple[Format, ...] = FORMATS) -> DataFrame:
    """One row per contract: name, format key, anchored file-name regex, required columns."""
    rows = [(i, f.contract, f.key, glob_to_regex(f.pattern), f.required)
            for i, f in enumerate(formats)]
    schema = T.StructType([
        T.StructField("contract_order", T.IntegerType()),
        T.StructField("contract", T.StringType()),
        T.StructField("format_key", T.StringType()),
        T.StructField("pattern_regex", T.StringType()),
        T.StructField("required", T.ArrayType(T.StringType())),
    ])
    return spark.createDataFrame(rows, schema)


def header_columns(header: Column) -> Column:
    """Column names of a CSV header line: byte-order mark and line ending removed, split at
    commas outside quotes, surrounding quotes removed and doubled quotes undone."""
    clean = F.regexp_replace(F.regexp_replace(header, "^\ufeff", ""), "[\r\n]+$", "")
    parts = F.split(clean, _COMMA_OUTSIDE_QUOTES)
    return F.transform(parts, lambda p: F.regexp_replace(
        F.regexp_replace(p, r'^"(.*)"$', "$1"), '""', '"'))


def _hits(formats: tuple[Format, ...]):
    """Indexes of the contracts whose file-name pattern the file name fits.

    Each pattern is a literal regex, compiled once per task; no join is needed.
    """
    hits = F.array(*[F.when(F.col("file_name").rlike(glob_to_regex(f.pattern)), F.lit(i))
                     for i, f in enumerate(formats)])
    return F.filter(hits, lambda x: x.isNotNull())


def _lookup(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _required(formats) -> Column:
    return F.array(*[F.array(*[F.lit(c) for c in f.required]) for f in formats])


def check_contracts(landed_files: DataFrame, formats: tuple[Format, ...] = FORMATS) -> DataFrame:
    """One row per (file, matching contract); unmatched files get one NO_CONTRACT row.

    A projection and an ``explode_outer`` only: the contract list is a literal of the plan.
    """
    files = landed_files.select(
        "file_id", "file_name", header_columns(F.col("header_line")).alias("actual"),
        F.explode_outer(_hits(formats)).alias("contract_order"))
    pos = F.col("contract_order") + 1
    required = F.element_at(_required(formats), pos)
    missing = F.array_sort(F.array_except(required, F.col("actual")))
    return files.select(
        "file_id", "file_name",
        F.element_at(_lookup([f.contract for f in formats]), pos).alias("contract"),
        F.when(F.col("contract_order").isNull(), F.lit("NO_CONTRACT"))
         .when(F.size(missing) == 0, F.lit("PASS"))
         .otherwise(F.lit("VIOLATION")).alias("status"),
        F.when(F.col("contract_order").isNull(), F.array().cast("array<string>"))
         .otherwise(missing).alias("missing"),
        F.element_at(_lookup([f.key for f in formats]), pos).alias("format_key"),
        "contract_order",
    )


def file_formats(landed_files: DataFrame, formats: tuple[Format, ...] = FORMATS) -> DataFrame:
    """One row per landed file with its format and whether its header passes.

    A file fitting several patterns takes the first format in contract order and passes only if
    every matching contract passes. A projection of the file table: no join, no shuffle.
    """
    hits = _hits(formats)
    actual = header_columns(F.col("header_line"))
    req = _required(formats)
    ok = F.forall(hits, lambda i: F.size(F.array_except(F.element_at(req, i + 1), actual)) == 0)
    first = F.array_min(hits)
    return landed_files.select(
        "file_id", "file_name", "batch_id", "account_id", "landed_at",
        F.element_at(_lookup([f.key for f in formats]), first + 1).alias("format_key"),
        ((F.size(hits) > 0) & ok).alias("contract_ok"),
    )
