"""Access to landed data: one Parquet table per landed line table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("landed_files", "accounts", "providers", "account_kinds", "investors",
                 "fund_master", "fund_prices", "plan_allocations", "workplace_lines",
                 "platform_trade_lines", "platform_cash_lines")


class Landed:
    """Lazy reader of the landed tables ``<root>/<name>.parquet``.

    Every job reads through here, so column pruning and filter pushdown reach the Parquet scan.
    Tables can also be supplied as DataFrames (``overrides``), e.g. by tests or a CSV loader.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name!r} supplied and no root folder given")
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Landed":
        merged = dict(self._frames)
        merged.update(frames)
        return Landed(self.spark, self.root, merged)
