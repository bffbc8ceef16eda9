"""Publishes every layer of a build as lasting named tables, for SQL users.

All results are written first, to new folders. Only then do the names move to them, so a run
that fails on the way, or whose quality checks find an error, leaves what was published before.
Names belong to the session's catalog; a table or view that is replaced leaves its files alone.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from .batch import MARTS, QualityGateError, mart_frames
from .build import Build
from .grown import parallel
from .suite import full_report

LAYERS = {
    "staging": ("stage_quotes", "stage_assets", "stage_companies", "stage_customers", "stage_wrappers",
                "stage_share_plan_trades", "stage_workplace_trades", "stage_platform_trades",
                "stage_share_plan_cash", "stage_workplace_cash", "stage_platform_cash"),
    "intermediate": ("share_plan_trades", "workplace_trades", "platform_trades", "share_plan_cash",
                     "contribution_split", "isa_cash", "pension_cash", "trade_ledger", "cash_ledger",
                     "best_match", "resolve_assets", "event_categories"),
    "marts": MARTS,
}
VIEWS = ("staging",)


def publish(build: Build, folder: str) -> DataFrame:
    """Fills the schemas ``staging`` (views), ``intermediate`` and ``marts`` (tables) with the build's
    results, stored below ``folder``. Returns layer, table_name, kind and row_count of each name.
    """
    spark: SparkSession = build.spark
    if not quality.blocking_failures(full_report(build)).isEmpty():
        raise QualityGateError("error checks failed; nothing published")
    marts = mart_frames(build)
    frames = {(layer, name): marts[name] if layer == "marts" else getattr(build, name)()
              for layer, names in LAYERS.items() for name in names}
    place = lambda layer, name: f"{folder}/{run}/{layer}/{name}"
    run = uuid.uuid4().hex
    parallel([lambda key=key, df=df: df.write.parquet(place(*key)) for key, df in frames.items()])
    for layer, name in frames:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        if layer in VIEWS:
            spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{place(layer, name)}`")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
            spark.sql(f"CREATE TABLE {layer}.{name} USING parquet LOCATION '{place(layer, name)}'")
    counts = [spark.sql(f"SELECT count(*) AS row_count FROM {layer}.{name}")
              .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                      F.lit("VIEW" if layer in VIEWS else "TABLE").alias("kind"), "row_count") for layer, name in frames]
    return reduce(lambda a, b: a.unionByName(b), counts)
