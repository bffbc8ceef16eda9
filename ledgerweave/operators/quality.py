"""Data-quality checks. Each check returns the violating values with their counts, so a
report can show what failed and a publish step can block on errors.

Every check is one aggregate (or anti-join plus aggregate) per target; targets of one kind
are unioned into one result, so a suite of hundreds of checks is a handful of jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(df: DataFrame, col: str):
    t = dict(df.dtypes)[col]
    c = F.col(col)
    return F.date_format(c, "yyyy-MM-dd") if t == "date" else c.cast("string")


def check_not_null(targets: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of every target (zero-failure columns listed too).

    One pass per table: a single aggregate of ``count_if`` per column, then unpivoted.
    """
    parts = []
    for name, df in targets.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], list(df.columns), "column_name", "failures")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("failures").cast("long").alias("failures")))
    return _union(parts)


def check_unique(targets: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-null values that occur more than once (exact comparison)."""
    parts = []
    for name, df, col in targets:
        g = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
        parts.append(g.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                              _as_text(df, col).alias("value"), F.col("count").alias("occurrences")))
    return _union(parts)


def check_unique_combination(targets: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Tuples occurring more than once; nulls group together and stay null in key_values."""
    parts = []
    for name, df, cols in targets:
        g = df.groupBy(*cols).count().where(F.col("count") > 1)
        parts.append(g.select(F.lit(name).alias("table_name"),
                              F.array(*[_as_text(df, c) for c in cols]).alias("key_values"),
                              F.col("count").alias("occurrences")))
    return _union(parts)


def check_accepted_values(targets: list[tuple[str, DataFrame, str, list[str]]]) -> DataFrame:
    """Non-null values outside the accepted list, with their row counts."""
    parts = []
    for name, df, col, values in targets:
        bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        g = bad.groupBy(col).count()
        parts.append(g.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                              F.col(col).cast("string").alias("value"), F.col("count").alias("occurrences")))
    return _union(parts)


def check_relationship(targets: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Non-null child values with no equal parent value (left anti-join), with row counts.

    The child is pre-aggregated to distinct values before the anti-join, so a hot key costs
    one row in the join.
    """
    parts = []
    for name, child, col, parent, field in targets:
        counts = child.where(F.col(col).isNotNull()).groupBy(col).count()
        keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = counts.join(keys, col, "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                                    F.col(col).cast("string").alias("value"),
                                    F.col("count").alias("occurrences")))
    return _union(parts)


def check_composite_relationship(targets: list[tuple[str, DataFrame, list[str], DataFrame, list[str]]]) -> DataFrame:
    """Child tuples with no parent having all the values; tuples with a null part are skipped."""
    parts = []
    for name, child, cols, parent, fields in targets:
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counts = child.where(present).groupBy(*cols).count()
        keys = parent.select(*[F.col(f).alias(c) for f, c in zip(fields, cols)]).distinct()
        orphans = counts.join(keys, cols, "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), *cols,
                                    F.col("count").alias("occurrences")))
    return _union(parts)


@dataclass(frozen=True)
class Check:
    """One declared check of a suite; ``severity`` is error (blocks publishing) or warn."""
    table: str
    kind: str            # not_null, unique, accepted_values, relationship
    columns: tuple[str, ...]
    severity: str = "error"
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()


def _count_expr(check: Check):
    c = F.col(check.columns[0])
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    return F.count_if(c.isNotNull() & ~c.isin(list(check.values)))


COLUMN_KINDS = ("not_null", "accepted_values")
Failures = Mapping[tuple[str, str, str], int]  # by table, kind of check and column


class Tally:
    """Counts the failures of a table's column checks while the table is written, so that a report
    need not read it again.

    No shuffle may lie between a watched frame and the file that it goes to: only there does Spark
    count a task once that was repeated after the loss of an executor.
    """

    def __init__(self):
        self._watched: list[tuple[list[Check], Observation]] = []

    def watch(self, df: DataFrame, checks: list[Check]) -> DataFrame:
        """The same rows. Their failures are known once an action has run over all of them."""
        seen = Observation(f"checks-{uuid.uuid4().hex}")
        self._watched.append((checks, seen))
        return df.observe(seen, *[_count_expr(c).alias(str(i)) for i, c in enumerate(checks)])

    def failures(self) -> Failures:
        """The counts of all watched tables. Waits for those that are still being written."""
        return {(c.table, c.kind, c.columns[0]): seen.get[str(i)]
                for checks, seen in self._watched for i, c in enumerate(checks)}


def _key(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows' values in the given columns as one; rows with a null there are left out."""
    return df.dropna(subset=list(columns)).select(F.array(*[F.col(c).cast("string") for c in columns]).alias("key"))


def _keys_by_check(checks: list[tuple[int, Check]], tables: dict[str, DataFrame]) -> DataFrame:
    """How often each key occurs in the table of each check. All tables share one shuffle, in which
    a hot key costs one row per task."""
    return _union([_key(tables[c.table], c.columns).withColumn("check_no", F.lit(i)) for i, c in checks]) \
        .groupBy("check_no", "key").agg(F.count(F.lit(1)).alias("n"))


def quality_report(tables: dict[str, DataFrame], suite: list[Check], counted: Failures | None = None) -> DataFrame:
    """One row per declared check: its table, type, columns and severity, the number of failures
    (rows, or for ``unique`` repeated keys), and the status PASS, WARN or ERROR.

    Nulls fail only ``not_null``. A failing error blocks publishing. Column checks that a ``Tally``
    has ``counted`` are not counted again.
    """
    spark = tables[suite[0].table].sparkSession
    numbered = list(enumerate(suite))
    counted = counted or {}
    known = [(i, counted[c.table, c.kind, c.columns[0]]) for i, c in numbered
             if c.kind in COLUMN_KINDS and (c.table, c.kind, c.columns[0]) in counted]
    parts = [spark.createDataFrame(known, "check_no int, failures bigint")]
    seen = {i for i, _ in known}
    for table in {c.table: None for c in suite}:
        checks = [(i, c) for i, c in numbered if c.table == table and c.kind in COLUMN_KINDS and i not in seen]
        if checks:
            counts = tables[table].agg(*[_count_expr(c).alias(str(i)) for i, c in checks])
            parts.append(counts.unpivot([], [f"`{i}`" for i, _ in checks], "check_no", "failures")
                         .select(F.col("check_no").cast("int").alias("check_no"), "failures"))
    unique = [(i, c) for i, c in numbered if c.kind == "unique"]
    if unique:
        parts.append(_keys_by_check(unique, tables).where("n > 1").groupBy("check_no").agg(F.count(F.lit(1)).alias("failures")))
    for parent, columns in {(c.parent, c.parent_columns): None for c in suite if c.kind == "relationship"}:
        checks = [(i, c) for i, c in numbered if (c.parent, c.parent_columns) == (parent, columns)]
        orphans = _keys_by_check(checks, tables).join(_key(tables[parent], columns).distinct(), "key", "left_anti")
        parts.append(orphans.groupBy("check_no").agg(F.sum("n").alias("failures")))
    declared = spark.createDataFrame(
        [(i, c.table, c.kind, ",".join(c.columns), c.severity) for i, c in numbered],
        "check_no int, table_name string, check_type string, columns_checked string, severity string")
    failures = F.coalesce("failures", F.lit(0)).cast("bigint")
    return declared.join(_union(parts), "check_no", "left") \
        .select("table_name", "check_type", "columns_checked", "severity", failures.alias("failures")) \
        .withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise(F.upper("severity")))


def blocking_failures(report: DataFrame) -> DataFrame:
    return report.where(F.col("status") == "ERROR")
