"""Typed ingestion of landed lines into bronze tables, with per-file acceptance.

A file is rejected whole when its header fails its contract or any kept line has a value
that does not convert; rejected files are quarantined and load nothing. Replayed lines
(identical rows sharing a line_id) count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..formats import KIND_REASON, REASONS, Format
from ..functions.convert import CONVERTERS
from .sizing import broadcast_if_small

_ERR = "_err_"


def failures(fmt: Format) -> dict[str, Column]:
    """Per reason, whether a kept line has a value that does not convert."""
    kept = F.col(fmt.guard).isNotNull()
    flags: dict[str, list] = {r: [F.lit(False)] for r in KIND_REASON.values()}
    for fld in fmt.fields:
        if fld.kind in KIND_REASON:
            flags[KIND_REASON[fld.kind]].append(CONVERTERS[fld.kind](F.col(fld.source))[1])
    return {reason: kept & reduce(lambda a, b: a | b, conds) for reason, conds in flags.items()}


def accepted_files(lines: DataFrame, files: DataFrame, fmt: Format) -> DataFrame:
    """The files of one format whose header and values are all good.

    ``files`` is the per-file table from ``file_formats``. Only failing lines leave the scan;
    a replayed line fails like its first copy, so replays need not be removed for this.
    """
    bad = lines.where(reduce(lambda a, b: a | b, failures(fmt).values())).select("file_id").distinct()
    own = files.where((F.col("format_key") == fmt.key) & F.col("contract_ok"))
    return own.join(bad, "file_id", "left_anti").select("file_id", "file_name", "account_id", "landed_at")


def lines_of(lines: DataFrame, files: DataFrame, fmt: Format) -> DataFrame:
    """One format's landed lines of the given files, each distinct line once, with its account.

    Other files' lines go before the shuffle. Replayed lines are identical rows, so a hash
    distinct over the raw columns removes them exactly.
    """
    return lines.select("line_id", "file_id", *[f.source for f in fmt.fields if f.kind != "skip"]) \
        .join(broadcast_if_small(files.select("file_id", "account_id")), "file_id").distinct()


def file_stats(lines: DataFrame, fmt: Format) -> DataFrame:
    """Per file: distinct lines, guarded lines and whether each kind of conversion failed."""
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(fmt.guard).isNull()).alias("rows_guarded"),
        *[F.max(failed).alias(_ERR + reason) for reason, failed in failures(fmt).items()],
    )


def file_status(files: DataFrame, stats: DataFrame) -> DataFrame:
    """Acceptance of every landed file: rows_in, rows_guarded, rows_loaded, status, reason.

    ``stats`` is the union of ``file_stats`` over the formats; files without lines have zero
    rows. A file with no contract is rejected for its CONTRACT.
    """
    j = files.join(stats, "file_id", "left")
    fails = {"CONTRACT": ~F.col("contract_ok")}
    for r in KIND_REASON.values():
        fails[r] = F.coalesce(F.col(_ERR + r), F.lit(False))
    reason = None
    for r in REASONS:
        reason = F.when(fails[r], F.lit(r)) if reason is None else reason.when(fails[r], F.lit(r))
    rows_in = F.coalesce(F.col("rows_in"), F.lit(0)).cast("long")
    rows_guarded = F.coalesce(F.col("rows_guarded"), F.lit(0)).cast("long")
    return j.select(
        "file_id", "file_name", "batch_id", "account_id", "landed_at", "format_key",
        rows_in.alias("rows_in"), rows_guarded.alias("rows_guarded"), reason.alias("reason"),
    ).withColumn("status", F.when(F.col("reason").isNull(), F.lit("LOADED")).otherwise(F.lit("REJECTED"))) \
     .withColumn("rows_loaded", F.when(F.col("status") == "LOADED",
                                       F.col("rows_in") - F.col("rows_guarded")).otherwise(F.lit(0)).cast("long"))


def bronze(lines: DataFrame, files: DataFrame, fmt: Format) -> DataFrame:
    """The typed table of one format: kept lines of the given accepted files."""
    kept = lines_of(lines, files, fmt).where(F.col(fmt.guard).isNotNull())
    typed = {f.output: CONVERTERS[f.kind](F.col(f.source))[0].alias(f.output) for f in fmt.fields if f.output}
    return kept.select(*[typed.get(c, F.col(c)) for c in fmt.bronze_columns])


def quarantine(status: DataFrame) -> DataFrame:
    """Rejected files with their reason, kept apart from the bronze tables."""
    return status.where(F.col("status") == "REJECTED") \
        .select("file_id", "file_name", "batch_id", "account_id", "landed_at", "format_key", "reason")


REPORT_COLUMNS = ("file_id", "file_name", "rows_in", "rows_guarded", "rows_loaded", "status", "reason")


def load_report(status: DataFrame) -> DataFrame:
    return status.select(*REPORT_COLUMNS)

