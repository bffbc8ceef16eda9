"""Statement files: which file is current per account and kind, and stamping lines with the
account's owner, provider and account kind."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold

STAMP_COLUMNS = ("customer_email_txt", "company_number_key", "company_number_system_cd", "wrapper_key")


def current_files(accepted: DataFrame) -> DataFrame:
    """Per (account_id, file_name), the accepted statement file with the latest landed_at,
    ties to the greater file_id; every statement file holds the account's whole history, so
    it supersedes the others.

    One aggregate with map-side combining, so an account with thousands of files still
    reduces to one row per task before the shuffle.
    """
    best = accepted.where(F.col("account_id").isNotNull()).groupBy("account_id", "file_name").agg(
        F.max(F.struct("landed_at", "file_id")).alias("best"),
        F.count(F.lit(1)).alias("files"),
    )
    return best.select(
        "account_id", "file_name",
        F.col("best.file_id").alias("file_id"),
        F.col("best.landed_at").alias("landed_at"),
        (F.col("files") - 1).cast("int").alias("superseded"),
    )


def current_lines(bronze: DataFrame, current: DataFrame) -> DataFrame:
    """Bronze lines of current files only."""
    return bronze.join(current.select("file_id"), "file_id", "left_semi")


def account_stamps(accounts: DataFrame) -> DataFrame:
    """Folded owner, provider and account kind per account."""
    return accounts.select("account_id", *[fold(c).alias(c) for c in STAMP_COLUMNS])


def stamp(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the four account columns of each line's account (left join keeps every line)."""
    return lines.join(account_stamps(accounts), "account_id", "left")


def line_values(stamped: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per line its file, its date, and its normalised values as one text."""
    # Staging hands the line's key on as it is, so the file takes that place and needs no join.
    staged = stage(stamped.withColumn("line_id", F.col("file_id")))
    date = "transfer_dt" if "transfer_dt" in staged.columns else "transaction_dt"
    kept = [c for c in staged.columns if c not in ("line_id", *STAMP_COLUMNS)]
    return staged.select(F.col("line_id").alias("file_id"), F.col(date).alias("dated"), F.to_json(F.struct(*kept)).alias("line"))


def line_changes(accepted: DataFrame, values: DataFrame) -> DataFrame:
    """Every accepted statement file that has a predecessor, with each of its or the predecessor's
    lines: how often the line occurs in the file (``now``) and in the predecessor (``before``).

    A file without lines in either has one row with a null line.
    """
    in_order = Window.partitionBy("account_id", "file_name").orderBy("landed_at", "file_id")
    files = accepted.where(F.col("account_id").isNotNull()) \
        .select("file_id", "account_id", "file_name", F.lag("file_id").over(in_order).alias("previous_file_id")) \
        .where("previous_file_id is not null")
    # Lines are dealt by file, which all steps after that can use; a file holds one account's history.
    counted = values.repartition("file_id").groupBy("file_id", "dated", "line").agg(F.count(F.lit(1)).alias("n"))
    roles = files.select("file_id", F.col("file_id").alias("pair"), F.lit(True).alias("new")) \
        .unionByName(files.select(F.col("previous_file_id").alias("file_id"), F.col("file_id").alias("pair"), F.lit(False).alias("new")))
    sides = counted.join(roles, "file_id").select(F.col("pair").alias("file_id"), "dated", "line", "n", "new") \
        .repartition("file_id").groupBy("file_id", "dated", "line").agg(
        F.sum(F.when(F.col("new"), F.col("n")).otherwise(0)).alias("now"),
        F.sum(F.when(F.col("new"), 0).otherwise(F.col("n"))).alias("before"))
    return files.join(sides, "file_id", "left")


def change_report(changes: DataFrame) -> DataFrame:
    """Per file the lines kept, added and dropped, and the added ones that are dated on or before
    the predecessor's latest date. Equal lines count as often as they occur."""
    files = ["file_id", "previous_file_id", "account_id", "file_name"]
    latest = changes.where("before > 0").groupBy("file_id").agg(F.max("dated").alias("latest"))
    added = F.greatest(F.col("now") - F.col("before"), F.lit(0))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return changes.join(latest, "file_id", "left").groupBy(*files).agg(
        count(F.least("now", "before")).alias("kept"), count(added).alias("added"),
        count(F.when(F.col("dated") <= F.col("latest"), added)).alias("backdated"),
        count(F.greatest(F.col("before") - F.col("now"), F.lit(0))).alias("dropped"))


def dropped_lines(changes: DataFrame) -> DataFrame:
    """The lines that a file no longer has, with their values and how many are gone."""
    return changes.where("before > now").select("file_id", "previous_file_id", "account_id", "file_name", "dated", "line",
                                                (F.col("before") - F.col("now")).alias("times"))
