"""Batch runs into a warehouse folder: typed load, ledgers, append-only maps, quality gate,
gold export and raw archive, restartable step by step.

Layout under the warehouse root::

    reports/<name>/batch_id=B      contract check, load report, quarantine, column checks, quality report
    loaded                         state of every file and typed lines, grown by each batch's new files
    batches/B/silver/<table>       its ledgers and staged masters
    batches/B/gold/<mart>          its marts
    name_map, event_categories     tables that grow by the new names and event kinds of each batch
    _published/<n>-B               the last of these markers names the batch that readers see
    archive                        raw lines of published batches, a table that only grows
    _done/<B>/<attempt>/<step>     step markers for restarts; a failed quality gate starts a new attempt

The tables that grow (see ``grown``) get each batch's rows in one commit, without what other
batches already stored. Rerunning a batch, after any interruption, replaces exactly its own
rows: the end state equals one clean run, also if two batches run at the same time.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import formats as fm
from ..operators import ingest, marts, masters, matching, quality, statements
from ..operators.ledger import EVENT_COLUMNS, new_rows
from ..operators.sizing import broadcast_if_small
from ..session import checkpointed
from ..sources.landed import Landed
from .build import STAGED_FEEDS, Build, Params
from .grown import GrownTable, parallel
from .name_history import grown_name_map, restated_totals
from .suite import stored_report, tallied

MARTS = ("dim_asset", "dim_company", "dim_customer", "dim_wrapper", "dim_event_category", "dim_date",
         "fct_quotes", "fct_transactions", "fct_transaction_total", "fct_cash")
LINE_TABLES = tuple(sorted({f.lines for f in fm.FORMATS}))
# Facts are split by year on export so readers prune by date.
YEAR_SPLIT = {"fct_transactions": "transaction_date_key", "fct_transaction_total": "transaction_date_key",
              "fct_cash": "transfer_date_key", "fct_quotes": "quotation_date_key"}


class QualityGateError(RuntimeError):
    """Raised when an error-severity check fails; nothing is published."""


class Warehouse:
    """The folder of all batches. Bronze, silver and gold tables are those of ``batch``, or of
    the published one."""

    def __init__(self, spark: SparkSession, root: str, batch: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batch = batch

    def path(self, *parts) -> str:
        own = str(parts[0]).split("/")[0] in ("bronze", "silver", "gold")
        scope = ["batches", self.batch if self.batch is not None else self.published()] if own else []
        return "/".join(map(str, [self.root, *scope, *parts]))

    def found(self, *parts) -> list[str]:
        """Names of the files that match a pattern, in order."""
        fs, p = self._fs(self.path(*parts))
        return sorted(s.getPath().getName() for s in fs.globStatus(p) or [])

    def published(self) -> int | None:
        markers = self.found("_published", "*")
        return int(markers[-1].split("-")[1]) if markers else None

    def publish(self, batch: int) -> None:
        """Readers see all marts of the batch from the moment that its marker exists."""
        fs, p = self._fs(self.path("_published", f"{len(self.found('_published', '*')):08d}-{batch}"))
        fs.create(p, False).close()

    # -- file-system helpers (Hadoop FileSystem, so they work on any cluster store) ----------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def step_path(self, batch: int, step: str) -> str:
        return self.path("_done", batch, len(self.found("_done", batch, "failed-*")), step)

    def mark(self, batch: int, step: str) -> None:
        fs, p = self._fs(self.step_path(batch, step))
        fs.create(p, True).close()

    def done(self, batch: int, step: str) -> bool:
        return self.exists(self.step_path(batch, step))

    def fail(self, batch: int) -> None:
        """The batch's next run starts from its first step."""
        fs, p = self._fs(self.path("_done", batch, f"failed-{uuid.uuid4().hex}"))
        fs.create(p, False).close()

    def replace_dir(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Write to a fresh folder, then swap it in by rename, so readers never see a partial table.

        The previous copy is moved aside to ``_replaced/`` (never deleted here), where a
        retention job of the operator's choosing can purge it.
        """
        final = self.path(name)
        tmp = self.path("_tmp", f"{name.replace('/', '_')}-{uuid.uuid4().hex}")
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(tmp)
        fs, fp = self._fs(final)
        _, tp = self._fs(tmp)
        if partition_by and not self.found(tmp.removeprefix(self.root + "/"), "*=*"):
            df.limit(0).write.mode("overwrite").parquet(tmp)  # without rows, only this keeps the columns
        if fs.exists(fp):
            aside = self.path("_replaced", f"{name.replace('/', '_')}-{uuid.uuid4().hex}")
            _, ap = self._fs(aside)
            fs.mkdirs(ap.getParent())
            self._rename(fs, fp, ap)
        fs.mkdirs(fp.getParent())
        self._rename(fs, tp, fp)

    def _rename(self, fs, source, target) -> None:
        if not fs.rename(source, target):
            raise OSError(f"{source} could not be renamed to {target}")

    def grown(self, name: str) -> GrownTable:
        return GrownTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def failed_batches(self) -> list[int]:
        """Batches that the quality gate stopped and that no later run of theirs published."""
        fs, p = self._fs(self.path("_done", "*", "failed-*"))
        failed = {int(s.getPath().getParent().getName()) for s in fs.globStatus(p) or []}
        return sorted(failed - {int(name.split("-")[1]) for name in self.found("_published", "*")})


def last_batch(landed: Landed) -> int:
    return int(landed.table("landed_files").agg(F.max("batch_id")).first()[0])


class StoppedRun(Exception):
    """Raised by ``run_batch(stop_after=...)`` to leave a batch part-way, as an interruption would."""


def run_batch(spark: SparkSession, landed: Landed, warehouse_root: str, batch: int | None = None,
              params: Params | None = None, stop_after: str | None = None) -> DataFrame:
    """Run batch ``batch`` (default: the latest landed) over everything landed up to it.

    Steps already marked done for the batch are skipped, so a stopped run resumes; rerunning a
    finished batch changes nothing. Returns the published daily totals.
    """
    b = batch if batch is not None else last_batch(landed)
    wh = Warehouse(spark, warehouse_root, b)
    p = replace(params or Params(), up_to_batch=b)

    def step(name, fn):
        if not wh.done(b, name):
            fn()
            wh.mark(b, name)
        if name == stop_after:
            raise StoppedRun(name)

    # 1. Header contracts and typed load, with rejected files quarantined.
    step("load", lambda: load(wh, landed, p, b))
    build = _bronze_build(wh, landed, p)
    # 2. Ledgers and staged masters, written once and read back so later steps share them.
    step("silver", lambda: _silver(wh, build, b))
    build = _silver_build(wh, landed, p)
    # 3. The name map and event kinds grow by what no other batch has stored.
    names, kinds = wh.grown("name_map"), wh.grown("event_categories")

    def new_names(others):
        build.store_name_map(others())
        return {"rows": build.new_name_mappings().select(*matching.MAP_COLUMNS)}

    def new_kinds(others):
        build.stored_events = others()
        return {"rows": build.new_event_categories().select(*EVENT_COLUMNS)}

    step("name_map", lambda: names.append(str(b), new_names))
    step("event_categories", lambda: kinds.append(str(b), new_kinds))
    build.store_name_map(names.read())
    build._memo["name_map"] = names.read()
    build._memo["dim_event_category"] = marts.dim_event_category(kinds.read())
    # 4. Quality gate: errors stop the batch before anything is published.
    step("quality", lambda: _quality(wh, build, b))
    if not quality.blocking_failures(wh.read(f"reports/quality/batch_id={b}")).isEmpty():
        wh.fail(b)
        raise QualityGateError(f"batch {b}: error checks failed; nothing published")
    # 5. Publish the marts, then 6. archive the batch's raw lines.
    step("gold", lambda: export_marts(wh, build))
    step("publish", lambda: wh.publish(b))
    step("archive", lambda: archive_batch(wh, landed, b))
    return wh.read("gold/fct_transaction_total").select(
        "transaction_date_key", "customer_id", "wrapper_id", "asset_id", "total_quantity_held", "daily_amount_gbp")


def load(wh: Warehouse, landed: Landed, p: Params, b: int) -> None:
    """Types the lines of files that no earlier batch loaded, and reports on all files up to ``b``.

    The table ``loaded`` holds the state of every file and the typed lines of each format, and
    grows by one commit. Rejected files load nothing, but are not looked at again.
    """
    def new(loaded):
        files = Build(landed, p).landed_files()
        if loaded("status") is not None:
            files = files.join(loaded("status"), "file_id", "left_anti")
        files = files.transform(checkpointed)
        if files.isEmpty():
            return None
        first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
        # The range skips stored blocks of other files; the join with the new files does the rest.
        lines = {t: landed.table(t).where(F.col("file_id").between(first, last)) for t in LINE_TABLES}
        fresh = Build(landed.with_tables(landed_files=files, **lines), p)
        _use_status(fresh, fresh.status())
        return {"status": fresh.status(), **{fmt.key: fresh.bronze(fmt) for fmt in fm.FORMATS}}

    wh.grown("loaded").append(f"{b}-{uuid.uuid4().hex}", new)
    status = loaded_files(wh, b)
    parallel([lambda: wh.replace_dir(Build(landed, p).contract_check(), f"reports/contract_check/batch_id={b}"),
              lambda: wh.replace_dir(ingest.load_report(status), f"reports/load/batch_id={b}"),
              lambda: wh.replace_dir(ingest.quarantine(status), f"reports/quarantine/batch_id={b}")])


def loaded_files(wh: Warehouse, b: int) -> DataFrame:
    """The state of every file landed up to a batch."""
    status = wh.grown("loaded").read("status")
    if status is None:
        raise ValueError(f"no file has landed up to batch {b}")
    return status.where(F.col("batch_id") <= b)


def load_format(wh: Warehouse, build: Build, fmt: fm.Format) -> DataFrame:
    """Writes the typed table of one format and, beside it, which of its files were rejected."""
    own = build.files().where(F.col("format_key") == fmt.key)
    wh.replace_dir(own.join(build.accepted(fmt), "file_id", "left_anti"), f"bronze/rejected_{fmt.key}")
    wh.replace_dir(build.bronze(fmt), f"bronze/{fmt.key}")
    return wh.read(f"bronze/{fmt.key}")


def upsert_masters(wh: Warehouse, build: Build) -> DataFrame:
    """Writes the current row per natural key of every master; returns the line that each came from."""
    for kind in masters.ENTITY_NAMES:
        wh.replace_dir(build.latest(kind), f"silver/current_{kind}")
    return masters.upsert_report({kind: wh.read(f"silver/current_{kind}") for kind in masters.ENTITY_NAMES})


def rebuild_name_map(wh: Warehouse, build: Build, b: int) -> DataFrame:
    """Replaces the stored name map, whatever batches it came from, by every name's best match now."""
    names = wh.grown("name_map")
    names.append(str(b), lambda others: {"rows": build.best_match().select(*matching.MAP_COLUMNS)}, alone=True)
    return names.read()


def extend_name_map(wh: Warehouse, build: Build, b: int) -> DataFrame:
    """Adds the mappings that the batches up to ``b`` make, one after the other. Stored ones stay."""
    def new(others):
        found = grown_name_map(build).select(*matching.MAP_COLUMNS)
        found = new_rows(found, others(), ["asset_local_name_id"]).transform(checkpointed)
        return None if others() and found.isEmpty() else {"rows": found}

    wh.grown("name_map").append(f"up to {b}, {uuid.uuid4().hex}", new)
    return wh.grown("name_map").read()


def restate_totals(wh: Warehouse, landed: Landed, p: Params, b: int) -> DataFrame:
    """Brings the stored changes of the daily totals up to batch ``b``; only new files are loaded."""
    load(wh, landed, p, b)

    def new(others):
        found, stored = restated_totals(_bronze_build(wh, landed, p)), others()
        if stored is not None:
            found = found.where(F.col("batch_id") > (stored.agg(F.max("batch_id")).first()[0] or 0))
        found = found.transform(checkpointed)
        return None if stored is not None and found.isEmpty() else {"rows": found}

    wh.grown("restated_totals").append(f"up to {b}, {uuid.uuid4().hex}", new)
    return wh.grown("restated_totals").read()


def _use_status(build: Build, status: DataFrame) -> None:
    for fmt in fm.FORMATS:
        build._memo[("accepted", fmt.key)] = status.where((F.col("format_key") == fmt.key) & (F.col("status") == "LOADED")) \
            .select("file_id", "file_name", "account_id", "landed_at")
    build._memo["status"] = status


def _bronze_build(wh: Warehouse, landed: Landed, p: Params) -> Build:
    build = Build(landed, p)
    status = loaded_files(wh, p.up_to_batch).transform(checkpointed)
    _use_status(build, status)
    loaded = wh.grown("loaded")
    later = not loaded.read("status").where(F.col("batch_id") > p.up_to_batch).isEmpty()
    for fmt in fm.FORMATS:
        lines = loaded.read(fmt.key)
        build.stored_bronze[fmt.key] = statements.current_lines(lines, status) if later else lines
    return build


STAGED = ("stage_assets", "stage_companies", "stage_customers", "stage_wrappers", "stage_quotes", *STAGED_FEEDS)
LEDGERS = ("trade_ledger", "cash_ledger")


def _silver(wh: Warehouse, build: Build, b: int) -> None:
    """Writes the staged tables, then the ledgers from them. What fails the checks of single columns is
    counted on the way and stored, for the quality step may belong to a later run."""
    tally = tallied(build)

    def write(name, df):
        wh.replace_dir(build.watch(name, df), f"silver/{name}")

    build.settle_files()
    parallel([lambda n=n: write(n, getattr(build, n)()) for n in STAGED])
    _use_silver(wh, build, STAGED)
    parallel([lambda: write("trade_ledger", build.classified_trades()), lambda: write("cash_ledger", build.classified_cash())])
    counts = [(*check, n) for check, n in tally.failures().items()]
    wh.replace_dir(wh.spark.createDataFrame(counts, "table_name string, check_type string, column_name string, failures bigint"),
                   f"reports/column_checks/batch_id={b}")


def _use_silver(wh: Warehouse, build: Build, names: tuple[str, ...]) -> None:
    build._memo.update({name: wh.read(f"silver/{name}") for name in names})


def _silver_build(wh: Warehouse, landed: Landed, p: Params) -> Build:
    build = _bronze_build(wh, landed, p)
    _use_silver(wh, build, STAGED + LEDGERS)
    return build


def _quality(wh: Warehouse, build: Build, b: int) -> None:
    counted = {tuple(row[:3]): row[3] for row in wh.read(f"reports/column_checks/batch_id={b}").collect()}
    wh.replace_dir(stored_report(build, counted), f"reports/quality/batch_id={b}")


def export_marts(wh: Warehouse, build: Build) -> DataFrame:
    """Write the ten marts, each replacing its previous copy; facts split by year."""
    frames = mart_frames(build)

    def write(name, df):
        key = YEAR_SPLIT.get(name)
        if key:
            wh.replace_dir(df.withColumn("year", (F.col(key) / 10000).cast("int")), f"gold/{name}", ["year"])
        else:
            wh.replace_dir(df, f"gold/{name}")
    parallel([lambda n=n, df=df: write(n, df) for n, df in frames.items()])
    return export_report(wh)


def mart_frames(build: Build) -> dict[str, DataFrame]:
    return {
        "dim_asset": build.dim_asset(), "dim_company": build.dim_company(), "dim_customer": build.dim_customer(),
        "dim_wrapper": build.dim_wrapper(), "dim_event_category": build.dim_event_category(),
        "dim_date": build.dim_date(), "fct_quotes": build.fct_quotes(),
        "fct_transactions": build.fct_transactions(), "fct_transaction_total": build.daily_totals(),
        "fct_cash": build.fct_cash(),
    }


def export_report(wh: Warehouse) -> DataFrame:
    parts = [wh.read(f"gold/{m}").agg(F.count(F.lit(1)).alias("rows_written")).select(
        F.lit(m).alias("mart"), "rows_written") for m in MARTS]
    return reduce(lambda a, c: a.unionByName(c), parts)


def archive_batch(wh: Warehouse, landed: Landed, b: int) -> None:
    """Adds every raw line of the files that this run published to the archive, unchanged.

    A run of batch B publishes the files landed up to B. Those not archived yet are added in one
    commit, so batches may run in any order and again. Files of batches that the quality gate
    stopped wait until a run of their own batch is published. Each line table keeps its own
    schema, so a line is stored as a JSON document with its source table and hash; replays are
    stored once.
    """
    def new(archived):
        files = landed.table("landed_files").where((F.col("batch_id") <= b) & ~F.col("batch_id").isin(wh.failed_batches())) \
            .select("batch_id", "file_id", "file_name")
        if archived("files") is not None:
            files = files.join(archived("files"), "file_id", "left_anti")
        files = files.transform(checkpointed)
        if files.isEmpty():
            return None
        first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
        own = broadcast_if_small(files.select("batch_id", "file_id"))
        parts = []
        for t in LINE_TABLES:
            lines = landed.table(t).where(F.col("file_id").between(first, last))  # skips stored blocks of other files
            doc = F.to_json(F.struct(*[F.col(c) for c in lines.columns]))
            parts.append(lines.select("file_id", "line_id", F.lit(t).alias("source_table"), doc.alias("line"))
                         .join(own, "file_id"))
        # Replayed lines are identical rows, so a hash distinct keeps each line once.
        lines = reduce(lambda a, c: a.unionByName(c), parts).distinct().withColumn("line_sha256", F.sha2("line", 256))

        def counted(written):
            counts = written("lines").groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
            return files.join(counts, "file_id", "left").select(
                "batch_id", "file_id", "file_name", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
        return {"lines": lines, "files": counted}

    wh.grown("archive").append(f"{b}-{uuid.uuid4().hex}", new)


def archived_files(wh: Warehouse) -> DataFrame:
    """Every archived file with its number of distinct lines."""
    return wh.grown("archive").read("files")


def scratch_warehouse(spark: SparkSession) -> str:
    """A fresh warehouse folder under the session's shared checkpoint folder."""
    from ..session import checkpoint_dir
    return f"{checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}"

