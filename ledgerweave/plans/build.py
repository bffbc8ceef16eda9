"""The build graph of one batch: every stage as a lazily built, memoised DataFrame.

``Build`` wires the operators together the way a batch runs them, so each job asks for what
it needs and Spark plans only that part. Nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import formats as fm
from ..operators import classify, contracts, ingest, ledger, marts, masters, matching, staging, statements, valuation
from ..sources.landed import Landed
from ..session import checkpointed
from .grown import parallel

# How the lines of each statement format are normalised before two files are compared.
STAGED = {"share_plan": staging.stage_share_plan_cash, "workplace": staging.stage_workplace_trades,
          "platform_trades": staging.stage_platform_trades, "platform_cash": staging.stage_platform_cash}

STAGED_FEEDS = ("stage_share_plan_trades", "stage_workplace_trades", "stage_platform_trades",
                "stage_share_plan_cash", "stage_workplace_cash", "stage_platform_cash")


@dataclass(frozen=True)
class Params:
    """Business parameters of a build."""
    house_prefix: str = classify.HOUSE_PREFIX
    plan_suffix: str = classify.PLAN_SUFFIX
    employee_share: Decimal = classify.EMPLOYEE_SHARE
    match_threshold: float = matching.THRESHOLD
    valuation_date: dt.date = dt.date(2025, 12, 31)
    up_to_batch: int | None = None


class Build:
    """Memoised stages over one set of landed tables."""

    def __init__(self, landed: Landed, params: Params | None = None,
                 name_map: DataFrame | None = None, event_table: DataFrame | None = None,
                 materialize: bool = True):
        self.landed = landed
        # Checkpoint the few stages many others read (file status, ledgers, name map) to the
        # shared checkpoint folder, so their lineage is computed once per build.
        self.materialize = materialize
        self.spark: SparkSession = landed.spark
        self.params = params or Params()
        self._memo: dict = {}
        # Stored append-only tables from earlier runs; None means a first run.
        self.stored_name_map = name_map
        self.stored_events = event_table
        self.stored_bronze: dict[str, DataFrame] = {}
        # Given the name and rows of a table that is about to be written; may add measures to them.
        self.watch: Callable[[str, DataFrame], DataFrame] = lambda name, df: df

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str, params: Params | None = None) -> "Build":
        return cls(Landed(spark, root), params)

    def _m(self, key, fn):
        if key not in self._memo:
            self._memo[key] = fn()
        return self._memo[key]

    def _shared(self, key, fn):
        """Like ``_m`` for a stage read by many later stages: checkpointed when materialising."""
        def make():
            df = fn()
            return checkpointed(df) if self.materialize else df
        return self._m(key, make)

    def table(self, name: str) -> DataFrame:
        return self.landed.table(name)

    # -- files -----------------------------------------------------------------------------
    def landed_files(self) -> DataFrame:
        def make():
            lf = self.table("landed_files")
            if self.params.up_to_batch is not None:
                lf = lf.where(F.col("batch_id") <= self.params.up_to_batch)
            return lf
        return self._m("landed_files", make)

    def contract_check(self) -> DataFrame:
        return self._m("contract_check", lambda: contracts.check_contracts(self.landed_files())
                       .select("file_id", "file_name", "contract", "status", "missing"))

    def files(self) -> DataFrame:
        return self._m("files", lambda: contracts.file_formats(self.landed_files()))

    def accepted(self, fmt: fm.Format) -> DataFrame:
        """The accepted files of one format."""
        return self._shared(("accepted", fmt.key), lambda: ingest.accepted_files(self.table(fmt.lines), self.files(), fmt))

    def status(self) -> DataFrame:
        """Acceptance of every landed file, with its line counts."""
        def make():
            stats = [ingest.file_stats(ingest.lines_of(self.table(f.lines), self.files().where(F.col("format_key") == f.key), f), f)
                     for f in fm.FORMATS]
            return ingest.file_status(self.files(), reduce(lambda a, b: a.unionByName(b), stats))
        return self._shared("status", make)

    def bronze(self, fmt: fm.Format, files: DataFrame | None = None) -> DataFrame:
        """Typed lines of one format, of all accepted files or of some of them. A table that an
        earlier step stored is read instead of converting the lines again."""
        if fmt.key in self.stored_bronze:
            stored = self.stored_bronze[fmt.key]
            return stored if files is None else statements.current_lines(stored, files)
        return ingest.bronze(self.table(fmt.lines), self.accepted(fmt) if files is None else files, fmt)

    def load_report(self) -> DataFrame:
        return ingest.load_report(self.status())

    # -- statements ----------------------------------------------------------------------
    def current(self, fmt: fm.Format) -> DataFrame:
        return self._shared(("current", fmt.key), lambda: statements.current_files(self.accepted(fmt)))

    def current_statements(self) -> DataFrame:
        status = self.status()
        current = statements.current_files(status.where(
            (F.col("status") == "LOADED") & F.col("format_key").isin([f.key for f in fm.STATEMENTS])))
        return current.join(status.select("file_id", F.col("rows_in").alias("lines")), "file_id") \
            .select("account_id", "file_name", "file_id", "landed_at", "superseded", "lines")

    def line_changes(self) -> DataFrame:
        """How often each line occurs in a statement file and in the one before it."""
        def values(fmt):
            return statements.line_values(statements.stamp(self.bronze(fmt), self.table("accounts")), STAGED[fmt.key])
        union = lambda frames: reduce(lambda a, b: a.unionByName(b), frames)
        return statements.line_changes(union([self.accepted(f) for f in fm.STATEMENTS]), union([values(f) for f in fm.STATEMENTS]))

    def lines(self, fmt: fm.Format) -> DataFrame:
        """Typed lines of the current files of a statement format, stamped with their account.
        Lines of superseded files are dropped as they are read."""
        return self._m(("lines", fmt.key), lambda: statements.stamp(
            self.bronze(fmt, self.current(fmt)), self.table("accounts")))

    def settle_statements(self, formats: tuple[fm.Format, ...] = fm.STATEMENTS) -> None:
        """Finds the current files of some statement formats, all at the same time."""
        parallel([lambda f=f: self.current(f) for f in formats])

    def settle_files(self) -> None:
        """Finds the current statement files and master rows, all kinds at the same time."""
        parallel([lambda f=f: self.current(f) for f in fm.STATEMENTS]
                 + [lambda k=k: self.latest(k) for k in (*masters.ENTITY_NAMES, "quotes")])

    def settle_feeds(self) -> None:
        """Writes the staged statement tables out once, for jobs that read them often."""
        def settle(name):
            self._memo[name] = checkpointed(self.watch(name, getattr(self, name)()))
        self.settle_files()
        parallel([lambda n=n: settle(n) for n in STAGED_FEEDS])

    # -- masters -------------------------------------------------------------------------
    def latest(self, kind: str) -> DataFrame:
        fmt = fm.BY_KEY[kind]
        return self._shared(("latest", kind), lambda: masters.latest_per_key(self.bronze(fmt), self.accepted(fmt), kind))

    def stage_assets(self):
        return self._m("stage_assets", lambda: masters.stage_assets(self.latest("assets")))

    def stage_companies(self):
        return self._m("stage_companies", lambda: masters.stage_companies(self.latest("companies")))

    def stage_customers(self):
        return self._m("stage_customers", lambda: masters.stage_customers(self.latest("customers")))

    def stage_wrappers(self):
        return self._m("stage_wrappers", lambda: masters.stage_wrappers(self.latest("wrappers")))

    def stage_quotes(self):
        return self._m("stage_quotes", lambda: masters.stage_quotes(self.latest("quotes")))

    def keyed_assets(self):
        return self._m("keyed_assets", lambda: masters.keyed_assets(self.stage_assets()))

    # -- staged feeds --------------------------------------------------------------------
    def stage_share_plan_trades(self):
        return self._m("stage_share_plan_trades", lambda: staging.stage_share_plan_trades(self.lines(fm.SHARE_PLAN)))

    def stage_workplace_trades(self):
        return self._m("stage_workplace_trades", lambda: staging.stage_workplace_trades(self.lines(fm.WORKPLACE)))

    def stage_platform_trades(self):
        return self._m("stage_platform_trades", lambda: staging.stage_platform_trades(self.lines(fm.PLATFORM_TRADES)))

    def stage_share_plan_cash(self):
        return self._m("stage_share_plan_cash", lambda: staging.stage_share_plan_cash(self.lines(fm.SHARE_PLAN)))

    def stage_workplace_cash(self):
        return self._m("stage_workplace_cash", lambda: staging.stage_workplace_cash(self.lines(fm.WORKPLACE)))

    def stage_platform_cash(self):
        return self._m("stage_platform_cash", lambda: staging.stage_platform_cash(self.lines(fm.PLATFORM_CASH)))

    # -- classified feeds ----------------------------------------------------------------
    def share_plan_trades(self):
        return self._m("share_plan_trades", lambda: classify.share_plan_trades(
            self.stage_share_plan_trades(), self.params.plan_suffix))

    def workplace_trades(self):
        return self._m("workplace_trades", lambda: classify.workplace_trades(self.stage_workplace_trades()))

    def platform_trades(self):
        return self._m("platform_trades", lambda: classify.platform_trades(
            self.stage_platform_trades(), self.params.house_prefix))

    def share_plan_cash(self):
        return self._m("share_plan_cash", lambda: classify.share_plan_cash(self.stage_share_plan_cash()))

    def contribution_split(self):
        return self._m("contribution_split", lambda: classify.contribution_split(
            self.stage_workplace_cash(), self.params.employee_share))

    def _platform_cash_split(self):
        return self._m("pcs", lambda: classify.split_platform_cash(self.stage_platform_cash(), self.stage_wrappers()))

    def isa_cash(self):
        return self._platform_cash_split()[0]

    def pension_cash(self):
        return self._platform_cash_split()[1]

    # -- ledgers -------------------------------------------------------------------------
    def _feed(self, name: str) -> DataFrame:
        return self.watch(name, getattr(self, name)())

    def classified_trades(self):
        """The trade ledger before it is written."""
        self.settle_statements((fm.SHARE_PLAN, fm.WORKPLACE, fm.PLATFORM_TRADES))
        return ledger.trade_ledger({fm.SHARE_PLAN.lines: self._feed("share_plan_trades"),
                                    fm.WORKPLACE.lines: self._feed("workplace_trades"),
                                    fm.PLATFORM_TRADES.lines: self._feed("platform_trades")})

    def classified_cash(self):
        """The cash ledger before it is written."""
        self.settle_statements((fm.SHARE_PLAN, fm.WORKPLACE, fm.PLATFORM_CASH))
        return ledger.cash_ledger({fm.SHARE_PLAN.lines: self._feed("share_plan_cash"),
                                   fm.WORKPLACE.lines: self._feed("contribution_split"),
                                   fm.PLATFORM_CASH.lines: self._feed("isa_cash").unionByName(self._feed("pension_cash"))})

    def trade_ledger(self):
        return self._shared("trade_ledger", lambda: self.watch("trade_ledger", self.classified_trades()))

    def cash_ledger(self):
        return self._shared("cash_ledger", lambda: self.watch("cash_ledger", self.classified_cash()))

    def cash_moves(self):
        return self._m("cash_moves", lambda: valuation.cash_moves(self.cash_ledger(), self.trade_ledger()))

    def local_names(self):
        return self._m("local_names", lambda: ledger.local_names(self.trade_ledger()))

    def event_categories(self):
        return self._m("event_categories", lambda: ledger.event_categories(self.trade_ledger(), self.cash_ledger()))

    def new_event_categories(self):
        return ledger.new_rows(self.event_categories(), self.stored_events,
                               ["event_categorisation_type", "event_type", "event_subtype"])

    def event_table(self):
        """Stored event kinds plus the new ones (the table after an append)."""
        new = self.new_event_categories()
        if self.stored_events is None:
            return new
        return self.stored_events.select(*ledger.EVENT_COLUMNS).unionByName(new.select(*ledger.EVENT_COLUMNS))

    # -- matching ------------------------------------------------------------------------
    def similarity_join(self):
        return self._m("similarity_join", lambda: matching.similarity_join(
            self.local_names(), self.keyed_assets(), self.params.match_threshold))

    def best_match(self):
        return self._shared("best_match", lambda: matching.best_match(
            self.local_names(), self.keyed_assets(), self.params.match_threshold))

    def new_name_mappings(self):
        """Best matches of names not in the stored map; stored names are never re-scored."""
        def make():
            if self.stored_name_map is None:
                return self.best_match()
            names = ledger.new_rows(self.local_names(), self.stored_name_map, ["asset_local_name_id"])
            return matching.best_match(names, self.keyed_assets(), self.params.match_threshold)
        return self._m("new_name_mappings", make)

    def store_name_map(self, stored: DataFrame | None) -> None:
        """Takes another stored map to start from."""
        self.stored_name_map = stored
        self._memo.pop("new_name_mappings", None)
        self._memo.pop("name_map", None)

    def name_map(self):
        """The map after this run: stored rows unchanged plus the new mappings."""
        def make():
            new = self.new_name_mappings().select(*matching.MAP_COLUMNS)
            if self.stored_name_map is None:
                return new
            return self.stored_name_map.select(*matching.MAP_COLUMNS).unionByName(new)
        return self._m("name_map", make)

    def resolved(self):
        return self._m("resolved", lambda: matching.resolve_assets(self.trade_ledger(), self.name_map()))

    def resolve_assets(self):
        return self.resolved().select("line_id", "transaction_dt", "customer_id", "company_id", "wrapper_id",
                                      "event_categorisation_id", "asset_local_name_txt", "asset_id")

    # -- marts ---------------------------------------------------------------------------
    def dim_asset(self):
        return self._m("dim_asset", lambda: marts.dim_asset(self.stage_assets()))

    def dim_company(self):
        return self._m("dim_company", lambda: marts.dim_company(self.stage_companies()))

    def dim_customer(self):
        return self._m("dim_customer", lambda: marts.dim_customer(self.stage_customers()))

    def dim_wrapper(self):
        return self._m("dim_wrapper", lambda: marts.dim_wrapper(self.stage_wrappers()))

    def dim_event_category(self):
        return self._m("dim_event_category", lambda: marts.dim_event_category(self.event_table()))

    def fct_quotes(self):
        return self._m("fct_quotes", lambda: marts.fct_quotes(self.stage_quotes()))

    def fct_transactions(self):
        return self._m("fct_transactions", lambda: marts.fct_transactions(self.resolved()))

    def fct_cash(self):
        return self._m("fct_cash", lambda: marts.fct_cash(self.cash_ledger()))

    def daily_totals(self):
        return self._m("daily_totals", lambda: marts.daily_totals(self.fct_transactions()))

    def dim_date(self):
        return self._m("dim_date", lambda: marts.calendar_covering(
            self.fct_transactions().select("transaction_date_key").unionByName(
                self.fct_cash().select(F.col("transfer_date_key").alias("transaction_date_key"))).unionByName(
                self.fct_quotes().select(F.col("quotation_date_key").alias("transaction_date_key")))
            .select(F.to_date(F.col("transaction_date_key").cast("string"), "yyyyMMdd").alias("d")), "d"))
