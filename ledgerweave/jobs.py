"""Named jobs: each takes a SparkSession and the folder holding the landed tables and returns
the job's result as a DataFrame, built from the shared build graph (``plans.build``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import formats as fm
from .operators import analytics, quality, statements, textmodel, valuation
from .operators import matching as _matching
from .plans import batch as _batch
from .plans import publish as _publish
from .plans import suite as _suite
from .plans.build import Build, Params
from .session import checkpoint_dir, checkpointed
from .sources.landed import Landed
from .streaming import statements as _streams


def _b(spark: SparkSession, root: str) -> Build:
    return Build.from_dir(spark, root)


# -- landing and typed load ------------------------------------------------------------------
def contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Header contract result per landed file and matching contract."""
    return _b(spark, root).contract_check()


def _warehouse(spark: SparkSession, landed: Landed, warehouse: str | None) -> _batch.Warehouse:
    return _batch.Warehouse(spark, warehouse or _batch.scratch_warehouse(spark), _batch.last_batch(landed))


def bronze_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Writes all typed tables to the warehouse and reports per landed file."""
    landed = Landed(spark, root)
    wh = _warehouse(spark, landed, warehouse)
    _batch.load(wh, landed, Params(up_to_batch=wh.batch), wh.batch)
    return wh.read(f"reports/load/batch_id={wh.batch}")


def _ingest(fmt: fm.Format):
    def job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
        b = _b(spark, root)
        return _batch.load_format(_warehouse(spark, b.landed, warehouse), b, fmt)
    job.__name__ = "ingest_" + fmt.key
    job.__doc__ = f"Writes and returns the typed table of the {fmt.contract} format: kept lines of accepted files."
    return job


ingest_quotes = _ingest(fm.QUOTES)
ingest_assets = _ingest(fm.ASSETS)
ingest_companies = _ingest(fm.COMPANIES)
ingest_customers = _ingest(fm.CUSTOMERS)
ingest_wrappers = _ingest(fm.WRAPPERS)
ingest_share_plan = _ingest(fm.SHARE_PLAN)
ingest_workplace = _ingest(fm.WORKPLACE)
ingest_platform_cash = _ingest(fm.PLATFORM_CASH)
ingest_platform_trades = _ingest(fm.PLATFORM_TRADES)


def current_statements(spark: SparkSession, root: str) -> DataFrame:
    """The current (latest accepted) statement file per account and statement kind."""
    return _b(spark, root).current_statements()


def statement_changes(spark: SparkSession, root: str, dropped_to: str | None = None) -> DataFrame:
    """Lines that each statement file keeps, adds and drops compared with the one before it.

    The dropped lines are written to ``dropped_to``, by default a new folder in the session's
    shared one.
    """
    changes = _b(spark, root).line_changes().transform(checkpointed)
    statements.dropped_lines(changes).write.parquet(dropped_to or f"{checkpoint_dir(spark)}/dropped-lines-{uuid.uuid4().hex}")
    return statements.change_report(changes)


def master_data_upsert(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Writes the current master tables; returns the winning line per entity and natural key."""
    b = _b(spark, root)
    return _batch.upsert_masters(_warehouse(spark, b.landed, warehouse), b)


# -- staging ----------------------------------------------------------------------------------
def stage_quotes(spark, root):
    """One current price per date and ISIN."""
    return _b(spark, root).stage_quotes()


def stage_assets(spark, root):
    """One folded asset row per ISIN."""
    return _b(spark, root).stage_assets()


def stage_companies(spark, root):
    """One upper-cased provider row per company number and system."""
    return _b(spark, root).stage_companies()


def stage_customers(spark, root):
    """One customer row per folded e-mail with a full name."""
    return _b(spark, root).stage_customers()


def stage_wrappers(spark, root):
    """One folded account-kind row per wrapper key."""
    return _b(spark, root).stage_wrappers()


def stage_share_plan_trades(spark, root):
    """Share-plan purchases as stamped buy trades."""
    return _b(spark, root).stage_share_plan_trades()


def stage_workplace_trades(spark, root):
    """Stamped, folded workplace-pension trade lines."""
    return _b(spark, root).stage_workplace_trades()


def stage_platform_trades(spark, root):
    """Stamped, folded platform trade lines."""
    return _b(spark, root).stage_platform_trades()


def stage_share_plan_cash(spark, root):
    """Every share-plan allocation as a stamped cash input."""
    return _b(spark, root).stage_share_plan_cash()


def stage_workplace_cash(spark, root):
    """Workplace-pension lines as stamped cash inputs."""
    return _b(spark, root).stage_workplace_cash()


def stage_platform_cash(spark, root):
    """Stamped, folded platform cash lines."""
    return _b(spark, root).stage_platform_cash()


# -- classification and ledgers ---------------------------------------------------------------
def share_plan_trades(spark, root):
    return _b(spark, root).share_plan_trades()


def workplace_trades(spark, root):
    return _b(spark, root).workplace_trades()


def platform_trades(spark, root):
    return _b(spark, root).platform_trades()


def share_plan_cash(spark, root):
    return _b(spark, root).share_plan_cash()


def contribution_split(spark, root):
    return _b(spark, root).contribution_split()


def isa_cash(spark, root):
    return _b(spark, root).isa_cash()


def pension_cash(spark, root):
    return _b(spark, root).pension_cash()


def trade_ledger(spark, root):
    return _b(spark, root).trade_ledger()


def cash_ledger(spark, root):
    return _b(spark, root).cash_ledger()


def local_names(spark, root):
    return _b(spark, root).local_names()


def event_categories(spark, root):
    return _b(spark, root).event_categories()


def new_event_categories(spark, root):
    return _b(spark, root).new_event_categories()


# -- matching -----------------------------------------------------------------------------------
def similarity_join(spark, root):
    return _b(spark, root).similarity_join()


def best_match(spark, root):
    return _b(spark, root).best_match()


def new_name_mappings(spark, root):
    return _b(spark, root).new_name_mappings()


def resolve_assets(spark, root):
    return _b(spark, root).resolve_assets()


# -- marts ----------------------------------------------------------------------------------------
def dim_asset(spark, root):
    return _b(spark, root).dim_asset()


def dim_company(spark, root):
    return _b(spark, root).dim_company()


def dim_customer(spark, root):
    return _b(spark, root).dim_customer()


def dim_wrapper(spark, root):
    return _b(spark, root).dim_wrapper()


def dim_date(spark, root):
    """The calendar, from the year of the earliest fact on."""
    return _b(spark, root).dim_date()


def dim_event_category(spark, root):
    return _b(spark, root).dim_event_category()


def fct_quotes(spark, root):
    return _b(spark, root).fct_quotes()


def fct_transactions(spark, root):
    return _b(spark, root).fct_transactions()


def fct_cash(spark, root):
    return _b(spark, root).fct_cash()


def daily_totals(spark, root):
    return _b(spark, root).daily_totals()


# -- quality checks ------------------------------------------------------------------------------

STAGE_JOBS = ("stage_quotes", "stage_assets", "stage_companies", "stage_customers", "stage_wrappers",
              "stage_share_plan_trades", "stage_workplace_trades", "stage_platform_trades",
              "stage_share_plan_cash", "stage_workplace_cash", "stage_platform_cash")


def check_not_null(spark, root):
    """Null counts of every column of the staged tables and both ledgers."""
    b = _b(spark, root)
    targets = {n: getattr(b, n)() for n in STAGE_JOBS}
    targets["trade_ledger"] = b.trade_ledger()
    targets["cash_ledger"] = b.cash_ledger()
    return quality.check_not_null(targets)


def check_unique(spark, root):
    """Repeated values in bronze columns that should be unique."""
    b = _b(spark, root)
    return quality.check_unique([("ingest_assets", b.bronze(fm.ASSETS), "isin"),
                                 ("ingest_customers", b.bronze(fm.CUSTOMERS), "customer_email_txt"),
                                 ("ingest_wrappers", b.bronze(fm.WRAPPERS), "wrapper_key")])


def check_unique_combination(spark, root):
    """Repeated key tuples of the bronze quotes and companies."""
    b = _b(spark, root)
    return quality.check_unique_combination([
        ("ingest_quotes", b.bronze(fm.QUOTES), ["quotation_date", "isin"]),
        ("ingest_companies", b.bronze(fm.COMPANIES), ["company_number_key", "company_number_system_cd"])])


def check_accepted_values(spark, root):
    """Staged master codes outside their accepted lists."""
    b = _b(spark, root)
    tables = {"stage_assets": b.stage_assets(), "stage_companies": b.stage_companies(),
              "stage_wrappers": b.stage_wrappers()}
    return quality.check_accepted_values([(t, tables[t], c, list(v)) for t, c, v in _suite.ACCEPTED])


def check_relationship(spark, root):
    """Ledger customers and account kinds, quotes and fact assets with no parent row."""
    b = _b(spark, root)
    return quality.check_relationship([
        ("trade_ledger", b.trade_ledger(), "customer_email_txt", b.stage_customers(), "customer_email_txt"),
        ("trade_ledger", b.trade_ledger(), "wrapper_key", b.stage_wrappers(), "wrapper_key"),
        ("cash_ledger", b.cash_ledger(), "customer_email_txt", b.stage_customers(), "customer_email_txt"),
        ("cash_ledger", b.cash_ledger(), "wrapper_key", b.stage_wrappers(), "wrapper_key"),
        ("stage_quotes", b.stage_quotes(), "isin", b.stage_assets(), "isin"),
        ("fct_transactions", b.fct_transactions(), "asset_id", b.dim_asset(), "asset_id"),
    ])


def check_composite_relationship(spark, root):
    """Ledger company number and system pairs with no staged company.

    Each ledger is read once and for two columns, so neither is written out first.
    """
    b = _b(spark, root)
    b.settle_statements()
    cols = ["company_number_key", "company_number_system_cd"]
    return quality.check_composite_relationship([
        ("trade_ledger", b.classified_trades(), cols, b.stage_companies(), cols),
        ("cash_ledger", b.classified_cash(), cols, b.stage_companies(), cols)])


def quality_report(spark, root):
    """Every declared check of staged, classified and ledger tables; errors block publishing."""
    return _suite.full_report(_b(spark, root)).transform(checkpointed)


# -- analytics ------------------------------------------------------------------------------------
def running_balance(spark, root):
    return analytics.running_balance(_b(spark, root).fct_cash())


def holdings(spark, root):
    return analytics.holdings(_b(spark, root).daily_totals())


def _valuation(b: Build):
    return analytics.asof_valuation(b.fct_transactions(), b.fct_quotes(), b.params.valuation_date)


def asof_valuation(spark, root):
    return _valuation(_b(spark, root))


def principal_vs_value(spark, root):
    b = _b(spark, root)
    return analytics.principal_vs_value(b.cash_ledger(), b.fct_cash(), _valuation(b), b.params.valuation_date)


def contribution_projection(spark, root):
    b = _b(spark, root)
    pvv = analytics.principal_vs_value(b.cash_ledger(), b.fct_cash(), _valuation(b), b.params.valuation_date)
    return analytics.contribution_projection(pvv, b.cash_ledger(), b.params.valuation_date)


def money_weighted_return(spark, root):
    b = _b(spark, root)
    return analytics.money_weighted_return(b.cash_ledger(), _valuation(b), b.params.valuation_date)


def time_weighted_return(spark, root):
    """Chained sub-period returns between external cash flows per customer and account kind."""
    b = _b(spark, root)
    return valuation.time_weighted_return(b.cash_ledger(), b.cash_moves(), b.fct_transactions(), b.fct_quotes(),
                                          b.params.valuation_date)


def monthly_account_report(spark, root):
    """Opening and closing value of each account kind month by month, and what changed it."""
    b = _b(spark, root)
    return valuation.monthly_report(b.cash_ledger(), b.cash_moves(), b.fct_transactions(), b.fct_quotes(),
                                    b.params.valuation_date)


def holdings_valuation_history(spark, root):
    """Every holding valued at every month end."""
    b = _b(spark, root)
    return valuation.holdings_history(b.fct_transactions(), b.fct_quotes(), b.params.valuation_date)


def taxable_gains(spark, root):
    """Realised gains per customer, asset and UK tax year where capital tax is due."""
    b = _b(spark, root)
    return valuation.taxable_gains(b.fct_transactions(), b.dim_wrapper())


def cutoff_period_totals(spark, root):
    return analytics.cutoff_period_totals(_b(spark, root).fct_transactions())


def cash_balance_reconciliation(spark, root):
    b = _b(spark, root)
    lines = b.bronze(fm.PLATFORM_CASH, b.current(fm.PLATFORM_CASH))
    with_no = lines.join(b.table(fm.PLATFORM_CASH.lines).select("line_id", "line_no").distinct(), "line_id")
    return analytics.cash_balance_reconciliation(with_no)


def dividend_income(spark, root):
    return analytics.dividend_income(_b(spark, root).cash_ledger())


def fee_totals(spark, root):
    return analytics.fee_totals(_b(spark, root).cash_ledger())


def price_gaps(spark, root):
    return analytics.price_gaps(_b(spark, root).fct_quotes())


def approx_distinct_holders(spark, root):
    return analytics.approx_distinct_holders(_b(spark, root).fct_transactions())


def approx_amount_quantiles(spark, root):
    return analytics.approx_amount_quantiles(_b(spark, root).fct_transactions())


def tax_year_contributions(spark, root):
    b = _b(spark, root)
    return analytics.tax_year_contributions(b.cash_ledger(), b.stage_wrappers())


def split_reconciliation(spark, root):
    b = _b(spark, root)
    return analytics.split_reconciliation(b.stage_workplace_cash(), b.contribution_split())


# -- matching extras ------------------------------------------------------------------------------
def approx_name_matching(spark, root):
    b = _b(spark, root)
    return _matching.best_match(b.local_names(), b.keyed_assets(), b.params.match_threshold)


def fund_name_clusters(spark, root):
    return _matching.fund_name_clusters(_b(spark, root).local_names())


def unmatched_names(spark, root):
    b = _b(spark, root)
    return _matching.unmatched_names(_matching.resolve_assets(b.trade_ledger(), b.name_map()), b.keyed_assets())


def name_map_full_rebuild(spark, root, warehouse: str | None = None):
    """Replaces the stored name map by every local name's current best asset."""
    b = _b(spark, root)
    wh = _warehouse(spark, b.landed, warehouse)
    return _batch.rebuild_name_map(wh, b, wh.batch)


# -- batch plans -----------------------------------------------------------------------------------


def statement_batch_build(spark, root, warehouse: str | None = None, batch: int | None = None):
    """One whole batch from landed files to the published star schema; returns the daily totals."""
    wh = warehouse or _batch.scratch_warehouse(spark)
    return _batch.run_batch(spark, Landed(spark, root), wh, batch)


def batch_restart(spark, root, warehouse: str | None = None, batch: int | None = None):
    """Rerun a batch in a warehouse where an earlier run stopped; the end state equals a clean run.

    Without a warehouse, a run is stopped after its name-map step and then restarted, which
    exercises the resume path end to end.
    """
    landed = Landed(spark, root)
    if warehouse is None:
        warehouse = _batch.scratch_warehouse(spark)
        try:
            _batch.run_batch(spark, landed, warehouse, batch, stop_after="name_map")
        except _batch.StoppedRun:
            pass
    return _batch.run_batch(spark, landed, warehouse, batch)


def _run_through(spark, root, warehouse, batch, step):
    """Run a batch up to and including ``step`` (earlier steps resume if already done)."""
    wh = warehouse or _batch.scratch_warehouse(spark)
    try:
        _batch.run_batch(spark, Landed(spark, root), wh, batch, stop_after=step)
    except _batch.StoppedRun:
        pass
    return _batch.Warehouse(spark, wh)


def name_map_update(spark, root, warehouse: str | None = None, batch: int | None = None):
    """Extends the stored fund-name map by what all batches up to ``batch`` add, in their order."""
    landed = Landed(spark, root)
    wh = _warehouse(spark, landed, warehouse)
    b = batch or wh.batch
    return _batch.extend_name_map(wh, Build(landed, Params(up_to_batch=b)), b)


def restated_totals(spark, root, warehouse: str | None = None, batch: int | None = None):
    """What every batch added to the published daily totals, changed in them or removed."""
    landed = Landed(spark, root)
    wh = _warehouse(spark, landed, warehouse)
    b = batch or wh.batch
    return _batch.restate_totals(wh, landed, Params(up_to_batch=b), b)


def event_category_update(spark, root, warehouse: str | None = None, batch: int | None = None):
    """The persistent event-category table after this batch's append."""
    wh = _run_through(spark, root, warehouse, batch, "event_categories")
    return wh.grown("event_categories").read()


def gold_export(spark, root, warehouse: str | None = None, batch: int | None = None):
    """Rows written per published mart."""
    wh = warehouse or _batch.scratch_warehouse(spark)
    _batch.run_batch(spark, Landed(spark, root), wh, batch)
    return _batch.export_report(_batch.Warehouse(spark, wh))


def raw_archive(spark, root, warehouse: str | None = None, batch: int | None = None):
    """Archived files of every published batch, with their distinct line counts."""
    wh = warehouse or _batch.scratch_warehouse(spark)
    _batch.run_batch(spark, Landed(spark, root), wh, batch)
    return _batch.archived_files(_batch.Warehouse(spark, wh))


def layer_publish(spark, root, folder: str | None = None):
    """Publishes all layers as named tables and views, and counts their rows by SQL."""
    return _publish.publish(_b(spark, root), folder or _batch.scratch_warehouse(spark)).transform(checkpointed)


# -- streaming -------------------------------------------------------------------------------------
def streaming_trade_ledger(spark, root):
    """Trade fact kept current by a stream over the landed trade lines."""
    return _streams.streaming_trade_ledger(spark, root)


def streaming_daily_totals(spark, root):
    """Daily totals kept current by a stream over the landed trade lines."""
    return _streams.streaming_daily_totals(spark, root)


def streaming_latest_prices(spark, root):
    """Latest price per asset kept current by a stream over landed quote lines."""
    return _streams.streaming_latest_prices(spark, root)


# -- text model ------------------------------------------------------------------------------------
def transfer_subtype_model(spark, root):
    """Suggested subtypes for unclassified platform cash lines from a model trained on the
    keyword-classified lines."""
    b = _b(spark, root)
    labelled = textmodel.cash_details(b.stage_platform_cash(), b.isa_cash(), b.pension_cash())
    return textmodel.transfer_subtype_model(labelled)
