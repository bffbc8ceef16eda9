"""Warehouse runs: reruns and restarts reach the state of one clean run; errors block publishing."""

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerweave.plans.batch import LINE_TABLES, QualityGateError, StoppedRun, Warehouse, archive_batch, archived_files, run_batch
from ledgerweave.plans.build import Params
from ledgerweave.plans.grown import GrownTable

from . import landed_case
from .landed_case import build_landed

PARAMS = Params(house_prefix="ACME ")


def _wh(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/wh-{uuid.uuid4().hex}"


def _state(spark, root):
    wh = Warehouse(spark, root)
    out = {}
    tables = {name: wh.grown(name).read() for name in ("name_map", "event_categories")}
    tables |= {"archive": wh.grown("archive").read("files"), "lines": wh.grown("archive").read("lines")}
    for name, df in (tables | {name: wh.read(name) for name in ("gold/fct_transaction_total", "gold/dim_asset")}).items():
        out[name] = sorted((tuple(r) for r in df.collect()), key=repr)
    return out


@pytest.fixture(scope="module")
def clean(spark):
    root = _wh(spark)
    run_batch(spark, build_landed(spark), root, params=PARAMS)
    return root


def test_rerun_changes_nothing(spark, clean):
    before = _state(spark, clean)
    run_batch(spark, build_landed(spark), clean, params=PARAMS)
    assert _state(spark, clean) == before
    wh = Warehouse(spark, clean)
    ids = wh.grown("name_map").read().groupBy("asset_local_name_id").count().where(F.col("count") > 1)
    assert ids.count() == 0


@pytest.mark.parametrize("stop_after", ["load", "silver", "name_map", "quality", "gold"])
def test_restart_equals_clean_run(spark, clean, stop_after):
    root = _wh(spark)
    landed = build_landed(spark)
    with pytest.raises(StoppedRun):
        run_batch(spark, landed, root, params=PARAMS, stop_after=stop_after)
    run_batch(spark, landed, root, params=PARAMS)
    assert _state(spark, root) == _state(spark, clean)


def test_archive_keeps_every_line_once(spark, clean):
    files = {r["file_id"]: r["lines"] for r in archived_files(Warehouse(spark, clean)).collect()}
    assert files[203] == 2  # the replayed line is stored once
    assert len(files) == len(landed_case.FILES)


def test_error_check_blocks_publishing(spark):
    # An account whose owner is not in the customer master breaks a ledger relationship.
    accounts = [a if a[0] != 4 else (4, "nobody@example.com", *a[2:]) for a in landed_case.ACCOUNTS]
    old = landed_case.ACCOUNTS
    landed_case.ACCOUNTS = accounts
    try:
        landed = build_landed(spark)
    finally:
        landed_case.ACCOUNTS = old
    root = _wh(spark)
    with pytest.raises(QualityGateError):
        run_batch(spark, landed, root, 20240501, params=PARAMS)
    wh = Warehouse(spark, root)
    assert wh.published() is None and archived_files(wh) is None
    # A later batch is published, but the failed one's files are archived only once it is published itself.
    wh.publish(20240502)
    archive_batch(wh, landed, 20240502)
    assert {r.batch_id for r in archived_files(wh).collect()} == {20240201, 20240502}
    run_batch(spark, build_landed(spark), root, 20240501, params=PARAMS)
    assert sorted(r.file_id for r in archived_files(wh).collect()) == sorted(f[0] for f in landed_case.FILES)


def test_older_batch_keeps_its_own_rows(spark):
    root, landed = _wh(spark), build_landed(spark)
    batches = sorted(r[0] for r in landed.table("landed_files").select("batch_id").distinct().collect())
    rows = lambda b: sorted((tuple(r) for r in run_batch(spark, landed, root, b, params=PARAMS).collect()), key=repr)
    first = rows(batches[0])
    last = rows(batches[-1])
    assert rows(batches[0]) == first
    assert sorted((tuple(r) for r in Warehouse(spark, root).read("gold/fct_transaction_total")
                   .select("transaction_date_key", "customer_id", "wrapper_id", "asset_id", "total_quantity_held",
                           "daily_amount_gbp").collect()), key=repr) == last


def test_archive_keeps_its_lines_whatever_the_order_of_batches(spark):
    wh, landed = Warehouse(spark, _wh(spark)), build_landed(spark)
    own = lambda up_to: sorted((f[1], f[0], f[3], len(f[5])) for f in landed_case.FILES if f[1] <= up_to)
    files = lambda: sorted((r.batch_id, r.file_id, r.file_name, r.lines) for r in archived_files(wh).collect())
    archive_batch(wh, landed, 20240201)
    assert files() == own(20240201)
    for batch in (20240502, 20240501, 20240201, 20240502):
        archive_batch(wh, landed, batch)
        assert files() == own(20240502)
    lines = wh.grown("archive").read("lines")
    assert lines.count() == lines.select("source_table", "line_id").distinct().count() == sum(len(f[5]) for f in landed_case.FILES)


def test_second_batch_reads_no_line_of_earlier_files(spark, clean):
    root, landed = _wh(spark), build_landed(spark)
    run_batch(spark, landed, root, 20240501, params=PARAMS)
    later = landed.with_tables(**{t: landed.table(t).where("file_id > 206") for t in LINE_TABLES})
    run_batch(spark, later, root, params=PARAMS)
    assert _state(spark, root) == _state(spark, clean)


def test_two_writers_at_once_add_no_row_twice(spark):
    table = GrownTable(spark, _wh(spark))
    calls = []

    def new(others):
        calls.append(1)
        if len(calls) == 1:  # another batch commits the same names while this one is at work
            table.append("other", lambda _: {"rows": spark.range(5)})
        rows = spark.range(8)
        return {"rows": rows.join(others(), "id", "left_anti") if others() else rows}

    table.append("own", new)
    assert len(calls) == 2 and sorted(r.id for r in table.read().collect()) == list(range(8))
    table.append("own", lambda others: {"rows": spark.range(8, 9)})
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4, 8]
    table.append("all", lambda others: {"rows": spark.range(1)}, alone=True)
    assert [r.id for r in table.read().collect()] == [0]


def test_a_part_can_follow_from_written_ones(spark):
    table = GrownTable(spark, _wh(spark))
    made = spark.sparkContext.accumulator(0)

    def make(row):
        made.add(1)
        return row
    rows = spark.createDataFrame(spark.range(6).rdd.map(make), "id long")
    table.append("own", lambda _: {"sums": lambda written: written("rows").groupBy().sum("id"), "rows": rows})
    assert table.read("sums").first()[0] == 15 and table.read().count() == 6
    assert made.value == 6
