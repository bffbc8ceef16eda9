"""Spark jobs compared with independent DuckDB statements of their results on the sample tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerweave import jobs
from ledgerweave.oracles import ORACLE_SQL
from ledgerweave.sources.landed import LANDED_TABLES


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_oracle(spark, data_dir, name, sf):
    root = os.path.join(data_dir, sf)
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    df = getattr(jobs, name)(spark, root)
    got = df.collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
