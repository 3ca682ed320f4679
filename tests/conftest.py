"""Shared fixtures: one local Spark session, the test table folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from haulmetrics.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_DIR, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="haulmetrics-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="haulmetrics-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def multi_file_tables(spark):
    """A copy of the sf0.01 tables stored as folders of several part files, as on a cluster."""
    folder = tempfile.mkdtemp(prefix="run-multi-")
    for path in sorted(Path(sf_dir("0.01")).glob("*.parquet")):
        spark.read.parquet(str(path)).repartition(4).write.parquet(os.path.join(folder, path.name))
    return folder


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(base).glob("*.parquet")):
        source = f"{path}/*.parquet" if path.is_dir() else str(path)
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def plan_text(df, mode: str = "extended") -> str:
    """The text ``DataFrame.explain`` prints (logical and physical plans for ``extended``)."""
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def assert_matches_sql(df, sql: str, base: str):
    """The Spark result equals the DuckDB result: same columns, same rows (any order)."""
    con = duck(base)
    rel = con.sql(sql)
    assert df.columns == list(rel.columns), (df.columns, rel.columns)
    got = canonical(df.collect())
    want = canonical(rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
