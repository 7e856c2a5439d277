"""Each batch query against its reference SQL, run by DuckDB over the same raw feeds.

Results are compared as multisets of rows, with floats rounded to nine significant
digits, and column names must match in order. Both the small scale tables and the odd
copy (nulls, repeated rows, repeated keys) are used.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from transitlens.plans import jobs, refresh, workflows
from transitlens.plans.reference_sql import reference_queries
from transitlens.streaming import current_counts, totals

from table_folders import FEEDS, feeds_dir

DATASETS = ("sf0.001", "odd")


def _job(name):
    for module in (jobs, workflows, refresh, totals, current_counts):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime) and (v.hour, v.minute, v.second) == (0, 0, 0):
        return v.date()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__ if not isinstance(x, (int, float)) else "n", x) for x in row)


@pytest.fixture(scope="module", params=DATASETS)
def duck(request):
    folder = feeds_dir(request.param)
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_query_matches_reference_sql(spark, duck, name, tmp_path):
    folder, con = duck
    fn = _job(name)
    kwargs = {"output_dir": str(tmp_path / "out")} if "output_dir" in fn.__code__.co_varnames else {}
    result = fn(spark, folder, **kwargs)
    got = sorted((tuple(_norm(v) for v in r) for r in result.collect()), key=_key)
    cur = con.execute(reference_queries()[name])
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    assert list(result.columns) == [d[0] for d in cur.description]
    assert len(got) == len(want)
    assert got == want
