"""Each job that has a DuckDB statement returns the same rows as that statement.

The statement is run over the landing tables registered as views; rows are
compared as multisets, so order and partitioning do not matter.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from procurelake.plans import jobs
from procurelake.plans.sql import oracle_queries

TABLES = ("suppliers", "purchase_orders", "incidents")
QUERIES = oracle_queries()


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def _bag(rows) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in rows)


def _duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, data_dir, name):
    expected_columns, expected = _duckdb_rows(data_dir, QUERIES[name])
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == expected_columns
    actual = [tuple(r) for r in df.collect()]
    assert _bag(actual) == _bag(expected)
