"""Span-only queries against their DuckDB statements, row for row."""

from __future__ import annotations

import os

import pytest

from compare import columns_of_duckdb, duckdb_for, rows_of_duckdb, rows_of_spark
from conftest import data_root
from tracemill.plans import jobs
from tracemill.plans.oracles import oracle_queries

NAMES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = data_root()
    for candidate in (os.path.join(root, request.param), os.path.join(os.path.dirname(root.rstrip("/")), request.param)):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip(f"no {request.param} folder")


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, tables, name):
    sql = oracle_queries()[name]
    con = duckdb_for(tables)
    df = getattr(jobs, name)(spark, tables)
    assert df.columns == columns_of_duckdb(con, sql)
    assert rows_of_spark(df) == rows_of_duckdb(con, sql)
