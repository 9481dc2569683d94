"""Compare every query that has a SQL equivalent with DuckDB's result on the same tables."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from shoalcast.queries.catalog import discover_queries
from tests.compare import assert_matches_sql


def _iter_queries_with_sql():
    for name, query in discover_queries().items():
        sql_module = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module):
            if sql := getattr(importlib.import_module(sql_module), name.upper(), None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_iter_queries_with_sql()))
def test_matches_sql_on_sample_tables(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize(("query", "sql"), list(_iter_queries_with_sql()))
def test_matches_sql_on_edge_cases_with_non_default_config(
    spark, awkward_dir, setting, query, sql
):
    setting("spark.shoalcast.maxRowsPerSlice", 100)
    setting("spark.sql.session.timeZone", "America/Lima")
    setting("spark.sql.ansi.enabled", False)
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
