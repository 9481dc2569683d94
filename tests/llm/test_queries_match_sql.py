"""Tests that corpus queries with a SQL equivalent match the DuckDB results."""

from __future__ import annotations

import pytest

from shoalcast.llm import queries, queries_sql
from tests.compare import assert_matches_sql, connect


@pytest.mark.parametrize(
    "name", ["url_verdicts", "nearest_vectors", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    for table in ("pages", "embeddings", "documents"):
        connect(medium_dir).read_parquet(f"{medium_dir}/{table}.parquet").create_view(
            table
        )
    result = getattr(queries, name)(spark, medium_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), medium_dir)
