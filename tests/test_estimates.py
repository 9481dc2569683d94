"""Tests that approximate queries stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from shoalcast.queries import (
    drift,
    drift_sql,
    features,
    features_sql,
    feeds,
    feeds_sql,
    layers_sql,
)
from shoalcast.schemas import FEATURES, READINGS, STORED_QUANTILES
from tests.compare import query_duckdb_columns, connect, ks_distance, collect_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles_within_bounds(row, values: np.ndarray) -> None:
    sorted_values, n = np.sort(values), len(values)
    assert row.n_rows == n
    for name, quantile in STORED_QUANTILES.items():
        min_rank = min(max(math.floor((quantile - 0.001) * n), 1), n)
        max_rank = min(math.ceil((quantile + 0.001) * n) + 1, n)
        assert (
            sorted_values[min_rank - 1] - 1e-9
            <= row[name]
            <= sorted_values[max_rank - 1] + 1e-9
        )


def test_cell_medians(spark, data_dir):
    sql = f"""
        SELECT cell_id, list(sst) FILTER (sst IS NOT NULL), list(chl) FILTER (chl IS NOT NULL)
        FROM {layers_sql.ocean_with_medians()} GROUP BY cell_id
    """
    exact = {cell: values for cell, *values in connect(data_dir).sql(sql).fetchall()}
    rows = feeds.approx_cell_medians(spark, data_dir).collect()
    assert sorted(row.cell_id for row in rows) == sorted(exact)
    for row in rows:
        for n, median, values in zip(row[1:3], row[3:], exact[row.cell_id]):
            assert n == len(values or []) and (median is None) == (n == 0)
            if n:
                is_median = np.isclose(np.sort(values), median, 0, 0, equal_nan=True)
                ranks = 1 + np.flatnonzero(is_median)
                assert np.abs(ranks - (n + 1) / 2).min() <= 0.01 * n + 0.5


def test_feed_coverage(spark, data_dir):
    sql = f"""
        SELECT feed, date_trunc('month', fecha)::DATE AS month_start, count(*),
            count(DISTINCT cell_id), count(DISTINCT (cell_id, fecha))
        FROM ({feeds_sql.DATED_ROWS}) WHERE cell_id IS NOT NULL GROUP BY feed, ROLLUP (month_start)
    """
    exact = {row[:2]: row[2:] for row in connect(data_dir).sql(sql).fetchall()}
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(feeds.approx_feed_coverage(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group, (n_rows, *counts) in exact.items():
        assert estimated[group][0] == n_rows
        assert list(estimated[group][1:]) == pytest.approx(counts, rel=0.05, abs=2)


def test_feature_quantiles(spark, data_dir):
    exact = query_duckdb_columns(features_sql.MODEL_FEATURES, data_dir)
    rows = features.approx_feature_quantiles(spark, data_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    for row in rows:
        assert_quantiles_within_bounds(row, exact[row.feature])


def test_drift_from_stored_summary(spark, data_dir):
    tables = [
        query_duckdb_columns(f"FROM {name}", data_dir)
        for name in ("panel_archive", "scoring_batch")
    ]
    rows = drift.approx_drift(spark, data_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(READINGS)
    for row in rows:
        train, batch = (t[row.feature][~np.isnan(t[row.feature])] for t in tables)
        assert (row.n_train, row.n_batch) == (len(train), len(batch))
        assert row.ks_stat == pytest.approx(ks_distance(train, batch), abs=0.002)


def test_drift_report_approximates_ks_test_against_normal_distribution(spark, data_dir):
    batch = query_duckdb_columns(features_sql.SCORING_FEATURES, data_dir)
    valid_stats_sql = f"""
        SELECT feature, (mean, std) FROM {drift_sql.LATEST_VERSION_STATS}
        WHERE isfinite(mean) AND isfinite(std) AND std >= 0
    """
    stats = dict(connect(data_dir).sql(valid_stats_sql).fetchall())
    rows = drift.drift_report(spark, data_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    assert len({row.inference_time for row in rows}) == 1
    for row in rows:
        assert row.n == len(batch[row.feature])
        if row.feature not in stats:
            assert (row.ks_stat, row.p_value, row.drift_detected) == (None, None, None)
            continue
        mean, std = stats[row.feature]
        reference = [
            mean + std * NormalDist().inv_cdf(p) for p in np.arange(1, 5000) / 5000
        ]
        assert row.ks_stat == pytest.approx(
            ks_distance(reference, batch[row.feature]), abs=0.04
        )
        scaled = row.ks_stat * math.sqrt(1000 * row.n / (1000 + row.n))
        series = sum(
            2 * (-1) ** (k - 1) * math.exp(-2 * (k * scaled) ** 2)
            for k in range(1, 101)
        )
        assert row.p_value == pytest.approx(series, abs=1e-9)
        assert row.drift_detected == (row.p_value < 0.05)
