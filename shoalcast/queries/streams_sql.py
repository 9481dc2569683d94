"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from __future__ import annotations

from shoalcast.queries.drift_sql import MONTHLY_BATCH, LATEST_VERSION_STATS
from shoalcast.queries.features_sql import unpivot_columns
from shoalcast.queries.feeds_sql import LOAD_DATE
from shoalcast.queries.layers_sql import (
    RAW_TO_GOLD_REFRESH,
    RAW_TO_SILVER,
    SILVER_TO_GOLD,
    ZONE_MONTH_SUMMARY,
    order_by_latest,
    parse_feed,
)
from shoalcast.schemas import CLIMATE, OCEAN, READINGS, STORED_QUANTILES

STREAM_PANEL = RAW_TO_SILVER
STREAM_LAYERS = RAW_TO_GOLD_REFRESH
STREAM_ZONE_MONTH = ZONE_MONTH_SUMMARY

STREAM_CLIMATE = f"""
SELECT cell_id, fecha, mean AS enso_index, coalesce(n, 0) AS n_readings
FROM panel_archive LEFT JOIN (
    SELECT fecha, avg(enso_index) AS mean, count(enso_index) AS n
    FROM {parse_feed(CLIMATE)} GROUP BY fecha
) USING (fecha)
"""

STREAM_GOLD_FEATURES = f"""
SELECT cell_id, fecha, sst_c, clorofila_mg_m3, sst_roll4, chl_lag1 FROM ({SILVER_TO_GOLD})
"""

STREAM_LATEST_OCEAN = f"""
SELECT cell_id, fecha, CASE WHEN sst_c < -50 THEN NULL ELSE sst_c END AS sst_c,
    abs(clorofila_mg_m3) AS clorofila_mg_m3, salinidad_psu, oxigeno_ml_l, _ingested_at, n_received
FROM (
    SELECT *, count(*) OVER (PARTITION BY cell_id, fecha) AS n_received FROM {parse_feed(OCEAN)}
    WHERE cell_id IS NOT NULL AND fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell_id, fecha ORDER BY {order_by_latest(OCEAN)}) = 1
)
"""

STREAM_FEED_HEALTH = f"""
SELECT ingest_date, count(*) AS n_rows,
    count(*) FILTER (cell_id IS NULL OR fecha IS NULL) AS n_bad_key,
    count(*) FILTER (sst_c < -50) AS n_sentinel,
    count(*) FILTER (clorofila_mg_m3 < 0) AS n_negative_chl,
    count(*) FILTER (ingest_date - fecha > 14) AS n_late
FROM (SELECT *, {LOAD_DATE} AS ingest_date FROM {parse_feed(OCEAN)}) GROUP BY ingest_date
"""

_HAS_QUANTILES = " AND ".join(f"NOT isnan({name})" for name in STORED_QUANTILES)
_CDF_DIFFERENCES = ", ".join(
    f"abs(avg((v <= {name})::INT) - {p})" for name, p in STORED_QUANTILES.items()
)

STREAM_DRIFT_ALERTS = f"""
SELECT *, distance > 1.358 / sqrt(n) AS drift_detected FROM (
    SELECT month_start, feature, count(*) AS n,
        CASE WHEN bool_and({_HAS_QUANTILES}) THEN greatest({_CDF_DIFFERENCES}) END AS distance
    FROM {unpivot_columns(MONTHLY_BATCH, READINGS, "month_start,")}
    LEFT JOIN {LATEST_VERSION_STATS} USING (feature)
    WHERE NOT isnan(v) GROUP BY month_start, feature
)
"""
