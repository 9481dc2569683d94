"""DuckDB SQL equivalents of the prediction history reports."""

from __future__ import annotations

from shoalcast.queries.experiments_sql import MAE_IN_TONS, R2, RMSE_AND_MAE
from shoalcast.queries.layers_sql import newest
from shoalcast.schemas import BIOMASS, LOCATION

LATEST_PREDICTIONS = """
SELECT cell_id, fecha, inference_time, predicted_log_densidad,
    exp(predicted_log_densidad) - 1 AS predicted_ton_km2,
    lead(predicted_log_densidad) OVER latest_first AS previous_log_densidad,
    count(*) OVER (PARTITION BY cell_id, fecha) AS n_runs
FROM (SELECT DISTINCT * FROM prediction_history)
WINDOW latest_first AS (PARTITION BY cell_id, fecha ORDER BY inference_time DESC)
QUALIFY row_number() OVER latest_first = 1
"""


def _errors(predictions_sql: str, by: str) -> str:
    return f"""
        WITH pairs AS (
            SELECT {by}, NOT isnan(log_densidad) AND NOT isnan(predicted_log_densidad) AS scored,
                if(scored, log_densidad, NULL) AS y, if(scored, predicted_log_densidad, NULL) AS p
            FROM ({predictions_sql}) LEFT JOIN {newest(BIOMASS)} USING (cell_id, fecha)
        )
        SELECT {by}, count(*) AS n_predictions, count(y) AS n_scored, avg(p - y) AS bias,
            {RMSE_AND_MAE}, {R2}, {MAE_IN_TONS}
        FROM pairs GROUP BY {by}
    """


PREDICTION_BACKTEST = _errors(
    "SELECT DISTINCT * FROM prediction_history", "inference_time"
)

_PREDICTIONS_WITH_ZONE = f"""(
    SELECT cell_id, fecha, zona_pesca, predicted_log_densidad
    FROM prediction_history LEFT JOIN {newest(LOCATION)} USING (cell_id, fecha)
    WHERE NOT isnan(predicted_log_densidad)
    QUALIFY row_number() OVER (PARTITION BY cell_id, fecha ORDER BY inference_time DESC) = 1
)"""

ERRORS_BY_ZONE = _errors(
    f"SELECT *, year(fecha) AS anio, month(fecha) AS mes FROM {_PREDICTIONS_WITH_ZONE}",
    "anio, mes, zona_pesca",
)

PREDICTION_INTERVALS = f"""
WITH pairs AS (
    SELECT cell_id, fecha, zona_pesca, predicted_log_densidad,
        if(isnan(log_densidad), NULL, abs(predicted_log_densidad - log_densidad)) AS miss
    FROM {_PREDICTIONS_WITH_ZONE} LEFT JOIN {newest(BIOMASS)} USING (cell_id, fecha)
), margins AS (
    SELECT zona_pesca AS zone, count(miss) AS n,
        list(miss ORDER BY miss NULLS LAST)[(9 * (count(miss) + 1) + 9) // 10] AS margin
    FROM pairs GROUP BY zona_pesca
)
SELECT cell_id, fecha, zona_pesca, predicted_log_densidad, n AS n_errors, margin,
    exp(predicted_log_densidad - margin) - 1 AS lower_ton_km2,
    exp(predicted_log_densidad + margin) - 1 AS upper_ton_km2
FROM pairs JOIN margins ON zona_pesca IS NOT DISTINCT FROM zone WHERE miss IS NULL
"""

PREDICTED_ZONE_MONTH = f"""
SELECT year(fecha) AS anio, month(fecha) AS mes, zona_pesca,
    avg(exp(predicted_log_densidad) - 1) AS predicted_densidad_prom, count(*) AS n_celdas
FROM {_PREDICTIONS_WITH_ZONE} GROUP BY 1, 2, 3
"""

PREDICTED_HOTSPOTS = f"""
SELECT zona_pesca, fecha, row_number() OVER (
    PARTITION BY zona_pesca, fecha ORDER BY predicted_log_densidad DESC, cell_id
) AS hotspot_rank, cell_id, predicted_log_densidad
FROM {_PREDICTIONS_WITH_ZONE} WHERE zona_pesca IS NOT NULL QUALIFY hotspot_rank <= 10
"""

SCORING_RUN_HEALTH = """
WITH once AS (
    SELECT *, count(*) AS copies,
        if(isnan(predicted_log_densidad), NULL, predicted_log_densidad) AS p
    FROM prediction_history GROUP BY cell_id, fecha, predicted_log_densidad, inference_time
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY inference_time, p) AS times,
        abs(p - lag(p) OVER (PARTITION BY cell_id, fecha ORDER BY inference_time)) AS revision
    FROM once
)
SELECT inference_time, count(*) AS n_predictions, sum(copies - 1)::BIGINT AS n_repeats,
    count(*) - count(p) AS n_nan, count(DISTINCT p) AS n_values,
    max(times) / count(*) AS top_value_share,
    count(revision) AS n_revised, avg(revision) AS mean_revision
FROM compared GROUP BY inference_time
"""
