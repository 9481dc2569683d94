"""DuckDB SQL equivalents of the individual pipeline steps."""

from __future__ import annotations

from shoalcast.queries.drift_sql import LATEST_MODEL_VERSION
from shoalcast.queries.experiments_sql import MAE_IN_TONS, R2, RMSE_AND_MAE
from shoalcast.queries.features_sql import (
    ROLLING_WINDOW,
    MOMENTS,
    BACKFILL_WINDOW_SPEC,
    QUANTILES,
    SERIES_WINDOW,
    build_select_list,
    unpivot_columns,
    present,
    split_dates,
)
from shoalcast.queries.layers_sql import (
    SILVER_CLIMATE,
    newest,
    ocean_with_medians,
    deduplicate_by_key,
    parse_feed,
)
from shoalcast.schemas import BIOMASS, CURRENTS, LOCATION, OCEAN, READINGS, Feed

_READINGS = f"(SELECT cell_id, fecha, {build_select_list(READINGS, present)} FROM panel_archive)"
_PANEL_WITH_SPLITS = f"panel_archive JOIN {split_dates('panel_archive')} USING (fecha)"


def _latest_ingestion_times(feed: Feed) -> str:
    return f"""(
        SELECT cell_id, fecha, max(_ingested_at) AS {feed.name}_at FROM {parse_feed(feed)} GROUP BY ALL
    )"""


TABLE_SCAN = "SELECT * FROM raw_oceanograficas"
TABLE_OVERWRITE = "SELECT * FROM panel_archive"
PARQUET_SNAPSHOT = "SELECT * FROM scoring_batch"

TABLE_APPEND = f"""
SELECT cell_id, fecha, {", ".join(READINGS)}
FROM (FROM panel_archive UNION ALL BY NAME FROM scoring_batch)
"""

PARSE_DATE = f"SELECT fecha_text, count(*) AS n_rows, fecha FROM {parse_feed(OCEAN)} GROUP BY ALL"
SAFE_CAST = f"SELECT * EXCLUDE (fecha_text) FROM {parse_feed(LOCATION)}"

DROP_NULL_KEYS = f"""
SELECT * EXCLUDE (fecha_text) FROM {parse_feed(BIOMASS)} WHERE cell_id IS NOT NULL AND fecha IS NOT NULL
"""

SENTINEL_TO_NULL = f"""
SELECT cell_id, fecha, sst_c, if(sst_c < -50, NULL, sst_c) AS repaired FROM {parse_feed(OCEAN)}
"""

REPAIR_SIGN = f"""
SELECT cell_id, fecha, clorofila_mg_m3, abs(clorofila_mg_m3) AS repaired FROM {parse_feed(OCEAN)}
"""

CLAMP = f"""
SELECT cell_id, fecha, sst_c,
    if(sst_c IS NULL OR isnan(sst_c), sst_c, least(greatest(sst_c, 10), 30)) AS bounded
FROM {parse_feed(OCEAN)}
"""

DEDUP_LATEST = f"SELECT * FROM {newest(CURRENTS, 'fecha_text')}"

DEDUP_LATEST_PARSED = f"""
SELECT * EXCLUDE (fecha_text) FROM {newest(OCEAN)} WHERE cell_id IS NOT NULL AND fecha IS NOT NULL
"""

DEDUP_ANY = deduplicate_by_key(LOCATION)
GROUP_MEDIAN = (
    f"SELECT DISTINCT cell_id, sst_median, chl_median FROM {ocean_with_medians()}"
)

IMPUTE_GROUP_MEDIAN = f"""
SELECT cell_id, fecha, sst_imputed AS sst_c, chl_imputed AS clorofila_mg_m3
FROM {ocean_with_medians()}
"""

JOIN_FEEDS = f"""
SELECT * FROM {_latest_ingestion_times(LOCATION)}
JOIN {_latest_ingestion_times(OCEAN)} USING (cell_id, fecha)
JOIN {_latest_ingestion_times(CURRENTS)} USING (cell_id, fecha)
JOIN {_latest_ingestion_times(BIOMASS)} USING (cell_id, fecha)
"""

JOIN_DATE_DIMENSION = f"""
SELECT fecha, cell_id, log_densidad, climate.enso_index
FROM panel_archive LEFT JOIN ({SILVER_CLIMATE}) climate USING (fecha)
"""

CALENDAR_PARTS = f"""
SELECT cell_id, fecha, year(fecha) AS anio, month(fecha) AS mes, weekofyear(fecha) AS semana_anio
FROM {parse_feed(LOCATION)}
"""

CYCLIC_ENCODE = """
SELECT cell_id, fecha, mes, sin(2 * pi() * mes / 12) AS mes_sin, cos(2 * pi() * mes / 12) AS mes_cos
FROM panel_archive
"""

ROLLING_MEAN = f"""
SELECT cell_id, fecha, sst_c, clorofila_mg_m3, avg(sst_c) OVER {ROLLING_WINDOW} AS sst_roll4,
    avg({present("clorofila_mg_m3")}) OVER {ROLLING_WINDOW} AS chl_roll4
FROM panel_archive {SERIES_WINDOW}
"""

LAG_FEATURE = f"""
SELECT cell_id, fecha, clorofila_mg_m3, oxigeno_ml_l,
    lag(clorofila_mg_m3) OVER series AS chl_lag1, lag(oxigeno_ml_l) OVER series AS ox_lag1
FROM panel_archive {SERIES_WINDOW}
"""

GROUP_ANOMALY = f"""
SELECT *, {present("sst_c")} - sst_mean AS sst_anom FROM (
    SELECT cell_id, fecha, sst_c, avg({present("sst_c")}) OVER (PARTITION BY cell_id) AS sst_mean
    FROM panel_archive
)
"""

BACKFILL = f"""
SELECT cell_id, fecha, {build_select_list(READINGS, "first_value({} IGNORE NULLS) OVER onwards".format)}
FROM {_READINGS} WINDOW onwards AS ({BACKFILL_WINDOW_SPEC})
"""

FILL_CONSTANT = f"""
SELECT cell_id, fecha, {build_select_list(READINGS, "coalesce({}, 0)".format)} FROM {_READINGS}
"""
SORT_PANEL = "SELECT * FROM panel_archive ORDER BY cell_id, fecha"
LABELLED_ROWS = (
    "SELECT * FROM panel_archive WHERE fecha IS NOT NULL AND NOT isnan(log_densidad)"
)

DISTINCT_DATES = """
SELECT fecha, row_number() OVER (ORDER BY fecha) - 1 AS position, count(*) OVER () AS n_dates
FROM (SELECT DISTINCT fecha FROM panel_archive)
"""

DATE_RANGE = f"SELECT * EXCLUDE (split) FROM {_PANEL_WITH_SPLITS} WHERE split = 'valid'"

UNION_SPLITS = f"""
SELECT * EXCLUDE (split) FROM {_PANEL_WITH_SPLITS} WHERE split = 'train' UNION ALL {DATE_RANGE}
"""

PROFILE_MOMENTS = f"""
SELECT feature, {MOMENTS}, avg((v IS NULL)::INT) AS missing_rate
FROM {unpivot_columns(_READINGS, READINGS)} GROUP BY feature
"""

PROFILE_QUANTILES = f"""
SELECT feature, {QUANTILES} FROM {unpivot_columns(_READINGS, READINGS)} GROUP BY feature
"""

REGRESSION_METRICS = f"""
SELECT family, count(y) AS n_scored, avg(p - y) AS bias, {RMSE_AND_MAE}, {R2}, {MAE_IN_TONS}
FROM (
    SELECT family, NOT isnan(log_densidad) AND NOT isnan(predicted_log_densidad) AS scored,
        if(scored, log_densidad, NULL) AS y, if(scored, predicted_log_densidad, NULL) AS p
    FROM holdout_scores
) GROUP BY family
"""

LATEST_VERSION = LATEST_MODEL_VERSION
