"""DuckDB SQL for the feed audits."""

from __future__ import annotations

from shoalcast.queries.layers_sql import (
    measurements,
    newest,
    order_by_latest,
    ocean_with_medians,
    read,
    order_by_measurements,
    parse_feed,
)
from shoalcast.schemas import (
    BIOMASS,
    CELL_FEEDS,
    DATE,
    FEEDS,
    OCEAN,
    DATE_TEXT_KEYED_FEEDS,
    Feed,
)

LOAD_DATE = "make_timestamp(epoch_us(_ingested_at))::DATE"

DATED_ROWS = " UNION ALL ".join(
    f"""SELECT '{feed.raw_table}' AS feed, cell_id, fecha, _ingested_at
    FROM {parse_feed(feed)} WHERE fecha IS NOT NULL""" for feed in CELL_FEEDS
)

FEED_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{feed.raw_table}' AS feed, '{name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (raw IS NULL) AS n_null,
        count(*) FILTER (raw IS NOT NULL AND parsed IS NULL) AS n_unreadable,
        count(*) FILTER (parsed = 'nan') AS n_nan,
        count(*) FILTER (parsed <> 'nan') AS n_valid
    FROM (SELECT {name} AS raw, ({read(name)})::VARCHAR AS parsed FROM {feed.raw_table})"""
    for feed in FEEDS
    for name in (DATE, *feed.measurements)
)


def _rejected_rows(feed: Feed) -> str:
    reject_conditions = {"cell_id": "cell_id IS NULL", DATE: f"({read(DATE)}) IS NULL"}
    reject_conditions |= {
        name: f"{name} IS NOT NULL AND ({read(name)}) IS NULL"
        for name in feed.measurements
    }
    bad_columns = " || ".join(
        f"if({cond}, ['{name}'], [])" for name, cond in reject_conditions.items()
    )
    bad_values = " || ".join(
        f"if({cond}, [coalesce({name}, '')], [])"
        for name, cond in reject_conditions.items()
    )
    return f"""SELECT * FROM (
        SELECT '{feed.raw_table}' AS feed, cell_id, fecha, _ingested_at,
            {bad_columns} AS bad_columns, {bad_values} AS bad_values
        FROM {feed.raw_table}
    ) WHERE len(bad_columns) > 0"""


FEED_QUARANTINE = " UNION ALL ".join(map(_rejected_rows, CELL_FEEDS))

OCEAN_REPAIR_AUDIT = f"""
SELECT cell_id, any_value(n_raw) AS n_raw, count(fecha) AS n_kept,
    any_value(sst_median) AS sst_median, any_value(chl_median) AS chl_median,
    count(fecha) FILTER (sst_c < -50) AS n_sentinel,
    count(fecha) FILTER (clorofila_mg_m3 < 0) AS n_sign_fixed,
    count(fecha) FILTER (sst IS NULL AND sst_median IS NOT NULL) AS n_sst_imputed,
    count(fecha) FILTER (chl IS NULL AND chl_median IS NOT NULL) AS n_chl_imputed,
    count(fecha) FILTER (NOT isnan(sst_imputed) AND sst_imputed NOT BETWEEN 10 AND 30) AS n_clamped
FROM {ocean_with_medians()}
JOIN (SELECT cell_id, count(*) AS n_raw FROM raw_oceanograficas GROUP BY 1) USING (cell_id)
GROUP BY cell_id
"""

OCEAN_VERSION_HISTORY = f"""
WITH loads AS (
    SELECT *, [{measurements(OCEAN)}] AS reading FROM {parse_feed(OCEAN)}
    WHERE cell_id IS NOT NULL AND fecha IS NOT NULL AND _ingested_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cell_id, fecha, _ingested_at ORDER BY {order_by_measurements(OCEAN)}
    ) = 1
), changes AS (
    SELECT * FROM loads
    QUALIFY reading IS DISTINCT FROM
        lag(reading) OVER (PARTITION BY cell_id, fecha ORDER BY _ingested_at)
)
SELECT cell_id, fecha, row_number() OVER history AS version_no, {measurements(OCEAN)},
    _ingested_at AS valid_from, lead(_ingested_at) OVER history AS valid_to,
    lead(_ingested_at) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY cell_id, fecha ORDER BY _ingested_at)
"""

JOIN_LOSSES = f"""
SELECT cell_id, fecha,
    bool_or(feed = 'raw_ubicacion') AS in_location,
    bool_or(feed = 'raw_oceanograficas') AS in_ocean,
    bool_or(feed = 'raw_corrientes') AS in_currents, bool_or(feed = 'raw_biomasa') AS in_biomass
FROM ({DATED_ROWS}) WHERE cell_id IS NOT NULL
GROUP BY cell_id, fecha HAVING count(DISTINCT feed) < 4
"""

DATE_SPELLING_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{feed.raw_table}' AS feed, cell_id, fecha, count(*) AS n_spellings,
        count(DISTINCT reading) AS n_variants,
        first(reading ORDER BY {order_by_measurements(feed)})
            IS DISTINCT FROM first(reading ORDER BY {order_by_latest(feed)}) AS newest_lost
    FROM (SELECT *, struct_pack({measurements(feed)}) AS reading FROM {newest(feed, "fecha_text")})
    WHERE cell_id IS NOT NULL AND fecha IS NOT NULL
    GROUP BY cell_id, fecha HAVING count(*) > 1""" for feed in DATE_TEXT_KEYED_FEEDS
)

INGESTION_DELAYS = f"""
WITH months AS (
    SELECT feed, date_trunc('month', fecha)::DATE AS month_start, count(*) AS n_rows,
        count(*) FILTER (delay < 0) AS n_early, list(delay ORDER BY delay) AS delays
    FROM (SELECT *, {LOAD_DATE} - fecha AS delay FROM ({DATED_ROWS}) WHERE _ingested_at IS NOT NULL)
    GROUP BY 1, 2
)
SELECT feed, month_start, n_rows, n_early,
    delays[(50 * n_rows + 99) // 100] AS median_days, delays[(95 * n_rows + 99) // 100] AS p95_days,
    delays[(99 * n_rows + 99) // 100] AS p99_days, delays[n_rows] AS max_days
FROM months
"""

LABEL_CONSISTENCY = f"""
WITH labels AS (
    SELECT cell_id, fecha, log_densidad, densidad_ton_km2,
        CASE WHEN isfinite(densidad_ton_km2) AND densidad_ton_km2 >= 0
            THEN ln(1 + densidad_ton_km2) END AS expected_log
    FROM {newest(BIOMASS)} WHERE cell_id IS NOT NULL AND fecha IS NOT NULL
)
SELECT *, CASE
    WHEN log_densidad IS NULL OR NOT isfinite(log_densidad) THEN 'missing_label'
    WHEN densidad_ton_km2 IS NULL OR NOT isfinite(densidad_ton_km2) THEN 'missing_density'
    WHEN densidad_ton_km2 < 0 THEN 'negative_density'
    WHEN abs(log_densidad - expected_log) > 0.01 THEN 'mismatch'
END AS problem
FROM labels WHERE problem IS NOT NULL
"""

_CELL_NAMES = " UNION ALL ".join(
    f"SELECT '{feed.raw_table}' AS feed, cell_id FROM {feed.raw_table}"
    for feed in CELL_FEEDS
)

MISSPELLED_CELLS = rf"""
WITH names AS (
    SELECT feed, cell_id, count(*) AS n_rows, translate(
        regexp_replace(regexp_replace(cell_id, '[\t\n\r\pZ]', '', 'g'), '\p{{Pd}}', '-', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS likely_cell_id
    FROM ({_CELL_NAMES}) WHERE cell_id IS NOT NULL GROUP BY feed, cell_id
)
SELECT *, likely_cell_id IN (SELECT cell_id FROM names) AS is_known
FROM names WHERE cell_id <> likely_cell_id
"""
