"""DuckDB SQL for the silver and gold layers, including fragments that parse the raw feeds."""

from __future__ import annotations

from shoalcast.schemas import (
    BIOMASS,
    CLIMATE,
    CURRENTS,
    DATE,
    LOCATION,
    OCEAN,
    ZONE,
    Feed,
)

_NUMBER_PATTERN = (
    r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf|[+-]?infinity"
)


def read(column: str) -> str:
    """Build an expression that parses a raw column, yielding null for unparseable values."""
    trimmed = f"trim({column}, ' ')"
    if column == DATE:
        return f"""CASE
            WHEN regexp_matches({trimmed}, '^0000-|/0000$') THEN NULL
            WHEN regexp_full_match({trimmed}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')
                THEN try_strptime({trimmed}, '%Y-%m-%d')::DATE
            WHEN regexp_full_match({trimmed}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                THEN try_strptime({trimmed}, '%d/%m/%Y')::DATE
        END"""
    pattern, dtype = (
        ("[+-]?[0-9]+", "BIGINT") if column == ZONE else (_NUMBER_PATTERN, "DOUBLE")
    )
    return f"if(regexp_full_match({trimmed}, '{pattern}', 'i'), try_cast({trimmed} AS {dtype}), NULL)"


def measurements(feed: Feed) -> str:
    return ", ".join(feed.measurements)


def order_by_measurements(feed: Feed) -> str:
    return ", ".join(f"{name} ASC NULLS LAST" for name in feed.measurements)


def order_by_latest(feed: Feed) -> str:
    return f"_ingested_at DESC NULLS LAST, {order_by_measurements(feed)}"


def parse_feed(feed: Feed, where: str = "true") -> str:
    """Build a subquery that parses a feed and keeps the raw date string as `fecha_text`."""
    parsed_columns = ", ".join(
        f"{read(name)} AS {name}" for name in (DATE, *feed.measurements)
    )
    return f"""(
        SELECT * REPLACE ({parsed_columns}), r.fecha AS fecha_text FROM {feed.raw_table} r WHERE {where}
    )"""


def newest(feed: Feed, date_column: str = DATE, where: str = "true") -> str:
    """Build a subquery for the latest parsed row per cell and `date_column` (fecha or fecha_text)."""
    return f"""(
        SELECT * FROM {parse_feed(feed, where)}
        QUALIFY row_number() OVER (PARTITION BY cell_id, {date_column} ORDER BY {order_by_latest(feed)}) = 1
    )"""


def deduplicate_by_date_text(feed: Feed, where: str = "true") -> str:
    return f"SELECT cell_id, fecha, {measurements(feed)} FROM {newest(feed, 'fecha_text', where)}"


def deduplicate_by_key(feed: Feed, where: str = "true") -> str:
    return f"""
        SELECT * FROM ({deduplicate_by_date_text(feed, where)})
        WHERE cell_id IS NOT NULL AND fecha IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cell_id, fecha ORDER BY {order_by_measurements(feed)}) = 1
    """


def ocean_with_medians(where: str = "true") -> str:
    """Build a subquery adding repaired sst and chl and their cell medians to the latest ocean rows."""
    return f"""(
        WITH repaired AS (
            SELECT *, CASE WHEN sst_c < -50 THEN NULL ELSE sst_c END AS sst,
                abs(clorofila_mg_m3) AS chl
            FROM {newest(OCEAN, DATE, where)}
        ), medians AS (
            SELECT cell_id,
                list(sst ORDER BY sst NULLS LAST)[(count(sst) + 1) // 2] AS sst_median,
                list(chl ORDER BY chl NULLS LAST)[(count(chl) + 1) // 2] AS chl_median
            FROM repaired GROUP BY cell_id
        )
        SELECT *, coalesce(sst, sst_median) AS sst_imputed, coalesce(chl, chl_median) AS chl_imputed
        FROM repaired JOIN medians USING (cell_id)
    )"""


def clean_ocean(where: str = "true") -> str:
    return f"""
        SELECT cell_id, fecha,
            CASE WHEN isnan(sst_imputed) THEN sst_imputed WHEN sst_imputed < 10 THEN 10
                WHEN sst_imputed > 30 THEN 30 ELSE sst_imputed END AS sst_c,
            chl_imputed AS clorofila_mg_m3, salinidad_psu, oxigeno_ml_l
        FROM {ocean_with_medians(where)} WHERE fecha IS NOT NULL
    """


def panel(where: str = "true", join_biomass: str = "JOIN") -> str:
    """Build the panel query from the cell feed rows that match `where`."""
    return f"""
        SELECT cell_id, fecha, year(fecha) AS anio, month(fecha) AS mes,
            weekofyear(fecha) AS semana_anio, {measurements(LOCATION)}, {measurements(OCEAN)},
            {measurements(CURRENTS)}, enso_index, {measurements(BIOMASS)}
        FROM ({deduplicate_by_key(LOCATION, where)})
        JOIN ({clean_ocean(where)}) USING (cell_id, fecha)
        JOIN ({deduplicate_by_key(CURRENTS, where)}) USING (cell_id, fecha)
        {join_biomass} ({deduplicate_by_key(BIOMASS, where)}) USING (cell_id, fecha)
        LEFT JOIN ({SILVER_CLIMATE}) USING (fecha)
    """


def _with_gold_features(panel_relation: str) -> str:
    return f"""
        SELECT *,
            avg(sst_c) OVER (series ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS sst_roll4,
            lag(clorofila_mg_m3) OVER series AS chl_lag1
        FROM {panel_relation}
        WINDOW series AS (PARTITION BY cell_id ORDER BY fecha)
    """


def summary(panel_relation: str) -> str:
    return f"""
        SELECT year(fecha) AS anio, month(fecha) AS mes, zona_pesca, avg(sst_c) AS sst_prom,
            avg(clorofila_mg_m3) AS chl_prom, avg(densidad_ton_km2) AS densidad_prom,
            count(*) AS n_celdas
        FROM {panel_relation} GROUP BY 1, 2, 3
    """


SILVER_LOCATION = deduplicate_by_date_text(LOCATION)
SILVER_OCEAN = clean_ocean()
SILVER_CURRENTS = deduplicate_by_date_text(CURRENTS)
SILVER_BIOMASS = deduplicate_by_date_text(BIOMASS)

SILVER_CLIMATE = f"""
SELECT fecha, avg(enso_index) AS enso_index
FROM {parse_feed(CLIMATE)} WHERE fecha IS NOT NULL GROUP BY fecha
"""

RAW_TO_SILVER = panel()

PANEL_AS_OF = panel(
    "coalesce(_ingested_at <= (SELECT max(inference_time) FROM prediction_history), true)"
)

SILVER_TO_GOLD = _with_gold_features("panel_archive")
RAW_TO_GOLD_FEATURES = _with_gold_features(f"({RAW_TO_SILVER})")

_OBSERVED_ROWS = panel(join_biomass="LEFT JOIN")

ROWS_TO_SCORE = f"""
SELECT * EXCLUDE (anio, log_densidad, densidad_ton_km2),
    log_densidad IS NULL OR isnan(log_densidad) AS to_score
FROM ({_with_gold_features(f"({_OBSERVED_ROWS})")})
QUALIFY bool_or(to_score) OVER (PARTITION BY cell_id)
"""

ZONE_MONTH_SUMMARY = summary("panel_archive")
RAW_TO_GOLD_REFRESH = summary(f"({RAW_TO_SILVER})")

SORTED_SNAPSHOT = """
SELECT row_number() OVER (ORDER BY cell_id, fecha) - 1 AS row_index, * FROM panel_archive
"""
