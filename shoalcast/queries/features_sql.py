"""DuckDB SQL for building, profiling and auditing the model features."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from shoalcast.queries.layers_sql import SILVER_TO_GOLD
from shoalcast.schemas import (
    BATCH_COLUMNS,
    FEATURES,
    GOLD_COLUMNS,
    KEY,
    LABEL,
    READINGS,
    STORED_QUANTILES,
)

SERIES_WINDOW = "WINDOW series AS (PARTITION BY cell_id ORDER BY fecha)"
ROLLING_WINDOW = "(series ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"
BACKFILL_WINDOW_SPEC = (
    "ORDER BY cell_id, fecha ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
)
QUANTILES = ", ".join(
    f"quantile_cont(v, {p}::DOUBLE) AS {n}" for n, p in STORED_QUANTILES.items()
)
MOMENTS = "avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max"


def build_select_list(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a SELECT list that applies `build_expr` to each column and keeps the column's name."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def present(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def unpivot_columns(relation: str, columns: list[str], id_columns_sql: str = "") -> str:
    """Build a subquery that unpivots `columns` into (feature, v) rows.

    `id_columns_sql` lists the identifier columns to keep, each followed by a comma.
    """
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"(SELECT {id_columns_sql} unnest({columns}) AS feature, unnest([{values}]) AS v FROM {relation})"


def split_dates(relation: str) -> str:
    """Build a subquery that assigns each distinct date to the train, valid or test split."""
    return f"""(
        SELECT fecha,
            CASE WHEN p <= i THEN 'train' WHEN p <= j THEN 'valid' ELSE 'test' END AS split
        FROM (
            SELECT *, greatest(0, least(n - 3, floor(0.70::DOUBLE * n) - 1)) AS i,
                greatest(i + 1, least(n - 2, floor(0.85::DOUBLE * n) - 1)) AS j
            FROM (
                SELECT fecha, row_number() OVER (ORDER BY fecha) - 1 AS p, count(*) OVER () AS n
                FROM (SELECT DISTINCT fecha FROM {relation})
            )
        )
    )"""


def _with_derived_features(relation: str) -> str:
    return f"""(
        SELECT *, sin(2 * pi() * mes / 12) AS mes_sin, cos(2 * pi() * mes / 12) AS mes_cos,
            sst_c - avg({present("sst_c")}) OVER (PARTITION BY cell_id) AS sst_anom,
            avg({present("clorofila_mg_m3")}) OVER {ROLLING_WINDOW} AS chl_roll4,
            lag(oxigeno_ml_l) OVER series AS ox_lag1
        FROM {relation} {SERIES_WINDOW}
    )"""


def _with_filled_features(
    relation: str, columns: list[str], partition_clause: str = ""
) -> str:
    fill_columns = [
        *columns[len(KEY) :],
        "mes_sin",
        "mes_cos",
        "sst_anom",
        "chl_roll4",
        "ox_lag1",
    ]
    return f"""
        SELECT cell_id, fecha, {build_select_list(fill_columns, _backfill_or_zero)}
        FROM {_with_derived_features(relation)} WINDOW onwards AS ({partition_clause} {BACKFILL_WINDOW_SPEC})
    """


def _backfill_or_zero(name: str) -> str:
    return f"coalesce(first_value({present(name)} IGNORE NULLS) OVER onwards, 0)"


MODEL_FEATURES = _with_filled_features(f"({SILVER_TO_GOLD})", GOLD_COLUMNS)
SCORING_FEATURES = _with_filled_features("scoring_batch", BATCH_COLUMNS)
SCORING_FEATURES_PER_CELL = _with_filled_features(
    "scoring_batch", BATCH_COLUMNS, "PARTITION BY cell_id"
)

FEATURE_MATRIX = f"""
SELECT cell_id, fecha, if(split = 'test', 'test', 'refit') AS used_for,
    [{", ".join(FEATURES)}]::DOUBLE[] AS features, log_densidad
FROM ({MODEL_FEATURES}) JOIN {split_dates("panel_archive")} USING (fecha)
"""

TEMPORAL_SPLIT = f"""
WITH labelled AS (
    SELECT cell_id, fecha, log_densidad FROM panel_archive WHERE NOT isnan(log_densidad)
)
SELECT * FROM labelled JOIN {split_dates("labelled")} USING (fecha)
"""

FEATURE_PROFILE = f"""
SELECT feature, {MOMENTS}, {QUANTILES}, avg((v IS NULL OR isnan(v))::INT) AS missing_rate
FROM {unpivot_columns(f"({MODEL_FEATURES})", FEATURES)} GROUP BY feature
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT *, list_position({[*FEATURES, LABEL]}, feature) AS place
    FROM {unpivot_columns(f"({MODEL_FEATURES})", [*FEATURES, LABEL], "cell_id, fecha,")}
)
SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n_rows,
    CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b USING (cell_id, fecha) WHERE a.place < b.place GROUP BY 1, 2
"""

MISSING_RATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, zona_pesca, feature, count(*) AS n_rows,
        count(*) FILTER (v IS NULL) AS n_null, count(*) FILTER (isnan(v)) AS n_nan,
        (n_null + n_nan) / n_rows AS missing_rate
    FROM {unpivot_columns(table, READINGS, "zona_pesca,")} GROUP BY zona_pesca, feature"""
    for table in ("panel_archive", "scoring_batch")
)

SERIES_GAPS = f"""
WITH steps AS (
    SELECT *, fecha - previous_fecha AS gap_days
    FROM (
        SELECT cell_id, fecha, lag(fecha) OVER series AS previous_fecha FROM panel_archive {SERIES_WINDOW}
    )
    WHERE previous_fecha IS NOT NULL
), usual AS (SELECT gap_days FROM steps GROUP BY 1 ORDER BY count(*) DESC, gap_days LIMIT 1)
SELECT *, (FROM usual) AS usual_days FROM steps WHERE gap_days > (FROM usual)
"""

BACKFILL_AUDIT = f"""
WITH donors AS (
    SELECT *, v IS NULL OR isnan(v) AS is_missing,
        first_value(CASE WHEN NOT isnan(v) THEN cell_id END IGNORE NULLS)
            OVER (PARTITION BY feature {BACKFILL_WINDOW_SPEC}) AS donor
    FROM {unpivot_columns(_with_derived_features(f"({SILVER_TO_GOLD})"), [*FEATURES, LABEL], "cell_id, fecha,")}
)
SELECT feature AS column_name, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (is_missing AND donor = cell_id) AS n_same_cell,
    count(*) FILTER (donor <> cell_id) AS n_other_cell, count(*) FILTER (donor IS NULL) AS n_zero
FROM donors GROUP BY feature
"""

BACKFILL_WITHIN_CELL = f"""
SELECT cell_id, fecha, {build_select_list(READINGS, _backfill_or_zero)}, log_densidad,
    {" + ".join(f"(p.{name} IS NULL OR isnan(p.{name}))::BIGINT" for name in READINGS)} AS n_filled
FROM panel_archive p WINDOW onwards AS (PARTITION BY cell_id {BACKFILL_WINDOW_SPEC})
"""

CAUSAL_FEATURES = f"""
SELECT cell_id, fecha, sst_c - avg(sst_c) OVER series AS sst_anom,
    avg(sst_c) OVER {ROLLING_WINDOW} AS sst_roll4, avg(clorofila_mg_m3) OVER {ROLLING_WINDOW} AS chl_roll4,
    lag(clorofila_mg_m3 IGNORE NULLS) OVER series AS chl_lag1,
    lag(oxigeno_ml_l IGNORE NULLS) OVER series AS ox_lag1
FROM (SELECT cell_id, fecha, {build_select_list(READINGS, present)} FROM panel_archive) {SERIES_WINDOW}
"""

TRAIN_SERVE_SKEW = f"""
WITH together AS (
    FROM scoring_batch UNION ALL BY NAME
    FROM panel_archive ANTI JOIN scoring_batch USING (cell_id, fecha)
)
SELECT cell_id, fecha,
    {present("b.sst_anom")} AS sst_anom_batch, {present("h.sst_anom")} AS sst_anom_history,
    {present("b.chl_roll4")} AS chl_roll4_batch, {present("h.chl_roll4")} AS chl_roll4_history,
    {present("b.ox_lag1")} AS ox_lag1_batch, {present("h.ox_lag1")} AS ox_lag1_history
FROM {_with_derived_features("scoring_batch")} b JOIN {_with_derived_features("together")} h USING (cell_id, fecha)
"""
