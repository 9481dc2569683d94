"""DuckDB reference SQL for the exact drift metrics."""

from __future__ import annotations

from shoalcast.queries.features_sql import (
    MODEL_FEATURES,
    SCORING_FEATURES,
    unpivot_columns,
    present,
)
from shoalcast.schemas import FEATURES, READINGS

LATEST_MODEL_VERSION = """
SELECT * FROM model_versions WHERE name = 'densidad_model'
ORDER BY create_time DESC, version_id DESC LIMIT 1
"""
LATEST_VERSION_STATS = (
    f"(FROM model_feature_stats SEMI JOIN ({LATEST_MODEL_VERSION}) USING (version_id))"
)


def _two_sample_test(
    train_sql: str, batch_sql: str, group_by: str, value_expr: str = "v"
) -> str:
    """Build SQL for a two-sample Kolmogorov-Smirnov test on each group present in the batch."""
    return f"""
        WITH pooled AS (
            SELECT {group_by}, {present(value_expr)} AS x, true AS in_train FROM {train_sql}
            UNION ALL SELECT {group_by}, {present(value_expr)}, false FROM {batch_sql}
        ), shares AS (
            SELECT *, count(x) FILTER (in_train) OVER whole AS n_train,
                count(x) FILTER (NOT in_train) OVER whole AS n_batch,
                count(x) FILTER (in_train) OVER (whole ORDER BY x) AS train_through,
                count(x) FILTER (NOT in_train) OVER (whole ORDER BY x) AS batch_through
            FROM pooled WINDOW whole AS (PARTITION BY {group_by})
        ), distances AS (
            SELECT {group_by}, n_train, n_batch, max(abs(
                train_through / nullif(n_train, 0) - batch_through / nullif(n_batch, 0)
            )) AS ks_stat
            FROM shares GROUP BY ALL HAVING NOT bool_and(in_train)
        ), scaled AS (
            SELECT *, ks_stat * sqrt(n_train * n_batch / nullif(n_train + n_batch, 0)) AS l
            FROM distances
        )
        SELECT *, p_value < 0.05 AS drift_detected FROM (
            SELECT * EXCLUDE (l), CASE WHEN l < 0.2 THEN 1 ELSE list_sum(
                [2 * pow(-1, k - 1) * exp(-2 * k * k * l * l) FOR k IN range(1, 101)]
            ) END AS p_value FROM scaled
        )
    """


DRIFT_AGAINST_TRAINING = _two_sample_test(
    unpivot_columns(f"({MODEL_FEATURES})", FEATURES),
    unpivot_columns(f"({SCORING_FEATURES})", FEATURES),
    "feature",
    "round(v, 9)",
)

DRIFT_BY_ZONE = _two_sample_test(
    unpivot_columns("panel_archive", READINGS, "zona_pesca,"),
    unpivot_columns("scoring_batch", READINGS, "zona_pesca,"),
    "zona_pesca, feature",
)

MONTHLY_BATCH = (
    "(SELECT *, date_trunc('month', fecha)::DATE AS month_start FROM scoring_batch)"
)
_MONTHLY_PANEL = f"""panel_archive JOIN (SELECT DISTINCT month_start FROM {MONTHLY_BATCH})
    ON month(fecha) = month(month_start)"""

DRIFT_BY_MONTH = _two_sample_test(
    unpivot_columns(_MONTHLY_PANEL, READINGS, "month_start,"),
    unpivot_columns(MONTHLY_BATCH, READINGS, "month_start,"),
    "month_start, feature",
)

POPULATION_STABILITY = f"""
WITH pooled AS (
    SELECT feature, {present("v")} AS v, in_train FROM (
        FROM {unpivot_columns("panel_archive", READINGS, "true AS in_train,")}
        UNION ALL FROM {unpivot_columns("scoring_batch", READINGS, "false AS in_train,")}
    )
), sizes AS (
    SELECT feature, count(v) FILTER (in_train) AS n_train,
        count(v) FILTER (NOT in_train) AS n_batch,
        list(v ORDER BY v NULLS LAST) FILTER (in_train) AS ranked
    FROM pooled GROUP BY feature
), cut AS (
    SELECT feature, list_distinct([ranked[(k * n_train + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM sizes
), bins AS (
    SELECT feature, len(cuts) + 1 AS n_bins, len([c FOR c IN cuts IF c < v]) AS bin,
        count(v) FILTER (in_train) AS in_bin_train, count(v) FILTER (NOT in_train) AS in_bin_batch
    FROM pooled JOIN cut USING (feature) GROUP BY 1, 2, 3
), shares AS (
    SELECT feature, n_bins, greatest(in_bin_train / n_train, 0.0001) AS t,
        greatest(in_bin_batch / n_batch, 0.0001) AS b
    FROM bins JOIN sizes USING (feature) WHERE n_train > 0 AND n_batch > 0
)
SELECT feature, n_train, n_batch, max(n_bins) AS n_bins, sum((b - t) * ln(b / t)) AS psi
FROM sizes LEFT JOIN shares USING (feature) GROUP BY 1, 2, 3
"""


def _count_out_of_range(comparison: str, statistic: str) -> str:
    return f"""CASE WHEN NOT isnan(any_value(s.{statistic}))
        THEN count(*) FILTER (round(v, 9) {comparison} round(s.{statistic}, 9)) END"""


FEATURE_RANGE_CHECK = f"""
SELECT feature, (SELECT version_id FROM ({LATEST_MODEL_VERSION})) AS version_id, count(*) AS n_rows,
    {_count_out_of_range("<", "min")} AS n_below_min, {_count_out_of_range("<", "q01")} AS n_below_q01,
    {_count_out_of_range(">", "q99")} AS n_above_q99, {_count_out_of_range(">", "max")} AS n_above_max
FROM {unpivot_columns(f"({SCORING_FEATURES})", FEATURES)} LEFT JOIN {LATEST_VERSION_STATS} s USING (feature)
GROUP BY feature
"""
