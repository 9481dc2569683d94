"""The reports on training runs and published versions in DuckDB's SQL."""

from __future__ import annotations

from shoalcast.queries.features_sql import SERIES_WINDOW, TEMPORAL_SPLIT
from shoalcast.schemas import FEATURES

# Regression metrics over label y and prediction p, which must be both non-null or both null.
RMSE_AND_MAE = "sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae_log"
MAE_IN_TONS = "avg(abs((exp(y) - 1) - (exp(p) - 1))) AS mae_real_ton_km2"
R2 = """CASE WHEN min(y) = max(y) THEN bool_and(y = p)::DOUBLE
    ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2_log"""

_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_object_or_null(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN if(json_type({column}) = 'OBJECT', {column}, NULL) END"


EARLY_STOPPING_POINTS = """
WITH losses AS (
    SELECT trial_id, unnest(loss_curve) AS loss, generate_subscripts(loss_curve, 1) AS i
    FROM tuning_trials
), improvements AS (
    SELECT * FROM losses WHERE NOT isnan(loss)
    QUALIFY coalesce(loss < min(loss) OVER (
        PARTITION BY trial_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), waits AS (
    SELECT *, i - 1 - lag(i, 1, 0) OVER (PARTITION BY trial_id ORDER BY i) AS waited
    FROM improvements
), reached AS (
    SELECT * FROM waits QUALIFY max(waited) OVER (PARTITION BY trial_id ORDER BY i) < 150
), best AS (
    SELECT trial_id, max(i) AS best_iteration, min(loss) AS best_rmse FROM reached GROUP BY 1
)
SELECT trial_id, run_id, family, trial, best_iteration, best_rmse,
    least(coalesce(len(loss_curve), 0), coalesce(best_iteration, 0) + 150) AS trees_used,
    coalesce(len(loss_curve), 0) >= coalesce(best_iteration, 0) + 150 AS stopped_early
FROM tuning_trials LEFT JOIN best USING (trial_id)
"""

BEST_TRIALS = f"""
SELECT run_id, family, trial_id, trial, best_iteration, best_rmse,
    coalesce(params_json, '{{}}') AS params_json, count(*) OVER search AS trials
FROM ({EARLY_STOPPING_POINTS}) JOIN tuning_trials USING (trial_id, run_id, family, trial)
WINDOW search AS (PARTITION BY run_id, family)
QUALIFY row_number() OVER (search ORDER BY best_rmse NULLS LAST, trial, trial_id) = 1
    AND best_rmse IS NOT NULL
"""

TRIAL_PARAMETERS = f"""
SELECT trial_id, run_id, family, m.key AS param,
    CASE WHEN m.type IN {_JSON_NUMERIC_TYPES} THEN m.value::DOUBLE END AS number_value,
    CASE WHEN m.type IN ('VARCHAR', 'BOOLEAN') THEN m.value ->> '$' END AS text_value
FROM (SELECT *, {_json_object_or_null("params_json")} AS settings FROM tuning_trials), json_each(settings) m
QUALIFY row_number() OVER (PARTITION BY trial_id, m.key ORDER BY m.id DESC) = 1
"""

_CANDIDATE_METRICS = f"""
SELECT run_id, family, count(*) AS n_test, {RMSE_AND_MAE}, {R2}, {MAE_IN_TONS}
FROM (SELECT *, log_densidad AS y, predicted_log_densidad AS p FROM holdout_scores)
WHERE NOT isnan(y) AND NOT isnan(p) GROUP BY run_id, family
"""

CANDIDATE_REPORT = f"""
SELECT m.*, coalesce(t.trials, 0) AS trials, best_rmse AS best_validation_rmse,
    params_json AS best_params_json
FROM ({_CANDIDATE_METRICS}) m
LEFT JOIN (SELECT run_id, family, count(*) AS trials FROM tuning_trials GROUP BY 1, 2) t
    USING (run_id, family)
LEFT JOIN ({BEST_TRIALS}) b USING (run_id, family)
"""

CANDIDATE_RANKING = f"""
SELECT *, family_rank = 1 AS is_winner FROM (
    SELECT run_id, family, rmse AS test_rmse, row_number() OVER (
        PARTITION BY run_id ORDER BY round(rmse, 9),
        list_position(['binned', 'leaf_limited', 'gain_pruned'], family) NULLS LAST, family
    ) AS family_rank
    FROM ({_CANDIDATE_METRICS})
)
"""

WINNER_MARGINS = f"""
WITH daily AS (
    SELECT run_id, family, fecha, is_winner, test_rmse,
        avg((log_densidad - predicted_log_densidad) ^ 2) AS mse
    FROM holdout_scores JOIN ({CANDIDATE_RANKING}) USING (run_id, family)
    WHERE NOT isnan(log_densidad) AND NOT isnan(predicted_log_densidad) GROUP BY ALL
)
SELECT run_id, loser.family, best.family AS winner, count(*) AS n_dates,
    avg(loser.mse - best.mse) AS daily_gap,
    stddev_samp(loser.mse - best.mse) / sqrt(count(*)) AS standard_error,
    max(loser.test_rmse ^ 2 - best.test_rmse ^ 2) AS mse_gap
FROM daily loser JOIN daily best USING (run_id, fecha)
WHERE best.is_winner AND NOT loser.is_winner GROUP BY 1, 2, 3
"""

NAIVE_BASELINES = f"""
WITH tested AS (
    SELECT log_densidad AS y, avg(log_densidad) FILTER (split <> 'test') OVER () AS overall,
        avg(log_densidad) FILTER (split <> 'test') OVER (PARTITION BY cell_id) AS of_cell,
        lag(log_densidad) OVER series AS before
    FROM ({TEMPORAL_SPLIT}) {SERIES_WINDOW} QUALIFY split = 'test'
), forecasts AS (
    SELECT y, overall, unnest(['global_mean', 'cell_mean', 'last_value']) AS baseline,
        unnest([overall, of_cell, before]) AS own
    FROM tested
)
SELECT baseline, count(*) AS n_test, count(*) - count(own) AS n_fallback,
    {RMSE_AND_MAE}, {MAE_IN_TONS}
FROM (SELECT *, coalesce(own, overall) AS p FROM forecasts) GROUP BY baseline
"""

LATEST_MODEL_VERSIONS = f"""
SELECT name, version_id, create_time, uri, count(*) OVER (PARTITION BY name) AS n_versions, (
    SELECT count(*) FROM model_feature_stats s
    WHERE s.version_id = v.version_id AND list_contains({FEATURES}, feature)
        AND NOT isnan(mean) AND NOT isnan(std)
) AS n_features
FROM model_versions v
QUALIFY row_number() OVER (PARTITION BY name ORDER BY create_time DESC, version_id DESC) = 1
"""

MODEL_METADATA_HISTORY = f"""
WITH described AS (
    SELECT *,
        CASE WHEN json_type(m, '$.winner') = 'VARCHAR' THEN m ->> '$.winner' END AS winner,
        CASE WHEN json_type(m, '$.test_rmse') IN {_JSON_NUMERIC_TYPES}
            THEN (m ->> '$.test_rmse')::DOUBLE END AS test_rmse,
        CASE WHEN json_type(m, '$.candidates') = 'ARRAY'
            THEN json_array_length(m, '$.candidates')::BIGINT END AS n_candidates,
        CASE WHEN json_type(m, '$.features') = 'ARRAY'
            THEN json_array_length(m, '$.features')::BIGINT END AS n_features
    FROM (SELECT *, {_json_object_or_null("metadata_json")} AS m FROM model_versions)
)
SELECT version_id, name, row_number() OVER history AS version_no, winner, test_rmse, n_candidates,
    n_features, test_rmse - lag(test_rmse) OVER history AS rmse_change
FROM described WINDOW history AS (PARTITION BY name ORDER BY create_time, version_id)
"""
