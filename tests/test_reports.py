"""Tests for reports on hand-computed cases. The malformed strings are synthetic test data."""

from __future__ import annotations

import math
from datetime import date
from shoalcast.plans.features import build_causal_features
from shoalcast.reports import experiments, feature_audits, feed_audits, predictions
from shoalcast.schemas import (
    BIOMASS,
    CHLOROPHYLL,
    CURRENTS,
    KEY,
    LABEL,
    LOCATION,
    OCEAN,
    OXYGEN,
    PREDICTION,
    SST,
    TABLE_SCHEMAS,
    ZONE,
    typed_schema,
)
from tests.compare import assert_same_rows
from tests.frames import (
    INF,
    NAN,
    frame,
    load_timestamp,
    panel,
    create_raw_feed,
    week_start,
)

FIRST, SECOND, THIRD, FOURTH = (str(week_start(week)) for week in range(1, 5))


def table(spark, name, rows):
    return frame(spark, TABLE_SCHEMAS[name], rows)


def test_quality_report_assigns_each_raw_value_to_one_category(spark):
    rows = [
        ("A", FIRST, 1, "-999", "nan"),
        ("A", "31/2/2021", 1, "", "1,5"),
        (None, None, None),
    ]
    assert_same_rows(
        feed_audits.build_quality_report(
            {BIOMASS: create_raw_feed(spark, BIOMASS, rows + rows[:1])}
        ),
        [
            ("raw_biomasa", "fecha", 4, 1, 1, 0, 2),
            ("raw_biomasa", "log_densidad", 4, 1, 1, 0, 2),
            ("raw_biomasa", "densidad_ton_km2", 4, 1, 1, 2, 0),
        ],
    )


def test_ocean_repairs_are_counted_after_deduplication(spark):
    rows = [
        ("A", FIRST, 1, "-999", "-9"),
        ("A", FIRST, 2, "35", "-2"),
        ("A", SECOND, 1, "-999"),
    ]
    rows += [
        ("A", THIRD, 1, "NaN", "1"),
        ("B", "never", 1, "5", "-3"),
        (None, FIRST, 1, "20"),
    ]
    assert_same_rows(
        feed_audits.audit_ocean_repairs(create_raw_feed(spark, OCEAN, rows)),
        [("A", 4, 3, 35, 1, 1, 1, 1, 1, 2), ("B", 1, 0, 5, 3, 0, 0, 0, 0, 0)],
    )


def test_reverted_value_creates_new_version_but_duplicate_does_not(spark):
    loads = [(1, "NaN"), (2, "NaN"), (3, "NaN"), (3, "20"), (4, "NaN"), (None, "7")]
    versions = feed_audits.ocean_versions(
        create_raw_feed(spark, OCEAN, [("A", FIRST, *x) for x in loads])
    )
    assert_same_rows(
        versions.select("version_no", SST, "valid_from", "valid_to", "is_current"),
        [
            (1, NAN, load_timestamp(1), load_timestamp(3), False),
            (2, 20, load_timestamp(3), load_timestamp(4), False),
            (3, NAN, load_timestamp(4), None, True),
        ],
    )


def test_finds_unmatched_join_keys_and_malformed_cell_ids(spark):
    ocean = [
        ("C1-2", FIRST, 1),
        ("C1-2", SECOND, 1),
        (None, FIRST, 1),
        ("c9", "never", 1),
    ]
    biomass = [("C1-2", "4/1/2021", 1), (" c1–2", SECOND, 1), (" c1–2", SECOND, 2)]
    raw_feeds = {
        OCEAN: create_raw_feed(spark, OCEAN, ocean),
        BIOMASS: create_raw_feed(spark, BIOMASS, biomass),
    }
    assert_same_rows(
        feed_audits.find_unmatched_keys(raw_feeds),
        [("C1-2", week_start(2), True, False), (" c1–2", week_start(2), False, True)],
    )
    assert_same_rows(
        feed_audits.find_malformed_cell_ids(raw_feeds),
        [
            ("raw_biomasa", " c1–2", 2, "C1-2", True),
            (OCEAN.raw_table, "c9", 1, "C9", False),
        ],
    )


def test_date_format_conflict_flags_latest_row_only_when_other_format_has_smaller_values(
    spark,
):
    rows = [
        ("A", FIRST, 1, "1"),
        ("A", "4/1/2021", 2, "NaN"),
        ("A", "2021-1-4", None, "NaN"),
    ]
    rows += [("B", FIRST, 1, "0"), ("B", FIRST, 2, "5"), ("B", "4/1/2021", 3, "5.0")]
    rows += [("C", FIRST, 1, "1"), ("C", FIRST, 2, "2")]
    assert_same_rows(
        feed_audits.find_date_format_conflicts(
            {CURRENTS: create_raw_feed(spark, CURRENTS, rows)}
        ).drop("feed"),
        [("A", week_start(1), 3, 2, True), ("B", week_start(1), 2, 1, False)],
    )


def test_ingestion_delays_include_duplicates_and_early_rows(spark):
    days = [
        "2021-05-31",
        "2021-05-31",
        "2021-05-30",
        "2021-05-02",
        "2021-06-03",
        "never",
    ]
    rows = [(None, day, 0) for day in days] + [("A", "2021-05-01", None)]
    assert_same_rows(
        feed_audits.compute_ingestion_delays(
            {OCEAN: create_raw_feed(spark, OCEAN, rows)}
        ).drop("feed"),
        [
            (date(2021, 5, 1), 4, 0, 1, 30, 30, 30),
            (date(2021, 6, 1), 1, 1, -2, -2, -2, -2),
        ],
    )


def test_inconsistent_labels_report_first_failed_check(spark):
    values = [("inf", "-1"), ("1", "NaN"), ("1", "-1"), ("0.011", "0"), ("0.009", "0")]
    rows = [(str(n), FIRST, 2, *pair) for n, pair in enumerate(values)]
    rows.append(("4", FIRST, 1, "9", "0"))
    assert_same_rows(
        feed_audits.find_inconsistent_labels(
            create_raw_feed(spark, BIOMASS, rows)
        ).drop("fecha"),
        [
            ("0", INF, -1, None, "missing_label"),
            ("1", 1, NAN, None, "missing_density"),
            ("2", 1, -1, None, "negative_density"),
            ("3", 0.011, 0, 0, "mismatch"),
        ],
    )


def test_gap_detection_uses_shorter_interval_when_frequencies_tie(spark):
    panel_df = panel(spark, [], [("A", 1), ("A", 2), ("B", 3), ("B", 6), ("C", 9)])
    assert_same_rows(
        feature_audits.find_series_gaps(panel_df),
        [("B", week_start(6), week_start(3), 21, 7)],
    )


def test_backfill_audit_counts_missing_values_by_fill_source(spark):
    rows = [("A", 1, None), ("A", 2, 20), ("A", 3, NAN), ("A", 4, None)]
    rows += [("B", 1, 21), ("B", 2, None)]
    audit = feature_audits.audit_backfill(panel(spark, [SST], rows))
    assert_same_rows(
        audit.filter(audit.column_name.isin(SST, "mes_sin", LABEL)),
        [(SST, 6, 4, 1, 2, 1), ("mes_sin", 6, 0, 0, 0, 0), (LABEL, 6, 6, 0, 0, 6)],
    )


def test_causal_features_avoid_lookahead_and_skip_missing_values(spark):
    rows = [
        ("A", 1, 10, 1, 5),
        ("A", 2, NAN, None, NAN),
        ("A", 9, 20, 3, 6),
        ("B", 9, None, 7, 7),
    ]
    assert_same_rows(
        build_causal_features(panel(spark, [SST, CHLOROPHYLL, OXYGEN], rows)),
        [
            ("A", week_start(1), 0, 10, 1, None, None),
            ("A", week_start(2), None, 10, 1, 1, 5),
            ("A", week_start(9), 5, 15, 2, 1, 5),
            ("B", week_start(9), None, None, 7, None, None),
        ],
    )


def test_train_serve_skew_measures_history_effect_and_prefers_batch_on_overlap(spark):
    columns = [SST, CHLOROPHYLL, OXYGEN]
    history = panel(spark, columns, [("A", 1, 10, 1, 5), ("A", 2, 99, 99, 99)])
    batch = panel(spark, columns, [("A", 2, 20, 3, 6), ("B", 2, NAN, 4, 7)])
    assert_same_rows(
        feature_audits.compute_train_serve_skew(batch, history),
        [
            ("A", week_start(2), 0, 5, 3, 2, None, 5),
            ("B", week_start(2), None, None, 4, 4, None, None),
        ],
    )


def test_best_trial_is_earliest_with_lowest_rmse(spark):
    rows = [
        (9, 1, "binned", 0, None, [3.0, 1.0, 1.0]),
        (8, 1, "binned", 1, '{"a": 1}', [1.0]),
    ]
    rows += [(7, 1, "binned", 2, None, None), (6, 2, "binned", 0, None, [NAN])]
    best = experiments.select_best_trials(table(spark, "tuning_trials", rows))
    assert_same_rows(best, [(1, "binned", 9, 0, 2, 1, "{}", 3)])


def test_ranking_breaks_ties_by_family_order_and_ignores_unscored_rows(spark):
    scores = [("gain_pruned", 0, 1), ("leaf_limited", 0, -1), ("leaf_limited", 0, NAN)]
    scores += [("binned", 0, 2), ("binned", None, 0)]
    scores_df = table(
        spark,
        "holdout_scores",
        [(1, f, "A", week_start(1), y, p) for f, y, p in scores],
    )
    assert_same_rows(
        experiments.rank_candidates(scores_df).drop("run_id"),
        [
            ("leaf_limited", 1, 1, True),
            ("gain_pruned", 1, 2, False),
            ("binned", 2, 3, False),
        ],
    )


def test_winner_is_selected_by_row_level_error_not_per_date_average(spark):
    errors = {"binned": [0, 0, 0, 3], "gain_pruned": [2, 2, 2, 0]}
    rows = [
        (1, family, str(cell), week_start(1 + cell // 3), 0, error)
        for family, family_errors in errors.items()
        for cell, error in enumerate(family_errors)
    ]
    margins = experiments.compute_winner_margins(table(spark, "holdout_scores", rows))
    assert_same_rows(margins, [(1, "gain_pruned", "binned", 2, -2.5, 6.5, 0.75)])


def test_naive_baselines_fall_back_to_global_mean(spark):
    rows = [
        ("A", 1, 1),
        ("B", 1, 8),
        ("A", 2, 3),
        ("A", 3, 4),
        ("B", 3, NAN),
        ("C", 3, 4),
    ]
    assert_same_rows(
        experiments.evaluate_naive_baselines(panel(spark, [LABEL], rows)),
        [
            ("global_mean", 2, 0, 0, 0, 0),
            ("cell_mean", 2, 1, math.sqrt(2), 1, (math.exp(4) - math.exp(2)) / 2),
            ("last_value", 2, 1, math.sqrt(0.5), 0.5, (math.exp(4) - math.exp(3)) / 2),
        ],
    )


def test_latest_version_is_selected_by_timestamp_then_id(spark):
    versions = [
        (9, "m", load_timestamp(1), "a"),
        (2, "m", load_timestamp(2), "b"),
        (3, "m", load_timestamp(2), "c"),
    ]
    versions = table(
        spark, "model_versions", [*versions, (4, "M", load_timestamp(0), "d")]
    )
    stats = [(3, SST, 1, 0), (3, OXYGEN, 1, NAN), (3, "other", 1, 1), (9, OXYGEN, 1, 1)]
    assert_same_rows(
        experiments.latest_versions(
            versions, table(spark, "model_feature_stats", stats)
        ),
        [
            ("m", 3, load_timestamp(2), "c", 3, 1),
            ("M", 4, load_timestamp(0), "d", 1, 0),
        ],
    )


def prediction_runs(spark):
    """Return a prediction history with two runs, the second of which was written twice."""
    first_run = [
        ("A", week_start(1), 1, load_timestamp(1)),
        ("B", week_start(1), 2, load_timestamp(1)),
    ]
    second_run = [
        (cell, week_start(1), value, load_timestamp(2))
        for cell, value in zip("ABC", (0, NAN, 0))
    ]
    return table(spark, "prediction_history", first_run + second_run + second_run)


def test_retried_write_is_not_counted_as_new_run(spark):
    assert_same_rows(
        predictions.get_latest_predictions(prediction_runs(spark)).drop("fecha"),
        [
            ("A", load_timestamp(2), 0, 0, 1, 2),
            ("B", load_timestamp(2), NAN, NAN, 2, 2),
            ("C", load_timestamp(2), 0, 0, None, 1),
        ],
    )
    assert_same_rows(
        predictions.summarize_run_health(prediction_runs(spark)),
        [
            (load_timestamp(1), 2, 0, 0, 2, 1 / 2, 0, None),
            (load_timestamp(2), 3, 3, 1, 1, 2 / 3, 1, 1),
        ],
    )


def test_predictions_are_joined_to_latest_labels_and_zones(spark):
    history = prediction_runs(spark)
    labels = [("A", FIRST, 1, "9"), ("A", "4/1/2021", 2, "1"), ("B", FIRST, 1, "0")]
    zones = [
        ("A", FIRST, 1, "0", "0", "7"),
        *((cell, FIRST, 2, "0", "0", "3") for cell in "AB"),
    ]
    labels = create_raw_feed(spark, BIOMASS, labels)
    predictions_df = predictions.get_predictions_with_zone(
        history, create_raw_feed(spark, LOCATION, zones)
    )
    metric_columns = ["n_predictions", "n_scored", "bias", "rmse", "r2_log"]
    assert_same_rows(
        predictions.backtest(history, labels).select("inference_time", *metric_columns),
        [
            (load_timestamp(1), 2, 2, 1, math.sqrt(2), -7),
            (load_timestamp(2), 3, 1, -1, 1, 0),
        ],
    )
    assert_same_rows(
        predictions.compute_errors_by_zone(predictions_df, labels).select(
            "zona_pesca", *metric_columns
        ),
        [(3, 2, 2, 0.5, math.sqrt(2.5), -9), (None, 1, 0, None, None, None)],
    )
    assert_same_rows(
        predictions.summarize_predictions_by_zone_month(predictions_df),
        [(2021, 1, 3, math.expm1(2) / 2, 2), (2021, 1, None, 0, 1)],
    )


def test_prediction_interval_requires_nine_residuals_in_same_zone(spark):
    errors = {None: [1, 1, 2, 3, 4, 5, 6, 7, 8], 1: range(1, 20), 2: range(8), 3: []}
    calibration_rows = [
        (f"{z}-{n}", z, e / 10)
        for z, zone_errors in errors.items()
        for n, e in enumerate(zone_errors)
    ]
    rows = [
        (cell, week_start(1), 1.0 + error, zone)
        for cell, zone, error in calibration_rows
    ]
    rows += [(cell, week_start(1), 0.5, zone) for cell, zone in zip("ABCD", errors)]
    predictions_df = frame(spark, typed_schema([*KEY, PREDICTION, ZONE]), rows)
    labels = [(cell, FIRST, 1, "1") for cell, _, _ in calibration_rows]
    labels += [("A", FIRST, 1, "nan"), ("B", FIRST, 1, "2"), ("B", FIRST, 2, None)]
    assert_same_rows(
        predictions.compute_prediction_intervals(
            predictions_df, create_raw_feed(spark, BIOMASS, labels)
        ),
        [
            ("A", week_start(1), None, 0.5, 9, 0.8, math.expm1(-0.3), math.expm1(1.3)),
            ("B", week_start(1), 1, 0.5, 19, 1.8, math.expm1(-1.3), math.expm1(2.3)),
            ("C", week_start(1), 2, 0.5, 8, None, None, None),
            ("D", week_start(1), 3, 0.5, 0, None, None, None),
        ],
    )
