"""Tests for cleaning, join and feature rules on hand-computed cases, and for resumable refresh."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from shoalcast.plans import gold, quarantine, silver
from shoalcast.plans.features import build_model_features
from shoalcast.queries import layers_sql
from shoalcast.schemas import (
    BATCH_COLUMNS,
    BIOMASS,
    CELL,
    CELL_FEEDS,
    CHLOROPHYLL,
    CLIMATE,
    CURRENTS,
    DATE,
    FEATURES_TABLE,
    FEEDS,
    GOLD_FEATURES,
    KEY,
    LABEL,
    LOCATION,
    OCEAN,
    OXYGEN,
    PANEL_TABLE,
    SST,
    SUMMARY_TABLE,
)
from shoalcast.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.frames import (
    INF,
    NAN,
    frame,
    load_timestamp,
    panel,
    create_raw_feed,
    week_start,
)

ALL_TABLES = [
    *(feed.silver_table for feed in FEEDS),
    PANEL_TABLE,
    FEATURES_TABLE,
    SUMMARY_TABLE,
]


def test_ocean_cleaning(spark):
    rows = [
        ("A", "2021-01-04", 1, "18", "1"),
        ("A", "04/01/2021", 2, "-999", "-2"),
        ("A", "2021-01-11", 1, "35", None),
        ("A", "2021-01-18", 1, "16", "4"),
        ("A", "n/a", 1, "20", "6"),
        ("B", "2021-01-04", 1, "-999", "1"),
        ("C", "2021-01-04", 1, "-50", "1"),
        ("D", "2021-01-04", 1, "NaN", "-inf"),
        (None, "2021-01-04", 1, "20", "1"),
    ]
    assert_same_rows(
        silver.clean_feed(create_raw_feed(spark, OCEAN, rows), OCEAN).select(
            *KEY, SST, CHLOROPHYLL
        ),
        [
            ("A", week_start(1), 20, 2),
            ("A", week_start(2), 30, 4),
            ("A", week_start(3), 16, 4),
            ("B", week_start(1), None, 1),
            ("C", week_start(1), 10, 1),
            ("D", week_start(1), NAN, INF),
        ],
    )


def test_deduplication_keeps_entire_latest_row_and_breaks_ties_by_smallest_values(
    spark,
):
    rows = [
        ("newest", "2021-01-04", 1, "1", "1"),
        ("newest", "2021-01-04", 2, "2", "?"),
        ("newest", "2021-01-04", None, "0", "0"),
        ("tie", "2021-01-04", 1, "10", "1"),
        ("tie", "2021-01-04", 1, "9", "2"),
        ("missing", "2021-01-04", None, None, "1"),
        ("missing", "2021-01-04", None, "NaN", "2"),
    ]
    cleaned = silver.clean_feed(create_raw_feed(spark, BIOMASS, rows), BIOMASS).drop(
        "fecha"
    )
    assert_same_rows(cleaned, [("newest", 2, None), ("tie", 9, 2), ("missing", NAN, 2)])


def test_panel_requires_all_cell_feeds_but_not_climate_index(spark):
    keys = [("A", "2021-01-01", 1), ("A", "2021-01-08", 1), ("B", "2021-01-01", 1)]
    raw_feeds = {feed: create_raw_feed(spark, feed, keys) for feed in CELL_FEEDS}
    raw_feeds[CURRENTS] = create_raw_feed(spark, CURRENTS, keys[:2])
    raw_feeds[LOCATION] = create_raw_feed(
        spark, LOCATION, [*keys, ("A", "1/1/2021", 0, "-9")]
    )
    raw_feeds[CLIMATE] = frame(
        spark, CLIMATE.raw_schema, [("2021-01-01", "1"), ("1/1/2021", "2")]
    )
    joined = silver.build_panel(
        {feed: silver.clean_feed(raw, feed) for feed, raw in raw_feeds.items()}
    )
    assert_same_rows(
        joined.select(*KEY, "anio", "semana_anio", "latitud", "enso_index"),
        [
            ("A", date(2021, 1, 1), 2021, 53, -9, 1.5),
            ("A", date(2021, 1, 8), 2021, 1, None, None),
        ],
    )


def test_scoring_batch_includes_labelled_history_of_cells_with_unlabelled_rows(spark):
    rows = [
        ("A", f"{week_start(week)}", 1, f"{10 + week}", f"{week}") for week in (1, 2, 3)
    ]
    labelled_row = ("B", f"{week_start(1)}", 1, "20", "1")
    raw_feeds = {
        feed: create_raw_feed(spark, feed, [*rows, labelled_row]) for feed in CELL_FEEDS
    }
    raw_feeds[BIOMASS] = create_raw_feed(
        spark, BIOMASS, [rows[0], ("A", f"{week_start(2)}", 1, "NaN"), labelled_row]
    )
    raw_feeds[CLIMATE] = frame(spark, CLIMATE.raw_schema, [])
    batch = gold.build_scoring_batch(
        {feed: silver.clean_feed(raw, feed) for feed, raw in raw_feeds.items()}
    )
    assert batch.columns == [*BATCH_COLUMNS, "to_score"]
    assert_same_rows(
        batch.select(DATE, *GOLD_FEATURES, "to_score"),
        [
            (week_start(1), 11, None, False),
            (week_start(2), 11.5, 1, True),
            (week_start(3), 12, 2, True),
        ],
    )


def test_point_in_time_refresh_ignores_later_corrections(spark, target):
    rows = [
        ("A", "2021-01-04", load_order, f"{load_order}") for load_order in (1, 2, 3)
    ]
    rows += [("timeless", "2021-01-04", None, "7"), ("later", "2021-01-04", 3, "8")]
    target.replace(BIOMASS.raw_table, create_raw_feed(spark, BIOMASS, rows))
    cleaned = silver.refresh_feed(target, target, BIOMASS, as_of=load_timestamp(2))
    assert_same_rows(cleaned.select(CELL, LABEL), [("A", 2), ("timeless", 7)])


@pytest.mark.parametrize(("scope", "last_label"), [("global", 7), ("entity", 0)])
@pytest.mark.parametrize("slice_rows", [1, 1000])
def test_model_features(spark, rows_per_slice, slice_rows, scope, last_label):
    rows_per_slice(slice_rows)
    rows = [
        ("A", 1, 10, 1, 5, 1),
        ("A", 2, 12, 2, 6, NAN),
        ("A", 3, 14, 3, 7, 3),
        ("A", 4, 16, 4, 8, 4),
        ("A", 9, 18, 5, 9, None),
        ("B", 1, 20, 8, 2, 7),
    ]
    features = build_model_features(
        panel(spark, [SST, CHLOROPHYLL, OXYGEN, LABEL], rows), scope
    )
    assert_same_rows(
        features.select(
            SST, "sst_roll4", "chl_lag1", "sst_anom", "chl_roll4", "ox_lag1", LABEL
        ),
        [
            (10, 10, 1, -4, 1, 5, 1),
            (12, 11, 1, -2, 1.5, 5, 3),
            (14, 12, 2, 0, 2, 6, 3),
            (16, 13, 3, 2, 2.5, 7, 4),
            (18, 15, 4, 4, 3.5, 8, last_label),
            (20, 20, 0, 0, 8, 0, 7),
        ],
    )


def test_gold_table_and_panel_produce_same_model_features(awkward):
    archive = awkward.read("panel_archive")
    assert_same_rows(
        build_model_features(gold.gold_features(archive)), build_model_features(archive)
    )


def test_restarted_refresh_skips_completed_tables_and_builds_the_rest(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    target = Tables(spark, str(tmp_path), run_id="nightly")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "gold_features", raise_interrupted)
        gold.refresh_all(awkward, target)
    silver_files = set(tmp_path.glob("s*/*.parquet"))

    _, summary = gold.refresh_all(awkward, target)

    assert set(tmp_path.glob("s*/*.parquet")) == silver_files
    assert {marker.parent.stem for marker in tmp_path.glob("*/_SUCCESS")} == set(
        ALL_TABLES
    )
    assert_matches_sql(summary, layers_sql.RAW_TO_GOLD_REFRESH, awkward.location)


def test_catalog_refresh_is_idempotent(spark, awkward):
    spark.sql("CREATE DATABASE IF NOT EXISTS layers")
    target = Tables(spark, "catalog:layers")
    for _ in range(2):
        silver.refresh_silver(awkward, target)
    assert len(spark.catalog.listTables("layers")) == 6
    assert_matches_sql(
        target.read("silver_panel"), layers_sql.RAW_TO_SILVER, awkward.location
    )


def test_empty_feeds_produce_empty_tables(spark, target, tmp_path):
    source = Tables(spark, str(tmp_path / "source"))
    for feed in FEEDS:
        source.replace(feed.raw_table, frame(spark, feed.raw_schema, []))
    gold.refresh_all(source, target)
    assert [target.read(name).count() for name in ALL_TABLES] == [0] * 8


def test_union_of_accepted_and_quarantined_rows_equals_raw_feed(awkward, target):
    raw = awkward.read(LOCATION.raw_table)
    quarantined = quarantine.quarantine_feed(raw, LOCATION, target).drop("bad_columns")
    accepted = target.read("raw_ubicacion_accepted")
    assert Path(target.locate("raw_ubicacion_quarantine")).exists()
    assert 0 < quarantined.count() < accepted.count()
    assert_same_rows(accepted.unionByName(quarantined), raw)
