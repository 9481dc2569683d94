"""Incremental merges match a full rebuild, regardless of batch order or interrupted merges."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import explode, lit, sequence

from shoalcast.incremental.gold import FeatureStore, LayerStore
from shoalcast.incremental.silver import CHANGES_TABLE, OceanStore, PanelStore
from shoalcast.plans.silver import clean_climate
from shoalcast.queries import layers_sql
from shoalcast.schemas import (
    BIOMASS,
    CELL_FEEDS,
    CLIMATE,
    DATE,
    KEY,
    LOCATION,
    MONTH,
    OCEAN,
    SST,
    ZONE,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.frames import split_into_batches, frame, panel, create_raw_feed, week_start
from tests.work import count_input_and_shuffle_rows


def test_imputed_value_is_updated_when_cell_median_changes(spark, target):
    store = OceanStore(target)
    initial_rows = [
        ("A", "2021-01-04", 5, "20"),
        ("A", "2021-01-11", 5, "-999"),
        ("A", "2021-01-18", 5, "22"),
    ]
    store.merge(create_raw_feed(spark, OCEAN, initial_rows))
    batch = [
        ("A", "4/1/2021", 6, "24"),
        ("A", "2021-01-18", 4, "11"),
        ("A", "25/1/2021", 6, "25"),
    ]
    changes = store.merge(create_raw_feed(spark, OCEAN, batch))
    assert_same_rows(
        store.read_with_status(changes).select(DATE, SST, "status"),
        [
            (week_start(1), 24, "updated"),
            (week_start(2), 24, "updated"),
            (week_start(3), 22, "unchanged"),
            (week_start(4), 25, "inserted"),
        ],
    )


def test_panel_inserts_key_once_all_feeds_arrive_and_logs_updates(spark, target):
    store = PanelStore(target, clean_climate(frame(spark, CLIMATE.raw_schema, [])))
    row = ("A", "2021-01-04", 1, "20", "1")
    store.merge(
        {
            feed: create_raw_feed(spark, feed, [row])
            for feed in CELL_FEEDS
            if feed != BIOMASS
        }
    )
    store.merge({BIOMASS: create_raw_feed(spark, BIOMASS, [row])})
    store.merge(
        {
            LOCATION: create_raw_feed(
                spark, LOCATION, [("A", "2021-01-04", 2, "20", "2", "3")]
            )
        }
    )
    assert_same_rows(
        target.read(CHANGES_TABLE).select("revision", "status", "changed_columns"),
        [(2, "inserted", []), (3, "updated", ["longitud", "zona_pesca"])],
    )


def test_late_arriving_row_recomputes_next_three_rows_across_date_gaps(spark, target):
    store = FeatureStore(target)
    weeks = [1, 2, 3, 4, 20, 21, 40, 41]
    store.merge(
        panel(spark, [SST], [(cell, week, week) for cell in "AB" for week in weeks])
    )
    assert_same_rows(
        store.merge(panel(spark, [SST], [("A", 11, 11)])).select(
            *KEY, "sst_roll4", "status"
        ),
        [
            ("A", week_start(11), (2 + 3 + 4 + 11) / 4, "inserted"),
            ("A", week_start(20), (3 + 4 + 11 + 20) / 4, "recomputed"),
            ("A", week_start(21), (4 + 11 + 20 + 21) / 4, "recomputed"),
            ("A", week_start(40), (11 + 20 + 21 + 40) / 4, "recomputed"),
        ],
    )


def test_merging_two_distant_cells_reads_and_shuffles_few_rows(spark, target, tmp_path):
    store = FeatureStore(target)
    series = panel(spark, [SST], [("", n, n) for n in range(1, 51)])
    cell_ids = explode(sequence(lit(1000), lit(4999)).cast("array<string>"))
    store.merge(series.withColumn("cell_id", cell_ids))
    batch = panel(spark, [SST], [("1234", 51, 0), ("4321", 51, 0)])
    input_rows, shuffle_rows = count_input_and_shuffle_rows(
        spark, tmp_path, lambda: store.merge(batch)
    )
    assert input_rows < 0.05 * 200_000 and shuffle_rows < 1_000
    merged = store.table.read().filter("semana_anio = 51")
    assert_same_rows(merged.select("sst_roll4"), [((48 + 49 + 50) / 4,)] * 2)


def test_late_climate_reading_updates_existing_rows_for_its_date(spark, target):
    store = PanelStore(target)
    rows = [("A", day, 1, "20", "1") for day in ("2021-01-04", "2021-01-11")]
    climate_df = frame(
        spark, CLIMATE.raw_schema, [("2021-01-04", "1"), ("2021-01-11", "5")]
    )
    store.merge(
        {CLIMATE: climate_df}
        | {feed: create_raw_feed(spark, feed, rows) for feed in CELL_FEEDS}
    )
    changes = store.merge(
        {CLIMATE: frame(spark, CLIMATE.raw_schema, [("4/1/2021", "4")] * 2)}
    )
    changes = changes.select(DATE, "enso_index", "status", "changed_columns")
    assert_same_rows(changes, [(week_start(1), 3, "updated", ["enso_index"])])


def test_replayed_batch_is_not_shuffled_again(spark, target, tmp_path):
    store = PanelStore(target)
    rows = [(str(cell), "2021-01-04", 1, "20", "1") for cell in range(1_000)]
    batch = {
        feed: create_raw_feed(spark, feed, rows).coalesce(1) for feed in CELL_FEEDS
    }
    assert store.merge(batch).count() == 1_000
    _, shuffle_rows = count_input_and_shuffle_rows(
        spark, tmp_path, lambda: store.merge(batch)
    )
    assert shuffle_rows < 100
    assert (store.table.read().count(), store.changes(after=1).count()) == (1_000, 0)


def test_feature_merge_handles_corrections_and_replayed_batches(
    awkward, target, rows_per_slice
):
    rows_per_slice(200)
    store, (first, second) = FeatureStore(target), split_into_batches(
        awkward.read("panel_archive"), 2
    )
    for batch in (second.withColumn(SST, lit(0.0)), first, second, second):
        store.merge(batch)
    assert_matches_sql(store.table.read(), layers_sql.SILVER_TO_GOLD, awkward.location)


def test_zone_correction_regroups_row_and_leaves_other_months_unchanged(spark, target):
    store = LayerStore(
        PanelStore(target, clean_climate(frame(spark, CLIMATE.raw_schema, [])))
    )
    rows = [
        ("A", day, 1, "20", "1", "3")
        for day in ("2021-01-31", "2021-02-01", "2021-03-01")
    ]
    store.merge({feed: create_raw_feed(spark, feed, rows) for feed in CELL_FEEDS})
    store.merge(
        {
            LOCATION: create_raw_feed(
                spark, LOCATION, [("A", "2021-02-01", 2, "20", "1", "4")]
            )
        }
    )
    summary = store.summary.read().select(MONTH, ZONE, "n_celdas")
    assert_same_rows(summary, [(1, 3, 1), (2, 4, 1), (3, 3, 1)])
