"""Tests for table I/O, scratch storage, snapshots, history tables and CSV ingestion."""

from __future__ import annotations

import os
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import types as T
from shoalcast.schemas import (
    BATCH_COLUMNS,
    BIOMASS,
    CELL,
    CLIMATE,
    DATE,
    OCEAN,
    SST,
)
from shoalcast.session import run_concurrently, step
from shoalcast.sources import files, scratch
from shoalcast.sources.csv_feeds import export_csv, load_csv
from shoalcast.sources.inputs import MissingColumnsError, read_cell_rows, read_raw_feed
from shoalcast.sources.snapshots import read_snapshot, write_snapshot
from shoalcast.sources.tables import append_table, read_table, replace_table
from tests.compare import assert_same_rows
from tests.frames import frame, panel, create_raw_feed

KEY_VALUE_SCHEMA = "k string, v bigint"


@pytest.mark.parametrize("in_catalog", [False, True])
def test_replace_is_idempotent_and_append_adds_rows(spark, tmp_path, in_catalog):
    location = "catalog:default.pairs" if in_catalog else str(tmp_path / "pairs")
    df = frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    for _ in range(2):
        assert_same_rows(replace_table(df, location), [("a", 1)])
    append_table(df, location)
    assert_same_rows(read_table(spark, location), [("a", 1)] * 2)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_failed_replace_preserves_existing_table(spark, tmp_path, in_catalog):
    location = "catalog:default.kept" if in_catalog else str(tmp_path / "pairs")
    existing_df = replace_table(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), location)
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(
            existing_df.selectExpr("k", "bigint(raise_error('stopped on purpose')) v"),
            location,
        )
    assert_same_rows(read_table(spark, location), [("a", 1)])
    assert not list(tmp_path.glob("_*"))
    assert_same_rows(
        replace_table(existing_df.selectExpr("k", "v + 1 AS v"), location), [("a", 2)]
    )
    assert len(list(tmp_path.glob("_retired/pairs-*"))) == (0 if in_catalog else 1)


def test_materialize_with_cleanup_removes_intermediate_tables(spark):
    def list_scratch_tables():
        return set(
            files.find(spark, scratch.get_checkpoint_dir(spark), "shoalcast/frozen-*")
        )

    tables_before = list_scratch_tables()
    result_df = scratch.materialize_with_cleanup(
        spark, lambda: scratch.freeze(scratch.freeze(spark.range(1)))
    )
    assert len(list_scratch_tables() - tables_before) == 1
    assert_same_rows(result_df, [(0,)])


def test_materialized_dataframe_ignores_later_source_changes(spark, target):
    materialized_df = scratch.freeze(
        target.replace("pairs", frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    )
    target.replace("pairs", frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert_same_rows(materialized_df, [("a", 1)])
    assert (
        scratch.get_checkpoint_dir(spark).removeprefix("file:")
        in materialized_df.inputFiles()[0]
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_file = scratch.freeze(spark.range(1)).inputFiles()[0]
    with scratch.scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, [lambda: scratch.freeze(spark.range(1))]
        )
        scoped_file = materialized_df.inputFiles()[0]
    assert files.exists(spark, unscoped_file) and not files.exists(spark, scoped_file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_snapshot_is_globally_sorted_and_stores_dates_as_strings(
    awkward, tmp_path, rows_per_slice
):
    rows_per_slice(100)
    for table in ("scoring_batch", "panel_archive"):
        write_snapshot(awkward.read(table), CELL, DATE, str(tmp_path))
    part_files = sorted(tmp_path.glob("*.parquet"))
    rows = [
        row for part_file in part_files for row in pq.read_table(part_file).to_pylist()
    ]
    sort_keys = [(row[CELL], row[DATE]) for row in rows]
    assert (
        len(part_files) > 5
        and isinstance(rows[0][DATE], str)
        and sort_keys == sorted(sort_keys)
    )
    assert [row["row_index"] for row in rows] == list(
        range(awkward.read("panel_archive").count())
    )


def test_read_snapshot_fails_on_invalid_date(spark, tmp_path):
    replace_table(frame(spark, "fecha string", [("2021-02-30",)]), str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="not a date: 2021-02-30"):
        read_snapshot(spark, str(tmp_path), DATE).collect()


def test_rejects_input_with_missing_columns(spark, awkward, target):
    target.replace("batch", awkward.read("scoring_batch").drop(SST, "sst_roll4"))
    with pytest.raises(MissingColumnsError, match="lacks the columns sst_c$"):
        read_cell_rows(spark, target.locate("batch"), BATCH_COLUMNS)
    with pytest.raises(MissingColumnsError, match="sst_c, clorofila_mg_m3"):
        read_raw_feed(spark, awkward.locate(BIOMASS.raw_table), OCEAN)


def test_step_logs_status_and_sets_job_description(spark, caplog):
    def get_job_description():
        return spark.sparkContext.getLocalProperty("spark.job.description")

    with caplog.at_level("INFO", "shoalcast"), step(spark, "outer"):
        with pytest.raises(InterruptedError), step(spark, "inner"):
            assert run_concurrently(spark, [get_job_description]) == ["inner"]
            raise InterruptedError
        assert get_job_description() == "outer"
    assert [message.split()[:2] for message in caplog.messages] == [
        ["inner:", "failed"],
        ["outer:", "done"],
    ]


def test_csv_round_trip_preserves_strings_and_loads_each_file_once(spark, tmp_path):
    # Synthetic strings that cover CSV edge cases.
    values = [
        None,
        "",
        " a ",
        "NULL",
        '"',
        '""',
        'a"b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
    ]
    values += ["ñ–😀", "\x00", "#a", "﻿a", "\t", '","', 'error "x",\n;' * 2000]
    rows = [(value, value, order, value, value) for order, value in enumerate(values)]
    rows += [(None, None, None), (None, None, None), ("cell_id", "fecha", 1)]
    raw_df = create_raw_feed(spark, OCEAN, rows)
    landing_dir = str(tmp_path / "in")
    table_path = str(tmp_path / "raw")

    export_csv(raw_df, landing_dir)
    assert_same_rows(load_csv(spark, OCEAN, landing_dir, table_path), raw_df)
    assert_same_rows(load_csv(spark, OCEAN, landing_dir, table_path), raw_df)
    export_csv(raw_df, landing_dir)
    assert_same_rows(
        load_csv(spark, OCEAN, landing_dir, table_path), raw_df.union(raw_df)
    )


@pytest.mark.parametrize("withdrawn", [False, True])
@pytest.mark.parametrize(
    "wrong", ["enso_index,fecha\n2,b\n", "fecha\nb\n", "date,index\n"]
)
def test_invalid_header_blocks_load_until_file_is_fixed_or_removed(
    spark, tmp_path, wrong, withdrawn
):
    landing_dir = tmp_path / "in"
    table_path = str(tmp_path / "raw")
    landing_dir.mkdir()
    # Both files are synthetic; the second has a deliberately invalid header.
    (landing_dir / "good.csv").write_text("fecha,enso_index\na,1\n")
    (landing_dir / "bad.csv").write_text(wrong)
    with pytest.raises(StreamingQueryException, match="bad.csv"):
        load_csv(spark, CLIMATE, str(landing_dir), table_path)
    assert read_table(spark, table_path, CLIMATE.raw_schema).count() == 0

    if withdrawn:
        (landing_dir / "bad.csv").unlink()
    else:
        (landing_dir / "bad.csv").write_text("fecha,enso_index\r\nb,2\r\n")
    expected = [("a", "1")] if withdrawn else [("a", "1"), ("b", "2")]
    assert_same_rows(load_csv(spark, CLIMATE, str(landing_dir), table_path), expected)


def test_loads_file_with_old_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "in"
    table_path = str(tmp_path / "raw")
    landing_dir.mkdir()
    (landing_dir / "new.csv").write_text("fecha,enso_index\na,1\n")
    load_csv(spark, CLIMATE, str(landing_dir), table_path)
    (landing_dir / "old.csv").write_text("fecha,enso_index\nb,2\n")
    os.utime(landing_dir / "old.csv", (1e9, 1e9))
    assert load_csv(spark, CLIMATE, str(landing_dir), table_path).count() == 2
