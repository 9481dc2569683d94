"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from shoalcast.operators.splits import filter_date_range
from shoalcast.plans import features, gold, silver
from shoalcast.plans.feeds import deduplicate_by_parsed_date
from shoalcast.reports import predictions
from shoalcast.schemas import DATE, FEEDS, LOCATION
from shoalcast.sources.tables import Tables
from tests.compare import assert_same_rows, collect_rows
from tests.frames import frame, week_start


@pytest.fixture
def source(spark, medium_dir) -> Tables:
    return Tables(spark, medium_dir)


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
    return plan


def shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (\w+)", plan)


def test_duplicates_are_dropped_before_the_only_shuffle(source):
    plan = get_final_plan(silver.clean_feed(source.read(LOCATION.raw_table), LOCATION))
    assert shuffles(plan) == ["hashpartitioning"]
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*1, Partial", plan)


def test_date_filter_does_not_reparse_date(source):
    plan = get_final_plan(
        deduplicate_by_parsed_date(source.read(LOCATION.raw_table), LOCATION)
    )
    assert plan.count("concat_ws") == 1


def test_panel_join_shuffles_each_feed_once(source, target, setting):
    cleaned = {feed: silver.refresh_feed(source, target, feed) for feed in FEEDS}
    setting("spark.sql.autoBroadcastJoinThreshold", "20k")
    assert (
        shuffles(get_final_plan(silver.build_panel(cleaned)))
        == ["hashpartitioning"] * 4
    )


def test_features_and_global_backfill_share_one_scan_and_one_full_shuffle(source):
    plan = get_final_plan(features.build_model_features(source.read("panel_archive")))
    assert plan.count("FileScan") == 1
    assert shuffles(plan) == ["shufflepartitionidpassthrough", "SinglePartition"]
    assert re.search(
        r"Exchange SinglePartition.*\n.*HashAggregate\(keys=\[_slice", plan
    )


def test_summary_scan_prunes_unused_columns(source):
    plan = get_final_plan(gold.summarize_by_zone_month(source.read("panel_archive")))
    scan_match = re.search(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scan_match[1].split(",")) == 5


def test_date_range_filter_is_pushed_down(source):
    plan = get_final_plan(
        filter_date_range(source.read("panel_archive"), DATE, through=week_start(1))
    )
    assert "LessThanOrEqual(fecha,2021-01-04)" in plan


def test_hotspots_apply_partial_top_ten_limit_before_shuffle(source):
    history = source.read("prediction_history")
    locations = source.read(LOCATION.raw_table)
    plan = get_final_plan(
        predictions.find_hotspots(
            predictions.get_predictions_with_zone(history, locations)
        )
    )
    assert re.search(r"Exchange.*zona_pesca.*\n.*WindowGroupLimit.*10, Partial", plan)


def test_features_are_deterministic_after_shuffle_output_loss(
    spark, awkward, rows_per_slice
):
    rows_per_slice(100)
    features_df = features.build_model_features(awkward.read("panel_archive"))
    expected = collect_rows(features_df)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert_same_rows(features_df, expected)
