"""End-to-end tests that run jobs in sequence through the CLI."""

from __future__ import annotations

from dataclasses import replace

import pytest

from shoalcast.cli import main
from shoalcast.queries import layers_sql
from shoalcast.schemas import (
    PANEL_TABLE,
    TO_SCORE_TABLE,
)
from tests.compare import assert_matches_sql
from tests.frames import frame


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_refresh_train_score_and_stream_drift_alerts(
    run, awkward, target, tmp_path, capsys
):
    registry = tmp_path / "registry"
    batch = awkward.locate("scoring_batch")
    run("refresh", awkward.location, target.location)
    train_options = [
        "--name",
        "north",
        "--trials",
        1,
        "--tree-cap",
        2,
        "--no-exact-stats",
    ]
    run("train", target.locate("gold_features"), registry, *train_options)
    run(
        "score",
        batch,
        registry,
        target.locate("p"),
        target.locate("d"),
        "--name",
        "north",
    )
    stream_options = ["--registry", registry, "--name", "north"]
    run("stream", "drift-alerts", awkward.location, target.location, *stream_options)

    assert "published version" in capsys.readouterr().out
    assert target.read("p").count() == awkward.read("scoring_batch").count()
    assert target.read("d").filter("ks_stat IS NOT NULL").count() == 21
    assert target.read("drift_alerts").filter("distance IS NOT NULL").count() > 0


def test_builds_scoring_batch_and_export_from_silver_tables(run, awkward, target):
    run(
        "refresh-silver",
        awkward.location,
        target.location,
        "--as-of",
        "2100-01-01T00:00",
    )
    run("refresh-batch", target.location, target.location)
    run("export", target.locate(PANEL_TABLE), target.locate("export"))
    assert_matches_sql(
        target.read(TO_SCORE_TABLE), layers_sql.ROWS_TO_SCORE, awkward.location
    )
    assert target.read("export").count() == target.read(PANEL_TABLE).count()


def test_source_without_feeds_raises_file_not_found(run, target):
    with pytest.raises(FileNotFoundError, match="none of the cell feeds"):
        run("quarantine-feeds", target.location, target.location)


def test_load_and_query(run, target, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "index.csv").write_text(
        "fecha,enso_index\n2021-01-01,1\n1/1/2021,2\n"
    )
    run("load", "climate", tmp_path / "in", target.location)
    run("query", "silver_climate", target.location, "--output", target.locate("result"))
    assert target.read("result").first().enso_index == 1.5
