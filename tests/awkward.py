"""Generate a copy of the sample tables with synthetic edge cases injected.

Adds nulls, NaN, duplicate rows, tied ingestion timestamps, hard-to-parse strings and unusual cell
IDs, and skews the data by assigning a third of the rows to a single cell.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoalcast.schemas import (
    CELL,
    DATE,
    FEEDS,
    INGESTED_AT,
    LABEL,
    PREDICTION,
    ZONE,
    Feed,
)

SKEWED_CELL = "C500-1"
EDGE_CASE_CELLS = [
    "",
    " ",
    "c500-1",
    "C500-1 ",
    "C500–1",
    "Ñ",
    "Ñ",
    "￮",
    "😀",
    'C"\\1',
]
EDGE_CASE_DATES = [
    "0001-1-1",
    "0000-01-01",
    "31/02/2021",
    "29/2/2020",
    "2021-01-01\n",
    "1/1/21",
    None,
]
EDGE_CASE_NUMBERS = [
    "1.5d",
    "0x1p3",
    "\t1",
    "1.",
    ".5",
    "-0.0",
    "nan",
    "-NaN",
    "1_0",
    "١",
    "",
    "+7",
]
TIED_LOAD_TIMESTAMP = datetime(2021, 7, 1, tzinfo=UTC)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    generator = random.Random(7)
    injectors = {
        "panel_archive": _inject_series_edge_cases,
        "scoring_batch": _inject_series_edge_cases,
        "prediction_history": _inject_prediction_edge_cases,
        "holdout_scores": _inject_score_edge_cases,
        "tuning_trials": _inject_trial_edge_cases,
        "model_feature_stats": _inject_double_edge_cases,
        "model_versions": lambda rows, _: rows,
    }
    for feed in FEEDS:
        injectors[feed.raw_table] = lambda rows, g, feed=feed: _inject_feed_edge_cases(
            rows, g, feed
        )
    for name, inject in injectors.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = inject(table.to_pylist(), generator)
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _inject_feed_edge_cases(
    rows: list[dict], generator: random.Random, feed: Feed
) -> list[dict]:
    for row in rows:
        for name in feed.measurements:
            if generator.random() < 0.05:
                row[name] = generator.choice([*EDGE_CASE_NUMBERS, None])
        random_value = generator.random()
        if random_value < 0.03:
            row[DATE] = generator.choice(EDGE_CASE_DATES)
        elif feed.per_cell and random_value < 0.36:
            day = date(2020, 12, 1) + timedelta(generator.randrange(300))
            row[CELL], row[DATE] = (
                SKEWED_CELL,
                f"{day:{generator.choice(['%Y-%m-%d', '%d/%m/%Y'])}}",
            )
        elif feed.per_cell and random_value < 0.46:
            row[CELL] = generator.choice([*EDGE_CASE_CELLS, None])
            row[DATE] = generator.choice(
                ["2021-01-01", "1/1/2021", "0001-01-01", "9999-12-31"]
            )
        if feed.per_cell and generator.random() < 0.2:
            row[INGESTED_AT] = generator.choice([TIED_LOAD_TIMESTAMP, None])
    return rows + generator.sample(rows, len(rows) // 10)


def _inject_double_edge_cases(rows: list[dict], generator: random.Random) -> list[dict]:
    for row in rows:
        for name, value in row.items():
            if isinstance(value, float) and generator.random() < 0.06:
                row[name] = generator.choice([None, math.nan])
    return rows


def _inject_series_edge_cases(rows: list[dict], generator: random.Random) -> list[dict]:
    min_date = min(row[DATE] for row in rows)
    for index, row in enumerate(rows[::3]):
        row[CELL], row[DATE] = SKEWED_CELL, min_date + timedelta(3 * index)
    # These dates occur in both the archive and the batch.
    for index, row in enumerate(rows[1:90:3]):
        row[CELL], row[DATE] = EDGE_CASE_CELLS[index % len(EDGE_CASE_CELLS)], date(
            2020, 12, 1 + index
        )
        row[ZONE] = generator.choice([None, len(rows)])
    return _inject_double_edge_cases(rows, generator)


def _inject_prediction_edge_cases(
    rows: list[dict], generator: random.Random
) -> list[dict]:
    for row in rows:
        if (row[DATE].day + row["inference_time"].month) % 9 == 0:
            row[PREDICTION] = math.nan
    return rows + generator.sample(rows, len(rows) // 10)


def _inject_score_edge_cases(rows: list[dict], generator: random.Random) -> list[dict]:
    tied_rows = [
        {**rows[0], "run_id": -1, "family": family, LABEL: 1.0, PREDICTION: 1.0}
        for family in ("Binned", "gain_pruned", "a", "leaf_limited", "")
    ]
    return _inject_double_edge_cases(rows, generator) + tied_rows


def _inject_trial_edge_cases(rows: list[dict], generator: random.Random) -> list[dict]:
    loss_curves = [
        None,
        [],
        [None] * 150,
        [math.nan] * 149 + [2.0],
        [1.0] * 151,
        [1.0] * 151 + [0.5],
    ]
    json_params = [
        None,
        "{}",
        '{"a": 1, "a": "1"}',
        '{"b": [1], "c": null}',
        '{"d": 1} x',
        "[1]",
    ]
    return rows + [
        {
            **rows[0],
            "trial_id": -n,
            "run_id": -1 - n % 3,
            "loss_curve": curve,
            "params_json": params,
        }
        for n, (curve, params) in enumerate(zip(loss_curves, json_params), start=1)
    ]
