"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoalcast.functions.curves import EARLY_STOPPING_PATIENCE
from shoalcast.incremental.gold import FeatureStore, LayerStore
from shoalcast.incremental.silver import OceanStore, PanelStore
from shoalcast.ml.boosting import MAX_TREES
from shoalcast.ml.registry import Registry, get_latest_statistics
from shoalcast.ml.search import Search
from shoalcast.plans import (
    gold,
    inference,
    monitoring,
    promotion,
    quarantine,
    silver,
    training,
)
from shoalcast.plans.feeds import RawFeeds
from shoalcast.queries.catalog import discover_queries
from shoalcast.schemas import (
    ARCHIVE_TABLE,
    BATCH_COLUMNS,
    BATCH_TABLE,
    CELL,
    CELL_FEEDS,
    CLIMATE,
    DATE,
    DRIFT_TABLE,
    FEEDS,
    GOLD_COLUMNS,
    MODEL_NAME,
    OCEAN,
    PANEL_COLUMNS,
    TO_SCORE,
    Feed,
)
from shoalcast.session import build_session
from shoalcast.sources.csv_feeds import load_csv
from shoalcast.sources.inputs import read_cell_rows, read_raw_feed
from shoalcast.sources.scratch import scratch_scope
from shoalcast.sources.snapshots import write_snapshot
from shoalcast.sources.tables import Tables, replace_table, table_exists
from shoalcast.streaming import streams
from shoalcast.streaming.runner import TableStream, read_stream

log = logging.getLogger(__name__)

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Source table for each stream; None means the stream reads all five feeds.
STREAM_INPUTS = {
    "latest-ocean": OCEAN.raw_table,
    "feed-health": OCEAN.raw_table,
    "panel": None,
    "layers": None,
    "climate": ARCHIVE_TABLE,
    "gold-features": ARCHIVE_TABLE,
    "zone-month": ARCHIVE_TABLE,
    "scoring": BATCH_TABLE,
    "drift-alerts": BATCH_TABLE,
}


def load(spark: SparkSession, args: Namespace) -> None:
    """Append a feed's new CSV files to its raw table."""
    feed = FEEDS_BY_NAME[args.feed]
    table = Tables(spark, args.target).locate(feed.raw_table)
    load_csv(spark, feed, args.inbox, table, args.pattern)


def quarantine_feeds(spark: SparkSession, args: Namespace) -> None:
    """Split each cell feed into accepted rows and quarantined rows for the provider to correct."""
    quarantine.quarantine_feeds(
        _read_available_feeds(spark, args.source, CELL_FEEDS),
        Tables(spark, args.target),
    )


def refresh_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the five silver feed tables and the panel from the raw feeds."""
    target = Tables(spark, args.target, args.run_id)
    silver.refresh_silver(Tables(spark, args.source), target, args.as_of)


def refresh_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the feature table and the monthly summary from a panel."""
    panel = read_cell_rows(spark, args.table, PANEL_COLUMNS)
    gold.refresh_gold(panel, Tables(spark, args.target, args.run_id))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all silver and gold tables from the raw feeds."""
    target = Tables(spark, args.target, args.run_id)
    gold.refresh_all(Tables(spark, args.source), target, args.as_of)


def refresh_batch(spark: SparkSession, args: Namespace) -> None:
    """Rebuild `gold_features_infer` from the silver tables: unlabelled rows and their history."""
    gold.refresh_batch(Tables(spark, args.source), Tables(spark, args.target))


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a panel sorted by cell and date, with row numbers and dates as strings."""
    write_snapshot(
        read_cell_rows(spark, args.table, PANEL_COLUMNS), CELL, DATE, args.snapshot
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Tune and evaluate the three model families on a panel or gold table, and publish the best."""
    run = training.train_and_publish(
        read_cell_rows(spark, args.table, GOLD_COLUMNS),
        Registry(spark, args.registry),
        args.name,
        _search(args),
        args.run_id,
        args.fill_scope,
        args.exact_stats,
    )
    run.report.show(truncate=False, vertical=True)
    print(f"published version {run.version_id} of {args.name}")


def refit(spark: SparkSession, args: Namespace) -> None:
    """Refit on a panel or gold table with the latest version's settings, and publish the model."""
    training_df = read_cell_rows(spark, args.table, GOLD_COLUMNS)
    registry = Registry(spark, args.registry)
    version_id = training.refit_latest_version(
        training_df, registry, args.name, args.exact_stats
    )
    print(f"published version {version_id} of {args.name}")


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Refit the latest version on its archive plus a newer panel, and publish only if better."""
    archive, panel = (
        read_cell_rows(spark, location, PANEL_COLUMNS)
        for location in (args.archive, args.table)
    )
    registry = Registry(spark, args.registry)
    promotion.retrain_and_promote(archive, panel, registry, args.name).show(
        vertical=True
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a batch with the latest model, and append predictions and drift results to their tables."""
    run_time = _resolve_and_log_run_time(args)
    inference.score_and_monitor(
        read_cell_rows(spark, args.batch, [*BATCH_COLUMNS, TO_SCORE]),
        Registry(spark, args.registry),
        args.predictions,
        args.drift,
        args.name,
        run_time,
        args.version,
    )
    _warn_on_drift(spark, args.drift, run_time)


def score_unlabelled(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw feeds, and append predictions and drift results for the unlabelled rows."""
    source = Tables(spark, args.source)
    target = Tables(spark, args.target)
    registry = Registry(spark, args.registry)
    run_time = _resolve_and_log_run_time(args)
    inference.score_unlabelled(
        source, target, registry, args.name, run_time, args.version
    )
    _warn_on_drift(spark, target.locate(DRIFT_TABLE), run_time)


def cycle(spark: SparkSession, args: Namespace) -> None:
    """Refresh all tables, train and publish a model, and score a batch with it."""
    inference.full_cycle(
        Tables(spark, args.source),
        Tables(spark, args.target, args.run_id),
        read_cell_rows(spark, args.batch, [*BATCH_COLUMNS, TO_SCORE]),
        Registry(spark, args.registry),
        args.name,
        _search(args),
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch from any of the feeds into the panel and the gold tables."""
    LayerStore(PanelStore(Tables(spark, args.target))).merge(
        _read_available_feeds(spark, args.source, FEEDS)
    )


def merge_panel(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch from any of the feeds into the panel only."""
    PanelStore(Tables(spark, args.target)).merge(
        _read_available_feeds(spark, args.source, FEEDS)
    )


def merge_ocean(spark: SparkSession, args: Namespace) -> None:
    """Merge a table of raw ocean rows into the silver ocean table."""
    OceanStore(Tables(spark, args.target)).merge(
        read_raw_feed(spark, args.table, OCEAN)
    )


def merge_features(spark: SparkSession, args: Namespace) -> None:
    """Merge a table of panel rows into the gold feature table."""
    panel_df = read_cell_rows(spark, args.table, PANEL_COLUMNS)
    FeatureStore(Tables(spark, args.target)).merge(panel_df)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table from incoming files."""
    _build_stream(spark, args).start(args.interval).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show its result or write it to a table."""
    with scratch_scope(spark):
        result = discover_queries()[args.query](spark, args.source)
        if args.output:
            replace_table(result, args.output)
        else:
            result.show()


def _resolve_and_log_run_time(args: Namespace) -> datetime:
    run_time = args.run_time or datetime.now(UTC)
    print(f"scoring with run time {run_time.isoformat()}")
    return run_time


def _warn_on_drift(spark: SparkSession, drift_table: str, run_time: datetime) -> None:
    drift_results = monitoring.drift_history(spark, drift_table).read_run(run_time)
    if drifted_features := sorted(
        row.feature for row in drift_results.filter("drift_detected").collect()
    ):
        log.warning("drift in %s", ", ".join(drifted_features))


def _search(args: Namespace) -> Search:
    return Search(args.trials, args.tree_cap, args.patience)


def _read_available_feeds(
    spark: SparkSession, source: str, feeds: Sequence[Feed]
) -> RawFeeds:
    """Read the feeds' raw tables that exist in `source`; raise if there are none."""
    locations = {feed: Tables(spark, source).locate(feed.raw_table) for feed in feeds}
    raw_feeds = {
        feed: read_raw_feed(spark, location, feed)
        for feed, location in locations.items()
        if table_exists(spark, location)
    }
    if not raw_feeds:
        raise FileNotFoundError(f"{source} holds none of the cell feeds")
    return raw_feeds


def _build_stream(spark: SparkSession, args: Namespace) -> TableStream:
    source = Tables(spark, args.source)
    target = Tables(spark, args.target)
    registry = Registry(spark, args.registry or args.source)

    def read_source_stream(table: str) -> DataFrame:
        return read_stream(source, table, args.files_per_batch)

    if STREAM_INPUTS[args.stream] is None:
        raw_streams = {feed: read_source_stream(feed.raw_table) for feed in FEEDS}
        stream_factory = streams.panel if args.stream == "panel" else streams.layers
        return stream_factory(raw_streams, None, target)

    stream_df = read_source_stream(STREAM_INPUTS[args.stream])
    if args.stream == "climate":
        return streams.panel_climate(
            stream_df, read_source_stream(CLIMATE.raw_table), target
        )
    if args.stream == "scoring":
        return streams.scoring(stream_df, registry, target, args.name)
    if args.stream == "drift-alerts":
        _, stats = get_latest_statistics(registry.tables, args.name)
        return streams.drift_alerts(stream_df, stats, target)
    return {
        "latest-ocean": streams.latest_ocean,
        "feed-health": streams.feed_health,
        "gold-features": streams.gold_features,
        "zone-month": streams.zone_month,
    }[args.stream](stream_df, target)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


ARGUMENTS = {
    "feed": {"choices": list(FEEDS_BY_NAME)},
    "stream": {"choices": list(STREAM_INPUTS)},
    "query": {
        "choices": list(discover_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "inbox": {"help": "folder of delivered CSV files"},
    "source": {"help": "folder or catalog:database to read tables from"},
    "target": {"help": "folder or catalog:database to write tables to"},
    "table": {"help": "input table: a Parquet path or catalog:database.table"},
    "archive": {
        "help": "table of the panel rows that the newest version was fitted on"
    },
    "batch": {"help": "table of the rows to score"},
    "snapshot": {"help": "folder to replace with the export"},
    "registry": {"help": "folder of the model registry"},
    "predictions": {"help": "table to append predictions to"},
    "drift": {"help": "table to append drift verdicts to"},
    "--pattern": {
        "default": "*",
        "help": "load only the files whose names match this glob",
    },
    "--registry": {"help": "folder of the model registry (default: the source)"},
    "--name": {"default": MODEL_NAME, "help": "model name (default: %(default)s)"},
    "--version": {"type": int, "help": "score with this version instead of the newest"},
    "--trials": {
        "type": int,
        "default": 3,
        "help": "trials per family (default: %(default)s)",
    },
    "--tree-cap": {
        "type": int,
        "default": MAX_TREES,
        "help": "most trees (default: %(default)s)",
    },
    "--patience": {
        "type": int,
        "default": EARLY_STOPPING_PATIENCE,
        "help": "stop after this many trees without improvement (default: %(default)s)",
    },
    "--fill-scope": {
        "choices": ["global", "entity"],
        "default": "global",
        "help": "fill gaps across cells, or only within each (default: %(default)s)",
    },
    "--exact-stats": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "store exact quantiles with the model instead of estimates",
    },
    "--as-of": {
        "type": instant,
        "help": "leave out the raw rows loaded after this time",
    },
    "--run-id": {
        "help": "names this run; repeat it after a stop to skip finished work"
    },
    "--run-time": {"type": instant, "help": "repeat it to complete a stopped run"},
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "--output": {"help": "table to replace with the result"},
}

_SEARCH_ARGS = ["--name", "--trials", "--tree-cap", "--patience", "--run-id"]

COMMANDS = {
    load: ["feed", "inbox", "target", "--pattern"],
    quarantine_feeds: ["source", "target"],
    refresh: ["source", "target", "--as-of", "--run-id"],
    refresh_silver: ["source", "target", "--as-of", "--run-id"],
    refresh_gold: ["table", "target", "--run-id"],
    refresh_batch: ["source", "target"],
    export: ["table", "snapshot"],
    train: ["table", "registry", *_SEARCH_ARGS, "--fill-scope", "--exact-stats"],
    refit: ["table", "registry", "--name", "--exact-stats"],
    retrain: ["archive", "table", "registry", "--name"],
    score: [
        "batch",
        "registry",
        "predictions",
        "drift",
        "--name",
        "--version",
        "--run-time",
    ],
    score_unlabelled: [
        "source",
        "target",
        "registry",
        "--name",
        "--version",
        "--run-time",
    ],
    cycle: ["source", "target", "batch", "registry", *_SEARCH_ARGS],
    merge: ["source", "target"],
    merge_panel: ["source", "target"],
    merge_ocean: ["table", "target"],
    merge_features: ["table", "target"],
    stream: [
        "stream",
        "source",
        "target",
        "--registry",
        "--name",
        "--interval",
        "--files-per-batch",
    ],
    query: ["query", "source", "--output"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "shoalcast", description="Fish-density forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, arguments in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job in the given SparkSession, or in one built with the library's defaults."""
    args = build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("shoalcast").setLevel(logging.INFO)
        spark = build_session(f"shoalcast-{args.job.__name__}")
    args.job(spark, args)
