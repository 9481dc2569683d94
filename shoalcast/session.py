"""Helpers for creating a Spark session and running job steps."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 16

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the INT96 default, this encoding has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One merge generates more classes than the default cache size of 100, which would force a
    # stream to recompile all of them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "shoalcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default settings, which do not affect results."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def step(spark: SparkSession, description: str) -> Iterator[None]:
    """Log a step's outcome and duration, and set its Spark job description for the event log."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.error("%s: failed after %.1f s", description, time.monotonic() - start_time)
        raise
    finally:
        sc.setJobDescription(previous_description)
    log.info("%s: done in %.1f s", description, time.monotonic() - start_time)


def run_concurrently[R](
    spark: SparkSession, jobs: Iterable[Callable[[], R]]
) -> list[R]:
    """Run independent Spark jobs concurrently and return their results in order.

    This keeps executors busy while a job waits on straggler tasks. If a job fails, its error is
    raised only after the others finish, so no writes are in progress when the caller sees it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
