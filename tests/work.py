"""Test helper that collects input and shuffle row counts from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_input_and_shuffle_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> tuple[int, int]:
    """Run `action` and return its tasks' total input rows read and shuffle rows written."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = spark_context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        log_conf.set(key, "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", attempt_id, log_uri, log_conf, spark_context.hadoopConfiguration()
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return (
        sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics),
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        ),
    )
