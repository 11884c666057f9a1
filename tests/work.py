"""Collect Spark task metrics for a block of code from an event log captured while it runs."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def measured_work(
    spark, folder: Path, broadcast_by_estimate: bool = True
) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics that are populated when the block exits.

    ``broadcast_by_estimate=False`` disables automatic broadcast joins, so small tables
    are joined the same way as large ones.
    """
    metrics = ExecutionMetrics()
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    spark.conf.set(
        _BROADCAST_THRESHOLD_KEY, original_threshold if broadcast_by_estimate else -1
    )
    try:
        with _capture_event_log(spark, folder):
            yield metrics
    finally:
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)
    for line in (folder / "events").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]


@contextmanager
def _capture_event_log(spark, folder: Path) -> Iterator[None]:
    spark_context, jvm = spark._jsc.sc(), spark._jvm
    conf = spark_context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
