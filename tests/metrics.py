"""Collect Spark task metrics for a block of code using a temporary event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def counted_shuffles(spark: SparkSession, costs: list[int]) -> Iterator[None]:
    """Append the total number of shuffle records written within the block to ``costs``."""
    with measured_tasks(spark) as task_metrics:
        yield
    costs.append(
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )
    )


@contextmanager
def measured_tasks(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of every task run within the block."""
    task_metrics: list[dict] = []
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            conf,
            spark_context.hadoopConfiguration(),
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield task_metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    task_metrics.extend(
        event["Task Metrics"] for event in events if event.get("Task Metrics")
    )
