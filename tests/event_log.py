"""Aggregate task metrics across all stages from the Spark event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Work:
    """Task metric totals: input records read, shuffle and output records written, and shuffle bytes written."""

    read: int = 0
    written: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession, parent: Path) -> Iterator[Work]:
    """Log the block's Spark events to a new directory under ``parent``. The yielded metrics are populated on exit."""
    log_dir = parent / uuid.uuid4().hex
    totals = Work()
    context = spark.sparkContext._jsc.sc()
    log_dir.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals.read += metrics["Input Metrics"]["Records Read"]
            totals.written += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.written += metrics["Output Metrics"]["Records Written"]
            totals.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
