"""Measure the rows that a block of code reads and shuffles, using the Spark event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import mkdtemp

from pyspark.sql import SparkSession


@dataclass
class Workload:
    read: int = 0
    shuffled: int = 0
    most_in_a_window_task: int = 0
    stage_operators: list[list[str]] = field(default_factory=list)


@contextmanager
def logged_workload(spark: SparkSession, parent: Path) -> Iterator[Workload]:
    """Yield a ``Workload`` that is populated on exit. Events are logged only inside the block to keep other tests fast."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_dir = Path(mkdtemp(dir=parent))
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        context.applicationAttemptId(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
    )
    workload = Workload()
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield workload
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    shuffle_reads_by_stage = defaultdict(list)
    with (log_dir / "events").open() as log_file:
        for event in map(json.loads, log_file):
            if metrics := event.get("Task Metrics"):
                workload.read += metrics["Input Metrics"]["Records Read"]
                workload.shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                shuffle_reads_by_stage[event["Stage ID"]].append(
                    metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
            if event["Event"] == "SparkListenerStageCompleted":
                scopes = {
                    rdd["Scope"]
                    for rdd in event["Stage Info"]["RDD Info"]
                    if "Scope" in rdd
                }
                workload.stage_operators.append(
                    [json.loads(scope)["name"] for scope in scopes]
                )
                if "Window" in workload.stage_operators[-1]:
                    rows_per_task = shuffle_reads_by_stage[
                        event["Stage Info"]["Stage ID"]
                    ]
                    workload.most_in_a_window_task = max(
                        [workload.most_in_a_window_task, *rows_per_task]
                    )
