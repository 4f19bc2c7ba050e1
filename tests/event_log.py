"""Capture physical plans and task metrics for a block of test code from the Spark event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory


@dataclass
class ExecutionMetrics:
    plans: list = field(default_factory=list)
    read_rows: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0

    def nodes(self):
        """Yield every node of every physical plan, including plans for writes, checkpoints and micro-batches."""
        stack = list(self.plans)
        while stack:
            yield (node := stack.pop())
            stack += node["children"]


@contextmanager
def recorded(spark):
    """Yield an `ExecutionMetrics` that is populated on exit. Plans are large, so only the block's events are logged."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if "sparkPlanInfo" in event:
                metrics.plans.append(event["sparkPlanInfo"])
            if task_metrics := event.get("Task Metrics"):
                metrics.read_rows += task_metrics["Input Metrics"]["Records Read"]
                metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.written_rows += task_metrics["Output Metrics"][
                    "Records Written"
                ]
