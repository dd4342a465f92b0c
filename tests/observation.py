"""Test helpers for inspecting a Spark job's physical plans, task metrics and table writes."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SLOW_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|\w+(?:Python|InPandas|InArrow)"
)


class RecordedWrite(NamedTuple):
    """The physical plan and row count of a Parquet write."""

    plan: str
    rows: int


class TaskMetrics(NamedTuple):
    """A task's input row count, shuffle read row count and shuffle read size in bytes."""

    scanned: int
    shuffled: int
    shuffled_bytes: int


_writes: ContextVar[list[RecordedWrite] | None] = ContextVar(
    "recorded_writes", default=None
)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_slow_operators(plan: str) -> set[str]:
    """Return the Cartesian product, nested loop join and Python operators in a plan."""
    return set(_SLOW_OPERATOR_PATTERN.findall(plan))


@contextmanager
def recorded_writes() -> Iterator[list[RecordedWrite]]:
    """Record the Parquet writes made in the block, including those from its concurrent actions."""
    writes = []
    token = _writes.set(writes)
    try:
        yield writes
    finally:
        _writes.reset(token)


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated on exit with task metrics for jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    tasks = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield tasks
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty(60_000)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        for metrics in (
            stage_tasks.apply(i).taskMetrics() for i in range(stage_tasks.size())
        ):
            if metrics.isDefined():
                scan = metrics.get().inputMetrics()
                shuffle = metrics.get().shuffleReadMetrics()
                shuffle_bytes = shuffle.localBytesRead() + shuffle.remoteBytesRead()
                tasks.append(
                    TaskMetrics(
                        scan.recordsRead(), shuffle.recordsRead(), shuffle_bytes
                    )
                )


def instrument_write(write: Callable) -> Callable:
    """Wrap ``DataFrameWriter.parquet`` to report writes to the active ``recorded_writes`` block."""

    def write_and_record(writer, path, *args, **kwargs):
        write(writer, path, *args, **kwargs)
        if (writes := _writes.get()) is not None:
            files = Path(path.removeprefix("file:")).rglob("*.parquet")
            row_count = sum(pq.read_metadata(file).num_rows for file in files)
            writes.append(RecordedWrite(get_physical_plan(writer._df), row_count))

    return write_and_record
