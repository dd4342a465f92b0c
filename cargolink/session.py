"""Helpers for building a Spark session and running independent jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs run unattended and don't need the Spark UI; stage timings are in the event log.
    "spark.ui.enabled": "false",
    # Let AQE split skewed join partitions at runtime, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run generates hundreds of codegen classes, which every streaming micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Most shuffled rows are narrow, so even a small partition is worth its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid recording call sites and long plan descriptions at every step of building a large plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def session_builder(app_name: str = "cargolink") -> SparkSession.Builder:
    """Return a session builder with the recommended settings; the caller sets the master."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
