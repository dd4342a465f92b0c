"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A result used by several downstream steps is written once as Parquet. Unlike a cache, the table
survives executor loss and truncates the lineage. It also gives Spark accurate size statistics
for choosing between a broadcast join and a shuffle join.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cargolink.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_setup_lock = Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    with _setup_lock:
        configured_root = (
            spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        )
        if configured_root:
            return configured_root
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cargolink-"))
        return context.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return TemporaryFolder(spark, root)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up with the enclosing scope or else on application exit."""
    folder = _scratch_scope.get() or _get_application_folder(
        spark, get_checkpoint_root(spark)
    )
    return f"{folder.path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block when it exits."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as a scratch table and read it back in ``spark`` or its own session."""
    # Disabling dictionary encoding speeds up the write and keeps disk size closer to memory size.
    return _materialize(
        df, spark or df.sparkSession, {"parquet.enable.dictionary": "false"}
    )


def stage_compact(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with zstd, for input-sized tables where disk usage outweighs speed."""
    return _materialize(df, df.sparkSession, {"compression": "zstd"})


def _materialize(
    df: DataFrame, spark: SparkSession, options: dict[str, str]
) -> DataFrame:
    path = new_scratch_path(spark)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
