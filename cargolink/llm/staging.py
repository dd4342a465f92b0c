"""Staging tables for steps that shuffle a large share of the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cargolink.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in the shared checkpoint directory.

    Downstream steps read the table, so losing an executor doesn't recompute upstream work, and
    only one step's shuffle files are on disk at a time.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with releasing_shuffles(spark):
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def get_partition_count(row_count: int, rows_per_partition: int) -> int:
    """Return the partition count (minimum 1) needed to average at most ``rows_per_partition``."""
    return max(1, -(-row_count // rows_per_partition))
