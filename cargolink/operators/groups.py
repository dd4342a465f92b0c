"""Per-key operators for ranking, duplicate detection and skew detection."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

# Number of hash buckets, and the row fraction and row count a bucket must both exceed to be hot.
KEY_BUCKETS = 4096
BUSY_SHARE = 0.002
BUSY_ROWS = 1000


def top_ranked_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return the top-ranked rows for each key, including ties. Null keys form their own group.

    Spark applies the rank filter both before and after the shuffle, so only the top-ranked rows
    of each input partition are shuffled for a hot key.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that occur more than once, with their ``row_count``."""
    counts = df.where(isnotnull(key)).groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.where(col("row_count") > 1)


def detect_hot_keys(keys: Sequence[str], *dfs: DataFrame) -> Column:
    """Return a predicate matching the keys with too large a share of the rows for a single task.

    It also matches the few other keys in the same hash bucket. The DataFrames are scanned eagerly,
    and their keys must have the same types. Only the bucket counts are collected to the driver.
    """
    bucket = pmod(xxhash64(*keys), lit(KEY_BUCKETS))
    row_buckets = reduce(
        DataFrame.union, (df.select(bucket.alias("bucket")) for df in dfs)
    )
    counts = dict(row_buckets.groupBy("bucket").count().collect())
    threshold = max(BUSY_ROWS, BUSY_SHARE * sum(counts.values()))
    hot_buckets = sorted(
        bucket_id for bucket_id, count in counts.items() if count > threshold
    )
    return bucket.isin(hot_buckets) if hot_buckets else lit(False)
