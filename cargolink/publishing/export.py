"""Export the full snapshot, globally sorted by descending bill date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, struct, to_json

from cargolink.operators.joins import salted_join
from cargolink.sources.schemas import SHIPMENTS
from cargolink.sources.tables import Table, TableSet

EXPORT_TABLES = {"snapshot": Table(SHIPMENTS)}

# Spark zero-pads part file numbers to five digits, so more files would not sort correctly by name.
MAX_RANGES = 100_000


def write_sorted_snapshot(snapshot: DataFrame, export_folder: str) -> str:
    """Overwrite the export and return its folder, where file name order matches the sort order.

    The sort uses range partitioning, with one task per range. A row hash is the last sort key, so
    a large group of tied rows can be split across partitions.
    """
    if int(snapshot.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_RANGES:
        raise ValueError(
            f"A sorted export needs at most {MAX_RANGES} shuffle partitions"
        )
    sorted_snapshot = snapshot.orderBy(
        desc_nulls_first("bill_date"), asc_nulls_last("file"), F.hash(*SHIPMENTS.names)
    )
    transaction = TableSet(snapshot.sparkSession, export_folder, EXPORT_TABLES).begin()
    transaction.replace("snapshot", sorted_snapshot)
    (folder,) = transaction.commit("sorted snapshot").paths("snapshot")
    return folder


def read_sorted_snapshot(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read the export and add a 1-based rank as ``sort_position``. Ties share the lowest rank.

    Ranks are derived from file names and row indexes, which avoids a second sort. The only
    unpartitioned window processes one row per Parquet file.
    """
    (folder,) = TableSet(spark, export_folder, EXPORT_TABLES).paths("snapshot")
    stored = spark.read.schema(SHIPMENTS).parquet(folder)
    sort_key = to_json(struct("bill_date", "file")).alias("sort_key")
    row_locations = stored.select(
        sort_key, "_metadata.file_name", "_metadata.row_index"
    )

    cumulative_count = F.sum("count").over(Window.orderBy("file_name"))
    offsets = (
        row_locations.groupBy("file_name")
        .count()
        .select("file_name", (cumulative_count - col("count")).alias("offset"))
    )
    ranks = (
        row_locations.join(offsets, "file_name")
        .groupBy("sort_key")
        .agg(F.min(col("offset") + col("row_index") + 1).alias("sort_position"))
    )
    ranked = salted_join(stored.select("*", sort_key), ranks, "sort_key")
    return ranked.select(*SHIPMENTS.names, "sort_position")
