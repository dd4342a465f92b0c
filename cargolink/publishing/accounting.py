"""Audit reports for a run: publishing outcomes, rejection reasons and changes."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from cargolink.functions.text import concat_flag_names
from cargolink.functions.time import audit_timestamp, month_start, within_years
from cargolink.operators.groups import find_duplicate_keys
from cargolink.operators.sieve import split_by_bloom_filter
from cargolink.plans.voyages import SnapshotParts
from cargolink.publishing.delta import find_changed_files
from cargolink.publishing.job import OUTPUT_TABLES
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.schemas import AUDIT_COLUMN, SHIPMENT_FACTS
from cargolink.sources.scratch import stage
from cargolink.sources.tables import TableSet

COMPARED_COLUMNS = [name for name in SHIPMENT_FACTS if name != "file"]


def find_duplicate_files(snapshot: SnapshotParts) -> DataFrame:
    """Return the files rejected for having multiple rows, with the columns that differ."""
    differing_columns = concat_flag_names(
        {name: col(f"{name}_varies") for name in COMPARED_COLUMNS}
    )
    rejected = _summarize_identified_files(snapshot).where(col("row_count") > 1)
    return rejected.select("file", "row_count", differing_columns.alias("differing"))


def bill_outcomes(
    raw_bills: DataFrame,
    snapshot: SnapshotParts,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each raw file as ``published`` or with the first rejection reason that applies."""
    unidentified_bills = snapshot.bills.where(isnull("imo") | isnull("file"))
    combined = _union_by_name(
        raw_bills.select("file", lit(True).alias("raw")),
        unidentified_bills.select("file", lit(True).alias("voyageless")),
        _summarize_identified_files(snapshot).select("file", "row_count", "bill_date"),
    )
    identified_count = zeroifnull(F.sum("row_count"))
    file_stats = combined.groupBy("file").agg(
        count("raw").alias("raw_rows"),
        (count("voyageless") + identified_count).alias("snapshot_rows"),
        identified_count.alias("identified_rows"),
        F.max("bill_date").alias("bill_date"),
    )
    outcome = (
        when(isnull("file"), "no_file")
        .when(col("identified_rows") == 0, "no_imo")
        .when(col("identified_rows") > 1, "several_rows")
        .when(isnull("bill_date"), "no_date")
        .when(
            within_years(col("bill_date"), run_time, rules.plausible_years), "published"
        )
        .otherwise("bad_date")
    )
    return file_stats.select(
        "file", outcome.alias("outcome"), "raw_rows", "snapshot_rows"
    )


def build_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of the shipments table.

    Files with a single, identical row in both versions skip the full-row shuffle.
    """
    candidate_files = stage(
        find_changed_files(before.select(SHIPMENT_FACTS), after.select(SHIPMENT_FACTS))
        .union(find_duplicate_keys(before, "file").select("file"))
        .union(before.sparkSession.range(1).select(lit(None).cast("string")))
    )
    before, after = (
        split_by_bloom_filter(df, candidate_files, ["file"]).likely
        for df in (before, after)
    )
    old = before.select("file", struct(COMPARED_COLUMNS).alias("old"))
    new = after.select("file", struct(COMPARED_COLUMNS).alias("new"))
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    change_flags = {
        name: ~equal_null(f"old.{name}", f"new.{name}") for name in COMPARED_COLUMNS
    }
    return (
        old.join(new, "file", "full")
        .where(~equal_null("old", "new"))
        .select(
            "file",
            change_kind.alias("change_kind"),
            when(change_kind == "update", concat_flag_names(change_flags)).alias(
                "changed_columns"
            ),
            (zeroifnull("new.bbls") - zeroifnull("old.bbls")).alias("bbls_change"),
        )
    )


def summarize_stored_files(outputs: TableSet) -> DataFrame:
    """Return the row count and the first and last audit timestamps per output table and file."""
    combined = _union_with_table_name(
        {name: outputs.read(name) for name in OUTPUT_TABLES}
    )
    return combined.groupBy("table_name", "file").agg(
        count("*").alias("row_count"),
        F.min(AUDIT_COLUMN).alias("first_run"),
        F.max(AUDIT_COLUMN).alias("last_run"),
    )


def build_shipment_history(outputs: TableSet) -> DataFrame:
    """Return every shipment ever inserted, with its deletion time, if any, in ``retired_at``."""
    return _union_by_name(outputs.read("shipments"), outputs.read("deletions"))


def compute_control_totals(
    spark: SparkSession, views: Mapping[str, str], run_time: datetime
) -> DataFrame:
    """Compute row, file and barrel totals per entry month, reading through the ``views``."""
    combined = _union_with_table_name(
        {name: spark.table(view) for name, view in views.items()}
    )
    return combined.groupBy(
        audit_timestamp(run_time).alias("run_time"),
        "table_name",
        month_start(col("update_time")).alias("entry_month"),
    ).agg(
        count("*").alias("row_count"),
        count_distinct("file").alias("file_count"),
        F.sum("bbls").alias("bbls"),
    )


def _summarize_identified_files(snapshot: SnapshotParts) -> DataFrame:
    """Count each file's rows with an identified vessel and flag the columns that vary.

    Each column is aggregated to its maximum. ``row_count`` is the product of the bill, departure
    and arrival counts, so the cross product is never materialized.
    """

    def summarize_part(part: DataFrame, count_col: str) -> DataFrame:
        row_count, agg_exprs = count("*"), []
        for name in part.drop("file").columns:
            varies = (F.min(name) != F.max(name)) | count(name).between(
                1, row_count - 1
            )
            agg_exprs += [varies.alias(f"{name}_varies"), F.max(name).alias(name)]
        return part.groupBy("file").agg(row_count.alias(count_col), *agg_exprs)

    parts = snapshot._replace(bills=snapshot.bills.where(isnotnull("imo")))
    bill_stats, departure_stats, arrival_stats = map(
        summarize_part, parts, parts._fields
    )
    file_stats = bill_stats.join(departure_stats, "file").join(arrival_stats, "file")
    return file_stats.withColumn(
        "row_count", col("bills") * col("departures") * col("arrivals")
    )


def _union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union_by_name(
        *(df.withColumn("table_name", lit(name)) for name, df in tables.items())
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
