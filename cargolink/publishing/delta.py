"""Change detection between a new snapshot and the stored shipments.

Changes are detected per file. Rows are compared on all columns except the audit timestamp, so an
unchanged shipment keeps the timestamp of the run that wrote it.

Shipment rows are wide and few files change per run, so rows are compared by fingerprint. Full rows
are shuffled only for the changed files.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, isnotnull, isnull, lit, struct

from cargolink.functions.text import fingerprint
from cargolink.functions.time import within_years
from cargolink.operators.groups import find_duplicate_keys
from cargolink.operators.joins import null_safe_semi_join, salted_join
from cargolink.operators.sieve import (
    BloomSplit,
    bloom_filter_join,
    split_by_bloom_filter,
    sparse_join,
)
from cargolink.plans.voyages import SnapshotParts
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.schemas import SHIPMENT_FACTS, SHIPMENTS, VESSEL_ALERTS
from cargolink.sources.scratch import stage


def find_changed_files(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the non-null files whose rows differ between the two tables.

    The snapshot must cover all files, since a missing file counts as changed. An abridged snapshot
    is fine: only multi-row files lose rows, and those differ from their single stored row anyway.
    """
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        snapshot.withColumn("is_stored", lit(False))
    )
    unmatched_fingerprints = (
        combined.where(isnotnull("file"))
        .groupBy("file", fingerprint(*SHIPMENT_FACTS))
        .agg((bool_and("is_stored") == bool_or("is_stored")).alias("one_sided"))
        .where("one_sided")
    )
    return unmatched_fingerprints.select("file").distinct()


def get_retained_shipments(stored: DataFrame, snapshot: SnapshotParts) -> DataFrame:
    """Return stored shipments whose bill, departure and arrival are all still in the snapshot."""
    possibly_stale, unchanged = _split_stale_files(stored, snapshot)
    return unchanged.unionByName(_match_snapshot(possibly_stale, snapshot))


def get_retired_shipments(stored: DataFrame, snapshot: SnapshotParts) -> DataFrame:
    """Return stored shipments whose bill or voyage has changed or been removed."""
    possibly_stale = _split_stale_files(stored, snapshot).likely
    return _join_on_file(
        possibly_stale,
        stage(_match_snapshot(possibly_stale, snapshot).select("file")),
        "left_anti",
    )


def get_shipments_to_delete(stored: DataFrame, changed_files: DataFrame) -> DataFrame:
    """Return stored shipments to delete: retired ones and those whose file gained rows.

    A file that now has multiple rows is deleted even if its stored row is still one of them.
    """
    return _join_on_file(stored, changed_files, "left_semi")


def get_unchanged_shipments(stored: DataFrame, changed_files: DataFrame) -> DataFrame:
    """Return stored shipments whose file has not changed."""
    return bloom_filter_join(
        stored.select(SHIPMENTS.names), changed_files, "file", "left_anti"
    )


def get_changed_shipments(snapshot: DataFrame, changed_files: DataFrame) -> DataFrame:
    """Return the run's delta: all snapshot rows of new or changed files."""
    return bloom_filter_join(
        snapshot.select(SHIPMENTS.names), changed_files, "file", "left_semi"
    )


def filter_publishable(
    delta: DataFrame, run_time: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows that have a plausible bill date and are their file's only row with a vessel."""
    identified = delta.where(isnotnull("file") & isnotnull("imo"))
    in_date_range = identified.where(
        within_years(col("bill_date"), run_time, rules.plausible_years)
    )
    duplicate_files = stage(find_duplicate_keys(identified, "file").select("file"))
    return bloom_filter_join(
        in_date_range.select(SHIPMENTS.names), duplicate_files, "file", "left_anti"
    )


def vessel_alerts(delta: DataFrame, raw_bills: DataFrame) -> DataFrame:
    """For each delta row without a vessel, return its file's raw bills for manual review."""
    unidentified = delta.where(isnull("imo")).select("file")
    return sparse_join(raw_bills, unidentified, "file").select(VESSEL_ALERTS.names)


def has_implausible_date(run_time: datetime, rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for rows that have a vessel but a bill date too far from ``run_time``."""
    return isnotnull("imo") & ~within_years(
        col("bill_date"), run_time, rules.plausible_years
    )


def _split_stale_files(stored: DataFrame, snapshot: SnapshotParts) -> BloomSplit:
    """Split off possibly stale rows: null file, or bill or voyage missing from the snapshot."""

    def find_unmatched_files(part: DataFrame) -> DataFrame:
        value_columns = part.drop("file").columns
        content = (
            fingerprint(*value_columns)
            if part is snapshot.bills
            else struct(value_columns)
        )
        previous, current = (
            df.select("file", content.alias("content")) for df in (stored, part)
        )
        return salted_join(previous, current, previous.columns, "left_anti").select(
            "file"
        )

    possibly_stale, unchanged = split_by_bloom_filter(
        stored,
        stage(reduce(DataFrame.union, map(find_unmatched_files, snapshot))),
        ["file"],
    )
    return BloomSplit(stage(possibly_stale), unchanged)


def _match_snapshot(shipments: DataFrame, snapshot: SnapshotParts) -> DataFrame:
    matched = shipments
    for part in snapshot:
        matched = null_safe_semi_join(
            matched,
            split_by_bloom_filter(part, shipments, ["file"]).likely,
            part.columns,
        )
    return matched


def _join_on_file(shipments: DataFrame, files: DataFrame, how: str) -> DataFrame:
    return sparse_join(shipments, files.select("file"), "file", how).select(
        SHIPMENTS.names
    )
