"""Preview publishable shipments without reading or writing the output tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, lit

from cargolink.operators.groups import top_ranked_per_key, find_duplicate_keys
from cargolink.operators.joins import salted_join
from cargolink.plans.reconciliation import Reconciliation
from cargolink.publishing.delta import filter_publishable
from cargolink.sources.scratch import stage_compact


def preview_published_shipments(
    reconciliation: Reconciliation, run_time: datetime
) -> DataFrame:
    """Return the shipments that an initial run would publish."""
    snapshot = reconciliation.abridged_snapshot(run_time, in_full=lit(False))
    return filter_publishable(stage_compact(snapshot), run_time, reconciliation.rules)


def preview_shipments_for_bills(
    reconciliation: Reconciliation, bills: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the publishable shipments for normalized ``bills``, which must be complete files."""
    return preview_published_shipments(
        reconciliation.of_bills(stage_compact(bills)), run_time
    )


def find_recoverable_shipments(
    reconciliation: Reconciliation, run_time: datetime
) -> DataFrame:
    """Return rejected shipments that would be published if only the latest bill version were used.

    Even a version with a misspelled vessel can get its file rejected, by adding a null departure.
    """
    published_files = preview_published_shipments(reconciliation, run_time).select(
        "file"
    )
    rejected_files = salted_join(
        find_duplicate_keys(reconciliation.bills, "file"),
        published_files,
        "file",
        "left_anti",
    )
    revised_bills = salted_join(
        reconciliation.bills, rejected_files, "file", "left_semi"
    )
    latest_bills = top_ranked_per_key(
        revised_bills, ["file"], desc_nulls_last("update_time")
    )
    return preview_shipments_for_bills(reconciliation, latest_bills, run_time)
