"""Recurring export job that recomputes all voyages and writes the changes since the last run."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cargolink.functions.time import as_utc, audit_timestamp
from cargolink.operators.joins import null_safe_anti_join
from cargolink.plans.reconciliation import Reconciliation
from cargolink.publishing import delta
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.session import run_concurrently
from cargolink.sources.inputs import Inputs
from cargolink.sources.schemas import (
    SHIPMENT_FACTS,
    SHIPMENT_VERSIONS,
    SHIPMENTS,
    VESSEL_ALERTS,
)
from cargolink.sources.scratch import scratch_scope, stage, stage_compact
from cargolink.sources.tables import Table, TableSet

OUTPUT_TABLES = {
    "shipments": Table(SHIPMENTS, key=("file",)),
    "vessel_alerts": Table(VESSEL_ALERTS),
    "quarantine": Table(SHIPMENTS),
}
# Deleted shipments, each with the timestamp of the run that deleted it.
AUDIT_TABLES = {"deletions": Table(SHIPMENT_VERSIONS)}

log = logging.getLogger(__name__)


def open_outputs(spark: SparkSession, output_folder: str) -> TableSet:
    """Open the output tables at the latest committed version."""
    return TableSet(spark, output_folder, OUTPUT_TABLES | AUDIT_TABLES)


def register_output_views(outputs: TableSet, views: Mapping[str, str]) -> None:
    """Register catalog ``views``, keyed by table name, pinned to the version of ``outputs``."""
    for table, view in views.items():
        outputs.expose(table, view)


def run_export(
    spark: SparkSession,
    inputs: str | Inputs,
    output_folder: str,
    run_time: datetime,
    rules: Rules = DEFAULT_RULES,
    views: Mapping[str, str] | None = None,
) -> TableSet:
    """Reconcile the inputs and update the tables in ``output_folder``.

    All tables are committed atomically, so a failed run leaves them unchanged and can be retried.
    Runs are identified by run time, and repeating the last committed run is a no-op.

    Args:
        inputs: The input tables, or the folder to load them from.
        run_time: Audit timestamp for new rows and center of the plausible date range; UTC if naive.
        views: Catalog view name for each output table. Views are updated after the run commits.
    """
    if isinstance(inputs, str):
        inputs = Inputs.from_folder(spark, inputs)
    reconciliation = Reconciliation(inputs, rules)
    with scratch_scope(spark):
        outputs = publish(reconciliation, output_folder, run_time)
    register_output_views(outputs, views or {})
    return outputs


def publish(
    reconciliation: Reconciliation, output_folder: str, run_time: datetime
) -> TableSet:
    """Publish like ``run_export``, from a reconciliation that the caller shares with other work."""
    before = open_outputs(reconciliation.inputs.spark, output_folder)
    if before.label == _format_run_label(run_time):
        log.warning(
            "The %s is already in %s; nothing to do", before.label, output_folder
        )
        return before
    return ExportRun(reconciliation, before, run_time).execute()


def build_run_snapshot(reconciliation: Reconciliation, run_time: datetime) -> DataFrame:
    """Build the snapshot to compare with the stored rows. It is independent of earlier runs."""
    has_bad_date = delta.has_implausible_date(run_time, reconciliation.rules)
    return stage_compact(
        reconciliation.abridged_snapshot(run_time, in_full=has_bad_date)
    )


class ExportRun:
    """A single export run against the output tables in ``before``.

    The constructor computes the changes but publishes nothing. Pass ``snapshot`` to reuse a
    ``build_run_snapshot`` result computed while the previous run was still in progress.
    """

    def __init__(
        self,
        reconciliation: Reconciliation,
        before: TableSet,
        run_time: datetime,
        snapshot: DataFrame | None = None,
    ):
        self.reconciliation = reconciliation
        self.before = before
        self.run_time = run_time
        self._rules = reconciliation.rules
        self._change = before.begin()
        self._stored = before.read("shipments")
        if snapshot is None:
            snapshot = build_run_snapshot(reconciliation, run_time)
        if before.version:
            self._differing = stage(delta.find_changed_files(self._stored, snapshot))
            self._changed, self._deleted = run_concurrently(
                before.spark,
                lambda: stage_compact(
                    delta.get_changed_shipments(snapshot, self._differing)
                ),
                lambda: stage_compact(
                    delta.get_shipments_to_delete(self._stored, self._differing)
                ),
            )
        else:
            self._changed = snapshot.where(isnotnull("file"))
            self._differing = self._changed.select("file")
            self._deleted = self._stored
        self._inserted = delta.filter_publishable(self._changed, run_time, self._rules)

    def shipments(self) -> DataFrame:
        """Return the shipments table as it will be after this run."""
        return delta.get_unchanged_shipments(self._stored, self._differing).unionByName(
            self._inserted
        )

    def write_shipments(self) -> None:
        """Upsert shipments, writing only the inserted rows and the keys of the deleted ones."""
        self._change.upsert("shipments", self._inserted, remove=self._deleted)

    def write_deletions(self) -> None:
        """Append deleted shipments to the audit table so their history can be reconstructed."""
        if self.before.version:
            retired_at = audit_timestamp(self.run_time)
            self._change.append(
                "deletions", self._deleted.withColumn("retired_at", retired_at)
            )

    def write_alerts(self) -> None:
        """Overwrite the vessel alerts, even if this run produces none."""
        alerts = delta.vessel_alerts(
            self._changed, self.reconciliation.inputs.raw_bills
        )
        self._change.replace("vessel_alerts", alerts)

    def write_quarantine(self) -> None:
        """Append changed rows with an implausible bill date to the quarantine table."""
        quarantined = self._changed.where(
            delta.has_implausible_date(self.run_time, self._rules)
        )
        if not self._rules.repeat_quarantine:
            quarantined = null_safe_anti_join(
                quarantined, self.before.read("quarantine"), SHIPMENT_FACTS
            )
        self._change.append("quarantine", quarantined)

    def execute(self) -> TableSet:
        """Write all tables and commit them atomically."""
        run_concurrently(
            self.before.spark,
            self.write_shipments,
            self.write_deletions,
            self.write_alerts,
            self.write_quarantine,
        )
        return self._change.commit(_format_run_label(self.run_time))


def _format_run_label(run_time: datetime) -> str:
    return f"run of {as_utc(run_time).isoformat()}"
