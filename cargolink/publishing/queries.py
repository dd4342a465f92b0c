"""Run publishing scenarios on an input folder, writing the outputs to scratch storage.

These show how an initial run, refresh, rerun, restart or removal of source rows affects the output
tables, without touching production.
"""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cargolink.plans.queries import RUN_TIME
from cargolink.plans.reconciliation import Reconciliation
from cargolink.publishing import accounting, delta, previews
from cargolink.publishing.export import read_sorted_snapshot, write_sorted_snapshot
from cargolink.publishing.job import (
    OUTPUT_TABLES,
    ExportRun,
    register_output_views,
    publish,
    run_export,
    build_run_snapshot,
)
from cargolink.publishing.matches import run_matching
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.session import run_concurrently
from cargolink.sources.inputs import Inputs
from cargolink.sources.scratch import new_scratch_path, stage, stage_compact
from cargolink.sources.tables import TableSet

EARLIER_RUN_TIME = datetime(2024, 10, 1, tzinfo=UTC)
NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)
TRIAL_VIEWS = {name: f"trial_{name}" for name in OUTPUT_TABLES}


def export_shipments_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full export into empty tables and return the shipments."""
    return run_export(spark, folder, new_scratch_path(spark), RUN_TIME).read(
        "shipments"
    )


def export_shipments_backdated(
    spark: SparkSession, folder: str, run_time: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Run a backdated export on the inputs as of ``run_time`` and return the shipments."""
    earlier_inputs = Inputs.from_folder(spark, folder).check().known_before(run_time)
    return run_export(spark, earlier_inputs, new_scratch_path(spark), run_time).read(
        "shipments"
    )


def export_shipments_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a run on the full inputs into the earlier run's outputs and return the shipments."""
    return _execute_refresh(spark, folder).read("shipments")


def vessel_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts after a refresh: raw details of bills with an unidentified vessel."""
    return _execute_refresh(spark, folder).read("vessel_alerts")


def quarantine_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantine table after a refresh: rows with implausible dates from both runs."""
    return _execute_refresh(spark, folder).read("quarantine")


def export_shipments_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stored files after a refresh is interrupted between writes and restarted.

    The interrupted attempt writes two of the three tables. Readers keep seeing the earlier run
    until the retry, which shares no state except the output folder, has committed all three.
    """
    interrupted_run = _prepare_refresh(spark, folder)
    interrupted_run.write_shipments()
    interrupted_run.write_quarantine()
    return accounting.summarize_stored_files(
        run_export(spark, folder, interrupted_run.before.root, RUN_TIME)
    )


def export_shipments_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stored files after two runs on the same inputs, one day apart."""
    inputs = Inputs.from_folder(spark, folder).check()
    return accounting.summarize_stored_files(
        _prepare_second_run(inputs, RUN_TIME, inputs, NEXT_RUN_TIME).execute()
    )


def export_shipments_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shipments after a full run followed by a run without the later source rows."""
    inputs = Inputs.from_folder(spark, folder).check()
    earlier_inputs = inputs.known_before(EARLIER_RUN_TIME)
    return (
        _prepare_second_run(inputs, RUN_TIME, earlier_inputs, NEXT_RUN_TIME)
        .execute()
        .read("shipments")
    )


def shipment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every shipment version and its validity period across three consecutive runs."""
    refresh = _prepare_refresh(spark, folder)
    output_folder = refresh.execute().root
    return accounting.build_shipment_history(
        publish(refresh.reconciliation, output_folder, NEXT_RUN_TIME)
    )


def named_output_tables(
    spark: SparkSession, folder: str, views: Mapping[str, str] = TRIAL_VIEWS
) -> DataFrame:
    """Return control totals read through the same catalog views before and after a refresh."""
    refresh = _prepare_refresh(spark, folder)
    register_output_views(refresh.before, views)
    totals_before = stage(
        accounting.compute_control_totals(spark, views, EARLIER_RUN_TIME)
    )
    register_output_views(refresh.execute(), views)
    return totals_before.unionByName(
        accounting.compute_control_totals(spark, views, RUN_TIME)
    )


def match_cascade_run(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the matching job and summarize its output for each file of an in-scope commodity."""
    return run_matching(spark, folder, new_scratch_path(spark), rules)


def retired_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earlier run's shipments that a refresh deletes as changed or removed."""
    return delta.get_retired_shipments(
        *_load_earlier_and_current(spark, folder, Reconciliation.parts)
    )


def retained_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earlier run's shipments that remain after a refresh deletes the stale ones."""
    return delta.get_retained_shipments(
        *_load_earlier_and_current(spark, folder, Reconciliation.parts)
    )


def changed_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delta of a refresh: all snapshot rows of new or changed files."""
    stored, snapshot = _load_earlier_and_current(
        spark,
        folder,
        lambda reconciliation: stage_compact(reconciliation.snapshot(RUN_TIME)),
    )
    return delta.get_changed_shipments(
        snapshot, stage(delta.find_changed_files(stored, snapshot))
    )


def preview_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shipments that a refresh would produce, without writing them."""
    return _prepare_refresh(spark, folder).shipments()


def shipment_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published shipments inserted, updated or deleted by a refresh."""
    refresh = _prepare_refresh(spark, folder)
    before, after = refresh.before, refresh.execute()
    return accounting.build_change_feed(
        before.read("shipments"), after.read("shipments")
    )


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files rejected for having multiple rows, with the columns that differ."""
    return accounting.find_duplicate_files(
        Reconciliation.from_folder(spark, folder).parts()
    )


def recoverable_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected shipments that would be published using only the latest bill version."""
    return previews.find_recoverable_shipments(
        Reconciliation.from_folder(spark, folder), RUN_TIME
    )


def bill_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw file's outcome: published, or the rejection reason."""
    reconciliation = Reconciliation.from_folder(spark, folder)
    return accounting.bill_outcomes(
        reconciliation.inputs.raw_bills, reconciliation.parts(), RUN_TIME
    )


def sorted_snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full snapshot, newest bills first, and read it back with sort positions."""
    export_folder = new_scratch_path(spark)
    snapshot = Reconciliation.from_folder(spark, folder).snapshot(RUN_TIME)
    write_sorted_snapshot(stage(snapshot), export_folder)
    return read_sorted_snapshot(spark, export_folder)


def _execute_first_run_concurrently[T](
    inputs: Inputs, run_time: datetime, task: Callable[[], T]
) -> tuple[TableSet, T]:
    """Run an initial export and an independent ``task`` concurrently, and return both results."""
    spark = inputs.spark
    outputs, result = run_concurrently(
        spark,
        lambda: run_export(spark, inputs, new_scratch_path(spark), run_time),
        task,
    )
    return outputs, result


def _prepare_second_run(
    first_inputs: Inputs, first_run_time: datetime, inputs: Inputs, run_time: datetime
) -> ExportRun:
    """Execute a first run and return a second run that is ready to merge into its outputs."""
    reconciliation = Reconciliation(inputs)
    before, snapshot = _execute_first_run_concurrently(
        first_inputs,
        first_run_time,
        lambda: build_run_snapshot(reconciliation, run_time),
    )
    return ExportRun(reconciliation, before, run_time, snapshot)


def _load_earlier_and_current[T](
    spark: SparkSession, folder: str, view: Callable[[Reconciliation], T]
) -> tuple[DataFrame, T]:
    """Return the earlier run's shipments and, for comparison, a ``view`` of the full inputs."""
    reconciliation = Reconciliation.from_folder(spark, folder)
    earlier_inputs = reconciliation.inputs.known_before(EARLIER_RUN_TIME)
    earlier_outputs, current_view = _execute_first_run_concurrently(
        earlier_inputs, EARLIER_RUN_TIME, lambda: view(reconciliation)
    )
    return earlier_outputs.read("shipments"), current_view


def _prepare_refresh(spark: SparkSession, folder: str) -> ExportRun:
    inputs = Inputs.from_folder(spark, folder).check()
    return _prepare_second_run(
        inputs.known_before(EARLIER_RUN_TIME), EARLIER_RUN_TIME, inputs, RUN_TIME
    )


def _execute_refresh(spark: SparkSession, folder: str) -> TableSet:
    return _prepare_refresh(spark, folder).execute()
