"""Diagnostic queries for each write operation: stage, append, overwrite and delete by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cargolink.functions.time import day_start, timestamp_ntz_literal
from cargolink.operators.joins import delete_where
from cargolink.plans.reconciliation import Reconciliation
from cargolink.plans.ships import current_ship_names
from cargolink.publishing.queries import EARLIER_RUN_TIME
from cargolink.sources.inputs import Inputs, read_table
from cargolink.sources.scratch import new_scratch_path
from cargolink.sources.tables import Change, Table, TableSet


def staged_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the loading departures from the staging table shared by a run's downstream steps."""
    return Reconciliation.from_folder(spark, folder).departures


def archived_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the filings dated before the earlier run, append the rest and return the table."""
    filings = read_table(spark, folder, "filings")
    is_before_cutoff = day_start(col("filing_date")) < timestamp_ntz_literal(
        EARLIER_RUN_TIME
    )
    change = _load_and_begin_change("filings", filings.where(is_before_cutoff))
    change.append("filings", delete_where(filings, is_before_cutoff))
    return change.commit("later filings").read("filings")


def refreshed_ship_names(spark: SparkSession, folder: str) -> DataFrame:
    """Store the earlier run's ship names, overwrite them with current ones and return the table."""
    inputs = Inputs.from_folder(spark, folder)
    previous_names = current_ship_names(inputs.known_before(EARLIER_RUN_TIME).filings)
    change = _load_and_begin_change("ship_names", previous_names)
    change.replace("ship_names", current_ship_names(inputs.filings))
    return change.commit("current names").read("ship_names")


def uncorrected_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Store all raw bills in a queue, delete files with manual overrides and return the rest."""
    inputs = Inputs.from_folder(spark, folder)
    overrides = inputs.overrides.where(isnotnull("file"))
    change = _load_and_begin_change("queue", inputs.raw_bills, key=("file",))
    change.delete("queue", overrides)
    return change.commit("corrected files").read("queue")


def _load_and_begin_change(
    name: str, rows: DataFrame, key: tuple[str, ...] = ()
) -> Change:
    spark = rows.sparkSession
    initial_load = TableSet(
        spark, new_scratch_path(spark), {name: Table(rows.schema, key)}
    ).begin()
    initial_load.replace(name, rows)
    return initial_load.commit("initial load").begin()
