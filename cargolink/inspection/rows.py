"""Row-level diagnostic queries: projections, filters and derived columns."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_divide, when

from cargolink.functions.text import normalize_lookup_key
from cargolink.functions.time import (
    audit_timestamp,
    gap_ticks,
    day_start,
    ticks_as_days,
    within_years,
)
from cargolink.operators.joins import delete_where
from cargolink.plans.queries import RUN_TIME
from cargolink.rules import DEFAULT_RULES, INLAND_TANKER, LPG_SHIP_PATTERN
from cargolink.sources.inputs import read_table


def raw_bill_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw bills and validate them against their declared schema."""
    return read_table(spark, folder, "raw_bills")


def call_endings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each port call to a departure event with ship, site, time and draught."""
    return read_table(spark, folder, "port_calls").select(
        "vessel",
        "poi",
        lit("departure").alias("kind"),
        col("date_depart").alias("event_time"),
        col("draught_depart").alias("draught"),
    )


def impossible_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return port calls with a departure before the arrival or a non-positive draught."""
    departs_before_arrival = col("date_depart") < col("date_arrive")
    has_invalid_draught = (col("draught_arrive") <= 0) | (col("draught_depart") <= 0)
    return read_table(spark, folder, "port_calls").where(
        departs_before_arrival | has_invalid_draught
    )


def open_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return port calls with no departure time, usually because the ship is still in port."""
    return read_table(spark, folder, "port_calls").where(isnull("date_depart"))


def other_ship_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return filings with a non-null, non-tanker vessel type."""
    is_tanker = col("vessel_type").isin(*DEFAULT_RULES.tanker_filing_types)
    return read_table(spark, folder, "filings").where(~is_tanker)


def gas_carrier_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register entries that classify a ship as a gas carrier."""
    return read_table(spark, folder, "tankers").where(
        col("ship_type").ilike(LPG_SHIP_PATTERN)
    )


def register_without_inland_ships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register without inland tankers, keeping entries with a null ship type."""
    return delete_where(
        read_table(spark, folder, "tankers"), col("ship_type") == INLAND_TANKER
    )


def bill_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's vessel, grade and shipper as normalized lookup keys."""
    lookup_keys = (
        normalize_lookup_key(name).alias(name)
        for name in ("vessel", "grade", "shipper")
    )
    return read_table(spark, folder, "raw_bills").select("file", *lookup_keys)


def bill_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's contact: the first non-null of notify party, consignee and shipper."""
    contact = coalesce("notification", "consignee", "shipper").alias("contact")
    return read_table(spark, folder, "raw_bills").select("file", contact)


def declared_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's declared barrels per tonne, or null if the weight is null or zero."""
    factor = F.round(try_divide("bbls", "weight_mt"), 6).cast("decimal(25,6)")
    return read_table(spark, folder, "raw_bills").select("file", factor.alias("t_to_b"))


def entered_barrels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's entry date and whole barrels, rounded because a plain cast truncates."""
    return read_table(spark, folder, "raw_bills").select(
        "file",
        col("update_time").cast("date").alias("entry_day"),
        F.round("bbls").cast("bigint").alias("bbls"),
    )


def call_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each port call as loading or discharge by its draught change; null if neither."""
    draught_change = col("draught_depart") - col("draught_arrive")
    activity = (
        when(draught_change > 0, "loading")
        .when(draught_change < 0, "discharge")
        .alias("activity")
    )
    return read_table(spark, folder, "port_calls").select(
        "vessel", "poi", "date_arrive", activity
    )


def draught_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the absolute draught change for each port call, rounded to 0.1 metres."""
    change = F.round(F.abs(col("draught_depart") - col("draught_arrive")), 1)
    return read_table(spark, folder, "port_calls").select(
        "vessel", "poi", "date_arrive", change.cast("decimal(6,1)").alias("metres")
    )


def departure_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounds of the time range searched for each bill's departure."""
    start = day_start(col("bill_date"))
    band = lit(timedelta(days=DEFAULT_RULES.departure_band_days))
    return read_table(spark, folder, "raw_bills").select(
        "file",
        "bill_date",
        (start - band).alias("opens"),
        (start + band).alias("closes"),
    )


def entry_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days from each bill's date to its entry time, to four decimal places."""
    delay = ticks_as_days(gap_ticks(col("update_time"), col("bill_date")))
    return read_table(spark, folder, "raw_bills").select("file", delay.alias("days"))


def date_plausibility(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each bill's date is close enough to the run time to be published."""
    is_plausible = within_years(
        col("bill_date"), RUN_TIME, DEFAULT_RULES.plausible_years
    )
    return read_table(spark, folder, "raw_bills").select(
        "file",
        "bill_date",
        audit_timestamp(RUN_TIME).alias("run_time"),
        is_plausible.alias("plausible"),
    )
