"""Cross-table diagnostic queries: lookups, membership tests and temporal joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cargolink.functions.text import normalize_lookup_key
from cargolink.operators import temporal
from cargolink.operators.joins import (
    resolve_aliases,
    apply_overrides,
    salted_join,
    with_membership_flag,
)
from cargolink.plans.movements import get_lpg_vessels
from cargolink.plans.reconciliation import Reconciliation
from cargolink.plans.ships import current_ship_names
from cargolink.plans.voyages import ARRIVAL_KEY, DEPARTURE_KEY
from cargolink.rules import DEFAULT_RULES, LIGHTERING_ZONE, LPG_COMMODITY
from cargolink.sources.inputs import Inputs, filter_by_kind


def countries_called(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw port calls by known ships at known ports, with the IMO number and country."""
    inputs = Inputs.from_folder(spark, folder)
    return (
        salted_join(inputs.port_calls, inputs.vessels, "vessel")
        .join(inputs.sites, "poi")
        .join(inputs.ports, col("code") == col("port"))
        .select("imo", "date_arrive", "port_name", "country")
    )


def tracked_ship_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tracking ID with its ship's register entries, or nulls if there are none."""
    inputs = Inputs.from_folder(spark, folder)
    joined = salted_join(inputs.vessels, inputs.tankers, "imo", "left")
    return joined.select("vessel", "imo", "ship_type", "status")


def calls_with_zone_port(spark: SparkSession, folder: str) -> DataFrame:
    """Return all port calls, adding the parent port for calls in a lightering zone."""
    inputs = Inputs.from_folder(spark, folder)
    calls, sites = inputs.port_calls, inputs.sites
    in_zone = (calls.poi == sites.poi) & (sites.site_type == LIGHTERING_ZONE)
    return calls.join(sites, in_zone, "left").select(
        "vessel", calls.poi, "date_arrive", "port"
    )


def trading_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's raw shipper and consignee with all matching company codes."""
    inputs = Inputs.from_folder(spark, folder)
    company_aliases = filter_by_kind(inputs.aliases, "company")
    bills = inputs.raw_bills.select("file", "shipper", "consignee")
    for party in ("shipper", "consignee"):
        bills = resolve_aliases(
            bills, party, company_aliases, {f"{party}_code": "code"}
        )
    return bills


def gas_carrier_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw port calls made by gas carriers."""
    inputs = Inputs.from_folder(spark, folder)
    return salted_join(
        inputs.port_calls, get_lpg_vessels(inputs), "vessel", "left_semi"
    )


def cargo_site_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw port calls at sites listed for any commodity."""
    inputs = Inputs.from_folder(spark, folder)
    calls = inputs.port_calls
    return calls.join(inputs.site_commodities, "poi", "left_semi").select(calls.columns)


def gasless_site_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw port calls at non-gas sites; like ``NOT IN``, empty if a gas site ID is null."""
    inputs = Inputs.from_folder(spark, folder)
    gas_sites = inputs.site_commodities.where(col("cmdty") == LPG_COMMODITY).select(
        "poi"
    )
    flagged = with_membership_flag(inputs.port_calls, "poi", gas_sites, "gas_site")
    return flagged.where(~col("gas_site")).select(inputs.port_calls.columns)


def corrected_ship_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw bill's IMO number as filed and after manual overrides."""
    inputs = Inputs.from_folder(spark, folder)
    bills = inputs.raw_bills.select(
        "file", normalize_lookup_key("vessel").alias("ship_name")
    )
    bills_with_imo = salted_join(
        bills, current_ship_names(inputs.filings), "ship_name", "left"
    )
    imo_overrides = filter_by_kind(inputs.overrides, "imo").select("file", "imo")
    imo_numbers = bills_with_imo.select("file", col("imo").alias("filed_imo"), "imo")
    return apply_overrides(imo_numbers, imo_overrides, "file")


def calls_with_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw port calls within an hour of an encounter's start, matching on ``vessel1``."""
    inputs = Inputs.from_folder(spark, folder)
    margin = lit(DEFAULT_RULES.encounter_margin)
    start = col("date_arrive") - margin
    end = col("date_depart") + margin
    encounters = inputs.encounters.withColumnRenamed("vessel1", "vessel")
    return temporal.filter_spans_with_event(
        inputs.port_calls, encounters, ["vessel"], start, end, "date_start"
    )


def departures_around_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join each filing to its ship's latest departures in the band around the filing date."""
    run = Reconciliation.from_folder(spark, folder)
    filings = run.inputs.filings.select("imo", "filing_date")
    departures = run.departures.select("imo", *DEPARTURE_KEY)
    with_departure_time = temporal.with_latest_in_band(
        filings,
        departures,
        ["imo"],
        "filing_date",
        "date_depart",
        run.rules.departure_band_days,
    )
    joined = salted_join(
        with_departure_time, departures, ["imo", "date_depart"], "left"
    )
    return joined.select("imo", "filing_date", *DEPARTURE_KEY)


def departures_nearest_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-join each filing to its ship's nearest departures, adding the gap in days."""
    run = Reconciliation.from_folder(spark, folder)
    filings = run.inputs.filings.select("imo", "filing_date")
    departures = run.departures.select("imo", *DEPARTURE_KEY)
    return temporal.nearest_join(
        filings, departures, ["imo"], "filing_date", "date_depart"
    )


def arrivals_after_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join each loading departure to the ship's next foreign arrivals."""
    run = Reconciliation.from_folder(spark, folder).prepare("departures", "arrivals")
    departures = run.departures.select("imo", *DEPARTURE_KEY)
    arrivals = run.arrivals.select("imo", *ARRIVAL_KEY)
    legs = temporal.asof_forward_join(
        departures, arrivals, ["imo"], "date_depart", "date_arrive"
    )
    return legs.select("imo", *DEPARTURE_KEY, *ARRIVAL_KEY)
