"""Expose each reconciliation step as a query over a folder of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cargolink.operators.joins import salted_join
from cargolink.plans import bills, candidates, cargo, matching, movements, ships
from cargolink.plans.reconciliation import Reconciliation
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.inputs import BILL_TABLES, MOVEMENT_TABLES, Inputs, read_table

# Default run time for these queries, fixed so that their results are reproducible.
RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def clean_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encounters, excluding those between an LPG carrier and a non-LPG ship."""
    return movements.clean_encounters(Inputs.from_folder(spark, folder))


def corroborate_lightering(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct port calls, excluding unconfirmed calls at watched lightering zones."""
    return movements.corroborate_lightering(Inputs.from_folder(spark, folder))


def filter_lpg_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw port calls, excluding those by LPG carriers at non-LPG sites."""
    inputs = Inputs.from_folder(spark, folder)
    return movements.filter_lpg_calls(inputs.port_calls, inputs)


def clean_port_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the port calls after all cleaning steps."""
    return movements.clean_port_calls(Inputs.from_folder(spark, folder))


def loading_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calls at domestic terminals where the ship's draught did not decrease."""
    return movements.loading_departures(
        Inputs.from_folder(spark, folder).check(*MOVEMENT_TABLES)
    )


def foreign_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calls at cargo-handling sites outside the home country."""
    return movements.foreign_arrivals(
        Inputs.from_folder(spark, folder).check(*MOVEMENT_TABLES)
    )


def current_ship_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current IMO number for each tanker name."""
    return ships.current_ship_names(read_table(spark, folder, "filings"))


def resolve_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each bill's ship from a manual override, falling back to the name on the bill."""
    return ships.resolve_vessels(Inputs.from_folder(spark, folder))


def crude_factors(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute barrels per tonne for each crude, using the formula in ``rules``."""
    return cargo.compute_crude_factors(
        read_table(spark, folder, "cargo_catalog"), rules
    )


def grade_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Map each cargo name variant to its grade code and barrels per tonne."""
    return cargo.build_grade_dictionary(Inputs.from_folder(spark, folder))


def impute_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's grade code and its quantity in both barrels and tonnes."""
    return cargo.impute_quantities(Inputs.from_folder(spark, folder))


def resolve_parties_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each bill's companies and locations to codes."""
    return bills.resolve_parties_ports(Inputs.from_folder(spark, folder))


def normalize_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalised bills, with IMO number, codes and both quantities."""
    return bills.normalize_bills(Inputs.from_folder(spark, folder).check(*BILL_TABLES))


def classify_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalised bills with their report class and commodity class."""
    inputs = Inputs.from_folder(spark, folder).check(*BILL_TABLES)
    return cargo.classify_commodity(bills.normalize_bills(inputs), inputs.cargo_catalog)


def last_departure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's latest loading departure within four days of the bill date."""
    return Reconciliation.from_folder(spark, folder).last_departures()


def override_departure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's departure after applying manual site and time overrides."""
    return Reconciliation.from_folder(spark, folder).corrected_departures()


def first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time of the first foreign arrival after each bill's departure."""
    return Reconciliation.from_folder(spark, folder).first_arrivals().distinct()


def override_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's arrival site and time after applying manual overrides."""
    bills, _, arrivals = Reconciliation.from_folder(spark, folder).parts()
    bill_arrivals = salted_join(
        bills.select("imo", "file").distinct(), arrivals, "file", "left"
    )
    return bill_arrivals.select("imo", *arrivals.columns)


def assemble_shipments(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each bill with its ship and the site and time of its departure and foreign arrival."""
    return Reconciliation.from_folder(spark, folder).snapshot(run_time)


def manual_fallback_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manual departures for bills whose ship has no tracked departures."""
    return candidates.manual_fallback_departures(_candidates(spark, folder))


def open_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each billed ship's candidate departures, or the manual ones if it has none."""
    return candidates.with_bill_join_keys(
        candidates.get_candidate_departures(_candidates(spark, folder))
    )


def capable_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate departures from sites that handle a bill's commodity."""
    return candidates.with_bill_join_keys(
        candidates.get_compatible_departures(_candidates(spark, folder))
    )


def departure_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Count each bill's candidate departures, and those compatible with its commodity."""
    return candidates.count_departure_candidates(_candidates(spark, folder))


def nearest_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's nearest-in-time compatible departure in the declared city."""
    return matching.nearest_by_city(_candidates(spark, folder))


def nearest_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's nearest-in-time compatible departure at the declared customs port."""
    return matching.match_nearest_by_port(_candidates(spark, folder))


def nearest_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's nearest-in-time compatible departure in the declared port's state."""
    return matching.match_nearest_by_state(_candidates(spark, folder))


def nearest_anywhere(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bill's nearest-in-time departure, regardless of location or commodity."""
    return matching.match_nearest_anywhere(_candidates(spark, folder))


def match_cascade(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match refined products to their most plausible departure by city, then port, then state.

    The commodity classes, the three day limits and the loading condition come from ``rules``.
    """
    return matching.MatchCascade(_candidates(spark, folder, rules), rules).matches()


def strict_match_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cascade using only departures where the draught increased."""
    return match_cascade(spark, folder, Rules(strict_loading=True))


def unmatched_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bills that no cascade tier accepts, largest time gap first."""
    return matching.MatchCascade(_candidates(spark, folder)).unmatched()


def missed_port_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid customs-port matches that are skipped because the bill has no city match."""
    return matching.find_missed_port_matches(_candidates(spark, folder))


def _candidates(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> candidates.Candidates:
    return Reconciliation.from_folder(spark, folder, rules).candidates()
