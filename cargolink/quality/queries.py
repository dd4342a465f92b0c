"""Data quality checks, worklists and audits as queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cargolink.plans.matching import MatchCascade
from cargolink.plans.reconciliation import Reconciliation
from cargolink.quality import audits, profiling, worklists
from cargolink.sources.inputs import Inputs
from cargolink.sources.scratch import stage


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all input schemas and profile nulls and duplicates for each column."""
    return profiling.profile_inputs(Inputs.from_folder(spark, folder))


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys with no matching ship, site, port or bill."""
    return profiling.find_broken_references(Inputs.from_folder(spark, folder))


def unresolved_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find ship, cargo, company and port names on bills that have no lookup match."""
    return worklists.find_unresolved_names(Inputs.from_folder(spark, folder))


def ambiguous_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Find aliases that map to multiple values and count the affected bills."""
    return worklists.find_ambiguous_aliases(Inputs.from_folder(spark, folder))


def suggest_vessel_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest matching ships for each misspelt ship name."""
    return worklists.suggest_vessel_matches(Inputs.from_folder(spark, folder))


def approx_company_alias_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each unresolved company name against the known company aliases."""
    return worklists.suggest_company_aliases(Inputs.from_folder(spark, folder))


def quantity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find bills whose barrels and tonnes are inconsistent with the grade's conversion factor."""
    return worklists.find_quantity_conflicts(Inputs.from_folder(spark, folder))


def departure_band_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the trade-off between unmatched and ambiguous bills across departure band widths."""
    run = Reconciliation.from_folder(spark, folder).prepare("bills", "departures")
    return audits.compute_band_sensitivity(run.bills, run.departures)


def override_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each manual departure confirms or changes the tracked one, or fills a gap."""
    run = Reconciliation.from_folder(spark, folder)
    return audits.override_audit(stage(run.last_departures()), run.inputs.overrides)


def matcher_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the date band and place cascade matches for each file."""
    run = Reconciliation.from_folder(spark, folder)
    return audits.matcher_agreement(
        run.last_departures(), MatchCascade(run.candidates()).matches()
    )


def suggest_bill_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a date for each bill whose date matches no departure."""
    run = Reconciliation.from_folder(spark, folder).prepare("bills", "departures")
    return audits.suggest_bill_dates(run.bills, run.departures)


def departures_without_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Find loadings at domestic terminals with no bill dated within the departure band."""
    run = Reconciliation.from_folder(spark, folder).prepare("bills", "departures")
    return audits.find_departures_without_bills(run.bills, run.departures)
