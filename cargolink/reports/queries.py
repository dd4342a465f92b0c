"""Report queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cargolink.plans.movements import get_foreign_calls
from cargolink.plans.queries import RUN_TIME, clean_port_calls, normalize_bills
from cargolink.plans.reconciliation import Reconciliation
from cargolink.publishing.previews import preview_published_shipments
from cargolink.reports import companies, discharges, routes, sketches, trade
from cargolink.session import run_concurrently
from cargolink.sources.inputs import read_table
from cargolink.sources.scratch import stage


def routed_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return published shipments with all their columns, enriched with route details."""
    run = Reconciliation.from_folder(spark, folder)
    return routes.with_routes(preview_published_shipments(run, RUN_TIME), run.inputs)


def shipment_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return published shipments with ports, state, arrival country, commodity and transit time."""
    return routed_shipments(spark, folder).select(routes.ROUTE_COLUMNS)


def voyage_cargo(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published cargo totals and draught rise for each departure."""
    run = Reconciliation.from_folder(spark, folder)
    return routes.aggregate_voyage_cargo(
        preview_published_shipments(run, RUN_TIME), run.departures
    )


def allocate_discharges(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each published shipment's barrels to the foreign calls where draught decreased."""
    run = Reconciliation.from_folder(spark, folder)
    shipments, discharge_calls = run_concurrently(
        spark,
        lambda: preview_published_shipments(run, RUN_TIME),
        lambda: stage(discharges.extract_discharges(get_foreign_calls(run.inputs))),
    )
    return discharges.allocate_discharges(shipments, discharge_calls, run.departures)


def monthly_export_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate export volumes by month, commodity class and arrival country, with subtotals."""
    return trade.monthly_export_volumes(routed_shipments(spark, folder))


def top_shippers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten exporters by barrels for each year and commodity class."""
    return trade.top_shippers(routed_shipments(spark, folder))


def destination_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Compare declared destination countries with the actual countries of first arrival."""
    return trade.destination_mismatches(routed_shipments(spark, folder))


def lane_transit_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean, median and 90th percentile transit times between load and arrival ports."""
    return trade.lane_transit_times(routed_shipments(spark, folder))


def cargo_on_water(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals of exported cargo at sea by commodity class."""
    return trade.cargo_on_water(routed_shipments(spark, folder))


def unlisted_site_commodities(spark: SparkSession, folder: str) -> DataFrame:
    """Find sites that handled published cargo of a commodity class they are not listed for."""
    site_commodities = read_table(spark, folder, "site_commodities")
    return routes.find_unlisted_site_commodities(
        routed_shipments(spark, folder), site_commodities
    )


def company_top_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shipper with its ultimate parent company."""
    chains = companies.resolve_takeover_chains(read_table(spark, folder, "aliases"))
    return companies.company_top_parents(normalize_bills(spark, folder), chains)


def approx_ships_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct ships calling at each site, per month and overall."""
    return sketches.estimate_ships_per_site(clean_port_calls(spark, folder))


def approx_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of stay duration at each site."""
    return sketches.estimate_stay_quantiles(clean_port_calls(spark, folder))


def approx_frequent_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent shipper-consignee pairs with approximate bill counts."""
    return sketches.find_frequent_trade_pairs(normalize_bills(spark, folder))
