"""Query entry points that run the fleet analyses on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cargolink.fleet import filings, networks, tracks
from cargolink.operators.groups import detect_hot_keys
from cargolink.plans.movements import (
    clean_encounters,
    clean_port_calls,
    foreign_arrivals,
    loading_departures,
)
from cargolink.plans.queries import RUN_TIME
from cargolink.plans.reconciliation import Reconciliation
from cargolink.publishing.previews import preview_published_shipments
from cargolink.session import run_concurrently
from cargolink.sources.inputs import MOVEMENT_TABLES, Inputs, read_table
from cargolink.sources.scratch import stage, stage_compact


def ship_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names each ship has filed under, with their validity periods."""
    return filings.build_ship_name_history(read_table(spark, folder, "filings"))


def resolve_vessels_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each bill's ship by its filed name as of the bill date."""
    inputs = Inputs.from_folder(spark, folder)
    return filings.resolve_vessels_as_of(inputs.raw_bills, inputs.filings)


def nearest_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customs filing nearest in time to each tracked departure."""
    inputs = Inputs.from_folder(spark, folder).check("filings", *MOVEMENT_TABLES)
    return filings.find_nearest_filings(
        stage(loading_departures(inputs)), inputs.filings
    )


def merged_port_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned port calls into continuous stays."""
    inputs = Inputs.from_folder(spark, folder)
    is_hot_key = detect_hot_keys(["vessel"], inputs.port_calls)
    return tracks.merge_port_stays(clean_port_calls(inputs), busy_vessels=is_hot_key)


def shared_transponders(spark: SparkSession, folder: str) -> DataFrame:
    """Return tracking IDs reported at two sites at once, a sign that several ships share them."""
    return tracks.find_shared_transponders(
        tracks.flag_overlapping_stays(stage(merged_port_stays(spark, folder)))
    )


def flag_shared_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Flag published shipments whose voyage may be unreliable due to a shared tracking ID."""
    run = Reconciliation.from_folder(spark, folder)
    shipments, stays = run_concurrently(
        spark,
        lambda: preview_published_shipments(run, RUN_TIME),
        lambda: tracks.flag_overlapping_stays(
            stage_compact(merged_port_stays(spark, folder))
        ),
    )
    return tracks.flag_shared_voyages(shipments, stays, run.inputs.vessels)


def call_encounter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ship-to-ship encounters for each cleaned port call."""
    inputs = Inputs.from_folder(spark, folder)
    return tracks.count_call_encounters(
        stage(clean_port_calls(inputs)), clean_encounters(inputs)
    )


def voyage_foreign_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Match each foreign stop to the preceding loading departure."""
    inputs = Inputs.from_folder(spark, folder).check(*MOVEMENT_TABLES)
    departures, arrivals = run_concurrently(
        spark,
        lambda: stage(loading_departures(inputs)),
        lambda: stage(foreign_arrivals(inputs)),
    )
    return tracks.assign_foreign_stops_to_voyages(departures, arrivals)


def ship_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the tracking IDs and IMO numbers connected by shared or reused transponders."""
    return networks.build_ship_identity_groups(read_table(spark, folder, "vessels"))


def transfer_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the networks of ships connected by ship-to-ship encounters."""
    return networks.build_transfer_networks(
        clean_encounters(Inputs.from_folder(spark, folder))
    )


def transfer_chain_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ships each month's export cargo could have reached by transfers, and how soon."""
    inputs = Inputs.from_folder(spark, folder).check(*MOVEMENT_TABLES)
    return networks.transfer_chain_reach(
        loading_departures(inputs), clean_encounters(inputs)
    )
