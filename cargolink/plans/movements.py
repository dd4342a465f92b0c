"""Clean the tracked vessel movements and extract departures and arrivals from them.

Tracking records a port call whenever a ship stays in one place, and an encounter whenever two
ships come close. These steps filter out the records in which no cargo could have been transferred.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit

from cargolink.operators.joins import (
    delete_where,
    dimension_join,
    salted_join,
    with_membership_flag,
)
from cargolink.operators.sieve import sparse_distinct
from cargolink.operators.temporal import filter_spans_with_event
from cargolink.rules import (
    DEFAULT_RULES,
    IN_SERVICE,
    INLAND_TANKER,
    LIGHTERING_ZONE,
    LPG_COMMODITY,
    LPG_SHIP_PATTERN,
    Rules,
)
from cargolink.sources.inputs import Inputs
from cargolink.sources.scratch import stage, stage_compact


def get_registered_vessels(inputs: Inputs, condition: Column) -> DataFrame:
    """Return the tracking IDs of ships with a registry entry that satisfies ``condition``."""
    ships = inputs.tankers.where(condition).select("imo")
    return inputs.vessels.join(ships, "imo", "left_semi").select("vessel")


def get_lpg_vessels(inputs: Inputs) -> DataFrame:
    """Return the tracking IDs of LPG carriers."""
    return get_registered_vessels(inputs, col("ship_type").ilike(LPG_SHIP_PATTERN))


def get_seagoing_vessels(inputs: Inputs) -> DataFrame:
    """Return the tracking IDs of tankers that can take part in an offshore transfer."""
    in_service = coalesce("status", lit(IN_SERVICE)) == IN_SERVICE
    return get_registered_vessels(
        inputs, in_service & (col("ship_type") != INLAND_TANKER)
    )


def clean_encounters(inputs: Inputs) -> DataFrame:
    """Drop encounters known to be between an LPG carrier and a non-LPG ship."""
    lpg_vessels = get_lpg_vessels(inputs)
    flagged = with_membership_flag(inputs.encounters, "vessel1", lpg_vessels, "lpg1")
    flagged = with_membership_flag(flagged, "vessel2", lpg_vessels, "lpg2")
    return delete_where(flagged, col("lpg1") != col("lpg2")).select(
        *inputs.encounters.columns
    )


def watched_zones(sites: DataFrame, rules: Rules = DEFAULT_RULES) -> list[int]:
    """Collect the few site IDs in ``rules.watched_zones`` registered as lightering zones."""
    zones = sites.where(col("site_type") == LIGHTERING_ZONE)
    watched = zones.where(col("poi").isin(*rules.watched_zones))
    return sorted(watched.agg(collect_set("poi")).first()[0])


def get_transfer_encounters(inputs: Inputs) -> DataFrame:
    """Return ``vessel`` and ``date_start`` for encounters that can confirm a lightering call."""
    seagoing_vessels = get_seagoing_vessels(inputs).toDF("vessel2")
    encounters = salted_join(
        clean_encounters(inputs), seagoing_vessels, "vessel2", "left_semi"
    )
    return encounters.select(col("vessel1").alias("vessel"), "date_start")


def filter_confirmed_calls(
    calls: DataFrame, encounters: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep calls during which the ship began an encounter, allowing the margin on either side."""
    margin = lit(rules.encounter_margin)
    start = col("date_arrive") - margin
    end = col("date_depart") + margin
    return filter_spans_with_event(
        calls, encounters, ["vessel"], start, end, "date_start"
    )


def corroborate_lightering(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate port calls and drop those at a watched zone with no confirming encounter.

    Ships also wait in these zones, so a call alone doesn't show that cargo was transferred.
    """
    calls = inputs.port_calls
    zone_ids = watched_zones(inputs.sites, rules)
    if not zone_ids:
        return sparse_distinct(calls)
    is_watched = col("poi").isin(zone_ids)
    confirmed = filter_confirmed_calls(
        calls.where(is_watched), stage(get_transfer_encounters(inputs)), rules
    )
    return sparse_distinct(calls.where(~is_watched)).unionByName(confirmed.distinct())


def filter_lpg_calls(calls: DataFrame, inputs: Inputs) -> DataFrame:
    """Drop calls by LPG carriers at sites known not to handle LPG."""
    flagged = with_membership_flag(calls, "vessel", get_lpg_vessels(inputs), "lpg_ship")
    return delete_where(
        _with_lpg_site(flagged, inputs), _is_lpg_site_mismatch()
    ).select(*calls.columns)


def clean_port_calls(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop duplicate port calls, unconfirmed lightering and LPG carrier calls at non-LPG sites."""
    return filter_lpg_calls(corroborate_lightering(inputs, rules), inputs)


def loading_departures(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the cleaned calls at domestic terminals where the ship's draught did not decrease.

    A call appears once for each combination of its rows in ``vessels``, ``sites`` and ``ports``.
    """
    draught_increased = col("draught_depart") > col("draught_arrive")
    is_loading = (
        draught_increased
        if rules.strict_loading
        else col("draught_depart") >= col("draught_arrive")
    )
    is_terminal = (col("site_type") != LIGHTERING_ZONE) & (col("cmdty") != "")
    calls = inputs.port_calls.where(is_loading)
    sites = inputs.sites.where(is_terminal)
    ports = inputs.ports.where(col("country") == rules.home_country)
    return _clean_and_enrich_calls(calls, sites, ports, inputs, rules).select(
        "imo",
        "vessel",
        col("poi").alias("poi_depart"),
        "date_depart",
        col("port").alias("port_code"),
        "port_name",
        "lo_city_code",
        "lo_country_code",
        "draught_arrive",
        "draught_depart",
        draught_increased.alias("draught_rose"),
    )


def compute_draught_rises(departures: DataFrame) -> DataFrame:
    """Return the maximum ``draught_rise`` per departure, excluding rows with a null key."""
    group_keys = ["imo", "poi_depart", "date_depart"]
    max_rise = F.max(col("draught_depart") - col("draught_arrive"))
    return (
        departures.dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(max_rise.alias("draught_rise"))
    )


def get_foreign_calls(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the cleaned calls at foreign cargo-handling sites, joined to ship, site and port."""
    sites = inputs.sites.join(inputs.site_commodities, "poi", "left_semi")
    ports = inputs.ports.where(col("country") != rules.home_country)
    return _clean_and_enrich_calls(inputs.port_calls, sites, ports, inputs, rules)


def foreign_arrivals(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ship, site and arrival time of each foreign call.

    ``pc_eligible`` flags the sites that are known not to be lightering zones.
    """
    return get_foreign_calls(inputs, rules).select(
        "imo",
        col("poi").alias("poi_arrive"),
        "date_arrive",
        (col("site_type") != LIGHTERING_ZONE).eqNullSafe(True).alias("pc_eligible"),
    )


def _clean_and_enrich_calls(
    calls: DataFrame, sites: DataFrame, ports: DataFrame, inputs: Inputs, rules: Rules
) -> DataFrame:
    """Clean the ``calls`` at the given sites and ports, and join them to ship, site and port.

    Each call is cleaned independently, so calls elsewhere are filtered out before any shuffle.
    Cleaning still uses every registry row of the remaining sites, since another row may mark a
    site as a watched zone. If there are no watched zones, the encounters need not be read at all.
    """
    ports = ports.withColumnRenamed("code", "port")
    sites = sites.join(ports, "port", "left_semi")
    filtered_inputs = inputs.replace(
        port_calls=calls.join(sites, "poi", "left_semi"),
        sites=inputs.sites.join(sites, "poi", "left_semi"),
    )
    # Add the LPG flags to the ship and site dimensions so the calls are joined to each only once.
    ships = with_membership_flag(
        inputs.vessels, "vessel", get_lpg_vessels(inputs), "lpg_ship"
    )
    locations = _with_lpg_site(sites, inputs).join(ports, "port")
    ship_calls = dimension_join(
        corroborate_lightering(filtered_inputs, rules), stage_compact(ships), "vessel"
    )
    return delete_where(ship_calls.join(locations, "poi"), _is_lpg_site_mismatch())


def _with_lpg_site(df: DataFrame, inputs: Inputs) -> DataFrame:
    lpg_sites = inputs.site_commodities.where(col("cmdty") == LPG_COMMODITY).select(
        "poi"
    )
    return with_membership_flag(df, "poi", lpg_sites, "lpg_site")


def _is_lpg_site_mismatch() -> Column:
    return col("lpg_ship") & ~col("lpg_site")
