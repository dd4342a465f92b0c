"""Graph analyses of ships connected by shared transponders or ship-to-ship transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from cargolink.fleet.tracks import symmetrize_encounters
from cargolink.functions.time import month_start
from cargolink.operators.graph import connected_components
from cargolink.operators.joins import salted_join
from cargolink.operators.reach import earliest_reach
from cargolink.sources.scratch import stage


def build_ship_identity_groups(vessels: DataFrame) -> DataFrame:
    """Assign each (tracking ID, IMO number) pair to its connected component.

    In a component with several IMO numbers, one ship's port calls are attributed to another.
    """
    edges = vessels.dropna().distinct()
    # IMO nodes sort before tracking IDs, so a component's minimum node is its lowest IMO number.
    ship_node = _build_node("imo", is_tracker=False)
    tracker_node = _build_node("vessel", is_tracker=True)
    components = connected_components(
        edges.select(ship_node.alias("ship"), tracker_node.alias("tracker"))
    )
    components = components.select("node.*", col("component.id").alias("group_imo"))
    group_sizes = components.groupBy("group_imo").agg(
        count_if("is_tracker").alias("group_vessels"),
        count_if(~col("is_tracker")).alias("group_imos"),
    )
    ship_groups = components.where(~col("is_tracker")).select(
        col("id").alias("imo"), "group_imo"
    )
    return salted_join(
        salted_join(edges, ship_groups, "imo"), group_sizes, "group_imo"
    ).select("vessel", "imo", "group_imo", "group_vessels", "group_imos")


def build_transfer_networks(encounters: DataFrame) -> DataFrame:
    """Return the network, network size and partner count for each ship with an encounter."""
    edges = stage(
        symmetrize_encounters(encounters).select("vessel", "partner").distinct()
    )
    components = connected_components(edges).toDF("vessel", "network")
    network_sizes = components.groupBy("network").agg(count("*").alias("network_size"))
    partner_counts = edges.groupBy("vessel").agg(count("*").alias("partners"))
    return salted_join(
        components.join(partner_counts, "vessel"), network_sizes, "network"
    ).select("vessel", "network", "network_size", "partners")


def transfer_chain_reach(departures: DataFrame, encounters: DataFrame) -> DataFrame:
    """Find the ships that could hold cargo loaded in each month, and the earliest time they could.

    A ship holds cargo from its own first loading, or from an encounter with a ship holding cargo.
    """
    key_cols = ["cargo_month", "node"]
    first_loadings = stage(
        departures.select(month_start(col("date_depart")), "vessel", "date_depart")
        .toDF(*key_cols, "time")
        .dropna()
        .groupBy(key_cols)
        .agg(F.min("time").alias("time"))
    )
    edges = (
        symmetrize_encounters(encounters)
        .select(month_start(col("date_start")), "vessel", "partner", "date_start")
        .toDF(*key_cols, "other", "time")
        .dropna()
        .distinct()
    )
    reachable = earliest_reach(first_loadings, edges, ["cargo_month"])
    return reachable.join(
        first_loadings.withColumnRenamed("time", "own_departure"), key_cols, "left"
    ).toDF("cargo_month", "vessel", "holds_from", "own_departure")


def _build_node(id_col: str, is_tracker: bool) -> Column:
    return struct(lit(is_tracker).alias("is_tracker"), col(id_col).alias("id"))
