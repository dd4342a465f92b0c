"""Allocate cargo to discharge sites, since ships often unload only part at the first arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from cargolink.operators.groups import detect_hot_keys
from cargolink.operators.joins import salted_join
from cargolink.operators.running import RunningAggregate
from cargolink.operators.temporal import asof_aggregate
from cargolink.sources.scratch import stage


def extract_discharges(foreign_calls: DataFrame) -> DataFrame:
    """Return the largest positive ``draught_fall`` for each ship, site and arrival time."""
    draught_fall = col("draught_arrive") - col("draught_depart")
    discharges = (
        foreign_calls.where(draught_fall > 0)
        .groupBy("imo", "poi", "date_arrive")
        .agg(F.max(draught_fall))
    )
    return discharges.toDF(
        "imo", "poi_discharge", "date_discharge", "draught_fall"
    ).dropna()


def allocate_discharges(
    shipments: DataFrame, discharges: DataFrame, departures: DataFrame
) -> DataFrame:
    """Allocate each shipment's barrels to its discharges in proportion to the fall in draught.

    Discharges count from the shipment's arrival until its ship's next loaded domestic departure.
    A shipment with no discharges keeps all its barrels in one row with a null site.
    """
    hot_keys = detect_hot_keys(["imo"], shipments, discharges, departures)

    def with_leg(df: DataFrame, time_column: str) -> DataFrame:
        """Add a ``leg`` join key from the next loading, so only rows on the same leg are joined."""
        aggregates = {"reloaded": RunningAggregate(F.min, "date_depart", ">")}
        with_next_loading = asof_aggregate(
            df,
            departures,
            ["imo"],
            col(time_column),
            col("date_depart"),
            aggregates,
            hot_keys,
        )
        return with_next_loading.withColumn("leg", struct("reloaded")).drop("reloaded")

    arrival_key = ["imo", "date_arrive"]
    arrivals = with_leg(
        shipments.select(arrival_key).dropna().distinct(), "date_arrive"
    )
    leg_matches = salted_join(
        arrivals, with_leg(discharges, "date_discharge"), ["imo", "leg"]
    )
    matched_discharges = stage(
        leg_matches.where(col("date_discharge") >= col("date_arrive"))
    )
    totals = matched_discharges.groupBy(arrival_key).agg(
        F.sum("draught_fall").alias("total_fall")
    )
    with_discharges = salted_join(
        shipments,
        salted_join(matched_discharges, totals, arrival_key),
        arrival_key,
        "left",
    )
    share = coalesce(col("draught_fall").cast("double") / col("total_fall"), lit(1.0))
    return with_discharges.select(
        "file",
        *discharges.columns,
        share.alias("cargo_share"),
        (col("bbls") * share).alias("allocated_bbls"),
    )
