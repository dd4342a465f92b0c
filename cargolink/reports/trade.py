"""Reports on routed shipments: volumes, exporters, destinations and transit times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    lead,
    lit,
    rank,
    sequence,
    struct,
    try_divide,
    year,
    zeroifnull,
)

from cargolink.functions.time import MICROSECOND, month_start
from cargolink.operators.running import RunningAggregate, with_running_aggregates
from cargolink.sources.scratch import stage

LANE_KEY = ["load_port", "arrive_port"]
LANE_QUANTILES = {"median_days": 0.5, "p90_days": 0.9}


def monthly_export_volumes(routes: DataFrame) -> DataFrame:
    """Roll up export volumes by month, commodity class and arrival country.

    ``key_count`` is the number of keys a row is grouped by, which distinguishes a subtotal from a
    group whose commodity class or country is null.
    """
    keys = ["bill_month", "cmdty", "arrive_country"]
    return (
        routes.withColumn("bill_month", month_start(col("bill_date")))
        .rollup(*keys)
        .agg(
            (len(keys) - bit_count(grouping_id())).alias("key_count"),
            count("*").alias("shipments"),
            count_distinct("imo").alias("ships"),
            F.sum("bbls").alias("bbls"),
            F.sum("weight_mt").alias("weight_mt"),
        )
        .select("key_count", *keys, "shipments", "ships", "bbls", "weight_mt")
    )


def top_shippers(routes: DataFrame, places: int = 10) -> DataFrame:
    """Return the top exporters by barrels per year and commodity class, with their market share."""
    market_key = ["bill_year", "cmdty"]
    shipper_totals = (
        routes.where(isnotnull("cmdty") & (col("shipper") != ""))
        .groupBy(year("bill_date").alias("bill_year"), "cmdty", "shipper")
        .agg(count("*").alias("shipments"), F.sum("bbls").alias("bbls"))
    )
    # Partition size is bounded by the company codes in the aliases, regardless of shipment count.
    market_window = Window.partitionBy(market_key)
    return shipper_totals.withColumns(
        {
            "shipper_rank": rank().over(market_window.orderBy(desc("bbls"))),
            "market_share": try_divide("bbls", F.sum("bbls").over(market_window)),
        }
    ).where(col("shipper_rank") <= places)


def destination_mismatches(routes: DataFrame) -> DataFrame:
    """Break down the shipments for each declared destination by actual arrival country."""
    declared_country = col("dis_country_decl")
    actual_country = col("arrive_country")
    pair_totals = (
        routes.where((declared_country != "") & actual_country.isNotNull())
        .groupBy(
            declared_country,
            actual_country,
            (declared_country != actual_country).alias("diverted"),
        )
        .agg(count("*").alias("shipments"), F.sum("bbls").alias("bbls"))
    )
    declared_total = F.sum("shipments").over(Window.partitionBy(declared_country))
    return pair_totals.withColumn("declared_share", col("shipments") / declared_total)


def lane_transit_times(routes: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile transit time for each port pair.

    The quantiles are exact, but unlike Spark's ``percentile`` they don't collect a lane's values
    in one task: a running count ranks the values, and each quantile is linearly interpolated.
    """
    duration_counts = stage(
        routes.dropna(subset=LANE_KEY)
        .where(col("transit_days") > 0)
        .groupBy(*LANE_KEY, "transit_days")
        .agg(count_distinct("imo", "date_depart", "date_arrive").alias("voyages"))
    )
    aggregates = {
        "faster": RunningAggregate(F.sum, "voyages", "<"),
        "slower": RunningAggregate(F.sum, "voyages", ">"),
    }
    hour_bucket = floor(col("transit_days") * 24)
    ranked = with_running_aggregates(
        duration_counts, LANE_KEY, "transit_days", aggregates, slice_of=hour_bucket
    )
    first_rank = zeroifnull("faster")
    last_rank = first_rank + col("voyages") - 1

    def interpolate_quantile(fraction: float) -> Column:
        target_rank = fraction * (last_rank + zeroifnull("slower"))
        distance = greatest(first_rank - target_rank, target_rank - last_rank, lit(0))
        return F.sum(greatest(1 - distance, lit(0)) * col("transit_days"))

    return ranked.groupBy(LANE_KEY).agg(
        F.sum("voyages").alias("voyages"),
        (F.sum(col("voyages") * col("transit_days")) / F.sum("voyages")).alias(
            "mean_days"
        ),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in LANE_QUANTILES.items()
        ),
    )


def cargo_on_water(routes: DataFrame) -> DataFrame:
    """Total the shipments, ships and barrels at sea at the start of each day, by commodity class.

    Totals are running sums of +1 departure and -1 arrival events, so the aggregation cost is
    independent of voyage length. Each window partition has at most one row per day.
    """
    intervals = routes.select(
        "cmdty",
        "imo",
        "bbls",
        _ceil_to_day("date_depart").alias("first_day"),
        _ceil_to_day("date_arrive").alias("end_day"),
    ).where(col("first_day") < col("end_day"))
    boundary_events = (
        struct(col(day_column).alias("day"), lit(sign).alias("sign"))
        for day_column, sign in (("first_day", 1), ("end_day", -1))
    )
    deltas_per_ship = (
        intervals.select("*", inline(array(*boundary_events)))
        .groupBy("cmdty", "imo", "day")
        .agg(
            F.sum("sign").alias("shipments"),
            F.sum(col("sign") * col("bbls")).alias("bbls"),
        )
    )
    active_shipments = F.sum("shipments").over(
        Window.partitionBy("cmdty", "imo").orderBy("day")
    )
    ship_count_delta = (active_shipments > 0).cast("int") - (
        active_shipments - col("shipments") > 0
    ).cast("int")

    metrics = ["shipments", "ships", "bbls"]
    commodity_window = Window.partitionBy("cmdty").orderBy("day")
    return (
        deltas_per_ship.withColumn("ships", ship_count_delta)
        .groupBy("cmdty", "day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumns({name: F.sum(name).over(commodity_window) for name in metrics})
        .withColumn("until", date_sub(lead("day").over(commodity_window), 1))
        .where(col("shipments") > 0)
        .select(explode(sequence("day", "until")).alias("sea_day"), "cmdty", *metrics)
    )


def _ceil_to_day(time_column: str) -> Column:
    """Round a timestamp up to the first date that starts at or after it."""
    return date_add((col(time_column) - lit(MICROSECOND)).cast("date"), 1)
