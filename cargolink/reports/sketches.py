"""Approximate aggregations using sketches whose size is fixed regardless of data volume."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    to_json,
)

from cargolink.functions.time import elapsed, month_start

# 2**14 HyperLogLog registers give a standard error of 0.8% in the distinct ship count.
SHIP_SKETCH_BITS = 14

# The relative rank error of each site's quantiles is at most 1 / accuracy.
STAY_SKETCH_ACCURACY = 2000
STAY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def estimate_ships_per_site(calls: DataFrame) -> DataFrame:
    """Count calls and estimate distinct ships per site and month; a null month means all time.

    The calls are scanned once; the all-time estimate is the union of the monthly sketches.
    """
    monthly_sketches = (
        calls.dropna(subset=["vessel", "poi", "date_arrive"])
        .groupBy("poi", month_start(col("date_arrive")).alias("month"))
        .agg(
            count("*").alias("calls"),
            hll_sketch_agg("vessel", SHIP_SKETCH_BITS).alias("seen"),
        )
    )
    return (
        monthly_sketches.withColumn("call_month", explode(array("month", lit(None))))
        .groupBy("poi", "call_month")
        .agg(
            F.sum("calls").alias("calls"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("ships"),
        )
    )


def estimate_stay_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of stay duration in hours for each site."""
    stay_hours = elapsed(col("date_arrive"), col("date_depart"), timedelta(hours=1))
    quantiles = percentile_approx(
        stay_hours, list(STAY_QUANTILES.values()), STAY_SKETCH_ACCURACY
    )
    return (
        calls.where(isnotnull("poi") & (col("date_arrive") <= col("date_depart")))
        .groupBy("poi")
        .agg(
            count("*").alias("calls"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(STAY_QUANTILES)
            ),
        )
    )


def find_frequent_trade_pairs(
    bills: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find shipper-consignee pairs on at least ``min_support`` of the bills that name both.

    There are no false negatives, and no pair below half that support is returned. Counts come
    from a frequent-items sketch that overcounts by less than a quarter of ``min_support``.
    """
    pair_json = to_json(array("shipper", "consignee"))
    top_k = lit(ceil(2 / min_support))
    max_items_tracked = lit(ceil(16 / min_support))
    top_pairs = call_function("approx_top_k", pair_json, top_k, max_items_tracked)
    pair_counts = (
        bills.where((col("shipper") != "") & (col("consignee") != ""))
        .agg(top_pairs.alias("leaders"), count("*").alias("total"))
        .select(inline("leaders"), "total")
    )
    pair = from_json("item", "array<string>")
    return pair_counts.where(col("count") >= 0.75 * min_support * col("total")).select(
        pair[0].alias("shipper"),
        pair[1].alias("consignee"),
        col("count").alias("bills"),
    )
