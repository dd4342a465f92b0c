"""Published shipments enriched with routes: the base table for the trade reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from cargolink.functions.time import elapsed
from cargolink.operators.joins import salted_join
from cargolink.plans.cargo import with_commodity
from cargolink.plans.movements import compute_draught_rises
from cargolink.plans.voyages import DEPARTURE_KEY
from cargolink.sources.inputs import Inputs
from cargolink.sources.scratch import stage

ROUTE_COLUMNS = [
    "file",
    "imo",
    "bill_date",
    "shipper",
    "dis_country_decl",
    "bbls",
    "weight_mt",
    "date_depart",
    "date_arrive",
    "load_port",
    "load_state",
    "arrive_port",
    "arrive_country",
    "cmdty",
    "transit_days",
]


def with_routes(shipments: DataFrame, inputs: Inputs) -> DataFrame:
    """Add load and arrival ports, load state, arrival country, commodity class and transit days.

    Each lookup is reduced to its minimum non-null, non-empty value per key, so duplicate or
    conflicting entries never cause join fan-out.
    """
    grades = inputs.cargo_catalog.select(col("code").alias("grade")).distinct()
    grade_commodities = with_commodity(grades, inputs.cargo_catalog)
    lookups = [
        _min_non_empty_by_key(inputs.sites, "poi", "port").toDF(
            "poi_depart", "load_port"
        ),
        _min_non_empty_by_key(inputs.ports, "code", "state").toDF(
            "load_port", "load_state"
        ),
        _min_non_empty_by_key(inputs.sites, "poi", "port", "lo_country_code").toDF(
            "poi_arrive", "arrive_port", "arrive_country"
        ),
        stage(_min_non_empty_by_key(grade_commodities, "grade", "cmdty")),
    ]
    for lookup in lookups:
        shipments = shipments.join(lookup, lookup.columns[0], "left")
    transit_days = elapsed(col("date_depart"), col("date_arrive"), timedelta(days=1))
    return shipments.withColumn("transit_days", transit_days)


def aggregate_voyage_cargo(shipments: DataFrame, departures: DataFrame) -> DataFrame:
    """Aggregate published cargo per departure and join the ship's draught rise."""
    voyage_key = ["imo", *DEPARTURE_KEY]
    totals = (
        shipments.dropna(subset=DEPARTURE_KEY)
        .groupBy(voyage_key)
        .agg(
            count("*").alias("shipments"),
            count_distinct(nullif("grade", lit(""))).alias("grades"),
            F.sum("bbls").alias("bbls"),
            F.sum("weight_mt").alias("weight_mt"),
        )
    )
    return salted_join(totals, compute_draught_rises(departures), voyage_key, "left")


def find_unlisted_site_commodities(
    routes: DataFrame, site_commodities: DataFrame
) -> DataFrame:
    """Find departure and arrival sites that handled a commodity class they are not listed for.

    The place cascade skips unlisted sites, so high-volume results are worth adding to the list.
    """
    endpoints = (
        struct(col(site_column).alias("poi"), lit(voyage_end).alias("voyage_end"))
        for voyage_end, site_column in (
            ("departure", "poi_depart"),
            ("arrival", "poi_arrive"),
        )
    )
    return (
        routes.select(inline(array(*endpoints)), "cmdty", "imo", "bbls")
        .dropna(subset=["poi", "cmdty"])
        .join(site_commodities, ["poi", "cmdty"], "left_anti")
        .groupBy("poi", "cmdty", "voyage_end")
        .agg(
            count("*").alias("shipments"),
            count_distinct("imo").alias("ships"),
            F.sum("bbls").alias("bbls"),
        )
    )


def _min_non_empty_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    non_empty = (when(col(name).cast("string") != "", col(name)) for name in columns)
    return df.groupBy(key).agg(
        *(F.min(expr).alias(name) for expr, name in zip(non_empty, columns))
    )
