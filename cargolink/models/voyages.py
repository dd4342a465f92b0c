"""Models that predict a voyage's weight, duration and actual destination from earlier voyages.

Each function trains on records completed before ``split`` and predicts for voyages departing at or
after it (the test set), using only features available at departure.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_entries,
    nullif,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from cargolink.functions.time import timestamp_ntz_literal
from cargolink.models.medians import GroupMedians
from cargolink.operators.joins import salted_join
from cargolink.sources.scratch import stage

TRANSIT_LEVELS = [
    ["load_state", "declared_country"],
    ["declared_country"],
    ["known_consignee"],
    ["imo"],
]

# Feature columns for predicting the destination, and their weights. A ship's history is correlated
# with that of its customers, so it gets a lower weight.
DESTINATION_HINTS = {"declared_country": 1.0, "known_consignee": 0.7, "imo": 0.4}

# Pseudo-count: a feature value seen this many times has the same weight as the country priors.
PRIOR_STRENGTH = 5.0


def estimate_voyage_weight(
    cargo: DataFrame, tankers: DataFrame, split: datetime
) -> DataFrame:
    """Estimate the tonnes loaded on each test-set voyage from the increase in draught.

    Draught increases almost linearly with load, so the model is each ship's median tonnes per
    metre. A ship without enough history falls back to the median for its ship type.
    """
    ship_types = tankers.groupBy("imo").agg(F.min("ship_type").alias("ship_type"))
    loaded = cargo.where((col("draught_rise") > 0) & (col("weight_mt") > 0))
    loaded = stage(salted_join(loaded, ship_types, "imo", "left"))
    is_train = col("date_depart") < timestamp_ntz_literal(split)
    rise = col("draught_rise").cast("double")
    model = GroupMedians.fit(
        loaded.where(is_train),
        col("weight_mt") / rise,
        [["imo"], ["ship_type"]],
        min_rows=2,
    )
    return model.predict(loaded.where(~is_train), "tonnes_per_metre").select(
        "imo",
        "poi_depart",
        "date_depart",
        "draught_rise",
        "weight_mt",
        (rise * col("tonnes_per_metre")).alias("predicted_mt"),
    )


def predict_transit_days(routes: DataFrame, split: datetime) -> DataFrame:
    """Predict days to the first foreign site for each test-set shipment, even if still in transit."""
    routes = _with_hints(routes)
    cutoff = timestamp_ntz_literal(split)
    train_df = routes.where((col("transit_days") > 0) & (col("date_arrive") < cutoff))
    model = GroupMedians.fit(train_df, col("transit_days"), TRANSIT_LEVELS, min_rows=10)
    predictions = model.predict(
        routes.where(col("date_depart") >= cutoff), "predicted_days"
    )
    return predictions.select("file", "transit_days", "predicted_days")


def predict_arrival_country(routes: DataFrame, split: datetime) -> DataFrame:
    """Predict each test-set shipment's actual arrival country using weighted naive Bayes.

    Each feature value multiplies the odds of the countries it co-occurred with. The model is stored
    as a table because every ship is a feature value; each row holds at most one factor per country.
    """
    routes = _with_hints(routes)
    cutoff = timestamp_ntz_literal(split)
    train_df = routes.where(
        isnotnull("arrive_country")
        & (col("date_depart") < cutoff)
        & (col("date_arrive") < cutoff)
    )
    country_counts = train_df.groupBy("arrive_country").agg(
        count("*").alias("arrivals")
    )
    total = train_df.agg(count("*")).scalar()
    priors = stage(country_counts.withColumn("share", col("arrivals") / total))

    test_df = routes.where(col("date_depart") >= cutoff)
    for feature, weight in DESTINATION_HINTS.items():
        lift = weight * log1p(col("count") / (PRIOR_STRENGTH * col("share")))
        lift_by_country = map_from_entries(collect_list(struct("arrive_country", lift)))
        counts = (
            train_df.groupBy(feature, "arrive_country")
            .count()
            .join(priors, "arrive_country")
        )
        lifts = counts.groupBy(feature).agg(lift_by_country.alias(f"{feature}_lifts"))
        test_df = salted_join(test_df, lifts, feature, "left")

    def score_candidate(candidate: Column) -> Column:
        country = candidate["arrive_country"]
        lifts = (
            try_element_at(f"{feature}_lifts", country) for feature in DESTINATION_HINTS
        )
        log_odds = log(candidate["share"]) + sum(map(zeroifnull, lifts))
        return struct(log_odds.alias("log_odds"), country.alias("country"))

    candidates = priors.agg(collect_list(struct("arrive_country", "share"))).scalar()
    best_country = array_max(transform("options", score_candidate))["country"]
    return test_df.withColumn("options", candidates).select(
        "file", "arrive_country", best_country.alias("predicted_country")
    )


def _with_hints(routes: DataFrame) -> DataFrame:
    blank = lit("")
    return stage(
        routes.select(
            "file",
            "imo",
            "load_state",
            nullif("dis_country_decl", blank).alias("declared_country"),
            nullif("consignee", blank).alias("known_consignee"),
            "date_depart",
            "date_arrive",
            "arrive_country",
            "transit_days",
        )
    )
