"""Bill-to-departure matching with a model trained on manual departure overrides.

A logistic regression scores a departure by its distance from two anchor dates, the bill date and
the entry date, and by whether it is from the declared port.

Any of the ship's departures could match, but only a few need scoring. The coefficients are bounded
so that distance never raises the score and the declared port never lowers it. The score is then
monotonic outside the anchors and convex between them, so the best match is adjacent to an anchor,
either among all departures or among those from the declared port. A manually matched departure is
used for training whether or not it is one of these candidates.
"""

from datetime import datetime, timedelta
from math import inf
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    date_add,
    explode,
    floor,
    isnotnull,
    lit,
    log1p,
    min_by,
    sequence,
    struct,
    zeroifnull,
)

from cargolink.functions.time import (
    MICROSECOND,
    elapsed,
    epoch_micros,
    day_start,
    timestamp_ntz_literal,
)
from cargolink.operators.groups import top_ranked_per_key
from cargolink.operators.joins import salted_join
from cargolink.operators.running import RunningAggregate
from cargolink.operators.temporal import asof_aggregate
from cargolink.plans.voyages import (
    DEPARTURE_KEY,
    SAME_DEPARTURE_TOLERANCE,
    get_manual_departures,
)
from cargolink.sources.scratch import stage

BILL_KEYS = ["file", "imo"]
ANCHOR_COLUMNS = ["bill_date", "entered_by", "port_custom"]


class WeightSpec(NamedTuple):
    """Bounds for a feature's coefficient, and its default when there is no usable training data."""

    lowest: float
    highest: float
    untrained: float


WEIGHT_SPECS = {
    "days_from_bill": WeightSpec(-inf, 0.0, -1.0),
    "days_from_entry": WeightSpec(-inf, 0.0, 0.0),
    "after_entry": WeightSpec(-inf, 0.0, 0.0),
    "at_declared_port": WeightSpec(0.0, inf, 0.0),
}


def learn_departure_matcher(
    bills: DataFrame, departures: DataFrame, overrides: DataFrame, split: datetime
) -> DataFrame:
    """Train on bills dated before ``split`` and return the best departure for each of the rest."""
    unique_departures = stage(
        departures.dropna(subset=["imo", "date_depart"])
        .groupBy("imo", *DEPARTURE_KEY)
        .agg(F.min("port_code").alias("port_code"))
    )
    candidates = stage(
        with_features(
            _find_candidates(stage(get_bill_anchors(bills)), unique_departures)
        )
    )
    is_test = day_start(col("bill_date")) >= timestamp_ntz_literal(split)
    test_df = candidates.where(is_test)
    # Avoid label leakage from files whose ships are dated on both sides of the split.
    train_df = salted_join(
        candidates.where(~is_test),
        test_df.select("file").distinct(),
        "file",
        "left_anti",
    )
    best_matches = top_ranked_per_key(
        test_df,
        BILL_KEYS,
        score(
            fit_weights(
                train_df, get_manual_matches(train_df, unique_departures, overrides)
            )
        ).desc(),
        asc("days_from_bill"),
        *map(asc, DEPARTURE_KEY),
    )
    counts = unique_departures.groupBy("imo").agg(count("*").alias("option_count"))
    return salted_join(best_matches, counts, "imo").select(
        *BILL_KEYS, "option_count", *DEPARTURE_KEY
    )


def get_bill_anchors(bills: DataFrame) -> DataFrame:
    """Return the earliest bill date, port and day after first entry per dated file and ship."""
    day_after_entry = date_add(F.min("update_time").cast("date"), 1)
    return (
        bills.dropna(subset=BILL_KEYS)
        .groupBy(BILL_KEYS)
        .agg(
            F.min("bill_date").alias("bill_date"),
            day_after_entry.alias("entered_by"),
            F.min("port_custom").alias("port_custom"),
        )
        .where(isnotnull("bill_date"))
    )


def with_features(pairs: DataFrame) -> DataFrame:
    """Add the model's feature columns to bill-departure pairs that have the anchor columns."""

    def log_days_from(date_col: str) -> Column:
        days = elapsed(day_start(col(date_col)), col("date_depart"), timedelta(days=1))
        return log1p(F.abs(days))

    features = {
        "days_from_bill": log_days_from("bill_date"),
        "days_from_entry": log_days_from("entered_by"),
        "after_entry": col("date_depart") >= day_start(col("entered_by")),
        "at_declared_port": col("port_code") == col("port_custom"),
    }
    return pairs.withColumns(
        {name: zeroifnull(value.cast("double")) for name, value in features.items()}
    )


def get_manual_matches(
    bills: DataFrame, departures: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return each bill's first departure matching a manual override, with anchors and features."""

    def time_bucket(time_col: str) -> Column:
        return floor(
            epoch_micros(col(time_col)) / (SAME_DEPARTURE_TOLERANCE // MICROSECOND)
        )

    manual_departures = (
        get_manual_departures(overrides)
        .withColumnRenamed("date_depart", "event_time")
        .distinct()
    )
    nearby_buckets = explode(
        sequence(time_bucket("event_time") - 1, time_bucket("event_time") + 1)
    )
    bill_overrides = salted_join(
        bills.select(*BILL_KEYS, *ANCHOR_COLUMNS).distinct(), manual_departures, "file"
    )
    matches = salted_join(
        bill_overrides.withColumn("period", nearby_buckets),
        departures.withColumn("period", time_bucket("date_depart")),
        ["imo", "poi_depart", "period"],
    ).where(
        F.abs(col("event_time") - col("date_depart")) <= lit(SAME_DEPARTURE_TOLERANCE)
    )
    first_departure = F.min(struct(*DEPARTURE_KEY, "port_code")).alias("option")
    first_matches = matches.groupBy(*BILL_KEYS, *ANCHOR_COLUMNS).agg(first_departure)
    return with_features(first_matches.select(*BILL_KEYS, *ANCHOR_COLUMNS, "option.*"))


def build_training_examples(
    candidates: DataFrame, manual_matches: DataFrame
) -> DataFrame:
    """Return each manual match with ``label`` 1 and its bill's other candidates with 0."""
    ground_truth = manual_matches.select(
        *BILL_KEYS, struct(DEPARTURE_KEY).alias("answer")
    )
    negatives = salted_join(candidates, ground_truth, BILL_KEYS).where(
        struct(DEPARTURE_KEY) != col("answer")
    )
    positives, negatives = (
        pairs.select(lit(label).alias("label"), *WEIGHT_SPECS)
        for pairs, label in ((manual_matches, 1.0), (negatives, 0.0))
    )
    return positives.union(negatives)


def fit_weights(candidates: DataFrame, manual_matches: DataFrame) -> dict[str, float]:
    """Fit the coefficients on manually matched bills; use defaults if there are no negatives."""
    examples = stage(build_training_examples(candidates, stage(manual_matches)))
    if examples.where(col("label") == 0).isEmpty():
        return {name: spec.untrained for name, spec in WEIGHT_SPECS.items()}

    lower_bounds, upper_bounds, _ = zip(*WEIGHT_SPECS.values())
    model = LogisticRegression(
        regParam=0.01,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(WEIGHT_SPECS), lower_bounds),
        upperBoundsOnCoefficients=Matrices.dense(1, len(WEIGHT_SPECS), upper_bounds),
    ).fit(
        VectorAssembler(inputCols=list(WEIGHT_SPECS), outputCol="features").transform(
            examples
        )
    )
    return dict(zip(WEIGHT_SPECS, map(float, model.coefficients)))


def score(weights: dict[str, float]) -> Column:
    """Return the log odds that a pair is a match, excluding the intercept."""
    return sum(col(name) * weight for name, weight in weights.items())


def _find_candidates(bills: DataFrame, departures: DataFrame) -> DataFrame:
    """Pair bills with the departures adjacent to their anchors; break ties by lowest site ID."""

    def with_blocking_keys(df: DataFrame, port_col: str) -> DataFrame:
        blocking_keys = array_compact(array(lit("any"), col(port_col).cast("string")))
        return df.withColumn("lane", explode(blocking_keys))

    join_keys = ["imo", "lane"]
    keyed_departures = with_blocking_keys(departures, "port_code")
    anchors = with_blocking_keys(bills, "port_custom").withColumn(
        "anchor", explode(array("bill_date", "entered_by"))
    )
    aggregates = {
        "before": RunningAggregate(F.max, "date_depart", "<"),
        "after": RunningAggregate(F.min, "date_depart", ">="),
    }
    neighbours = asof_aggregate(
        anchors,
        keyed_departures,
        join_keys,
        col("anchor"),
        col("date_depart").cast("date"),
        aggregates,
    ).withColumn("date_depart", explode(array(*aggregates)))
    sites = keyed_departures.groupBy(*join_keys, "date_depart").agg(
        F.min("poi_depart").alias("poi_depart"),
        min_by("port_code", "poi_depart").alias("port_code"),
    )
    candidates = salted_join(neighbours, sites, [*join_keys, "date_depart"])
    return candidates.select(*bills.columns, *DEPARTURE_KEY, "port_code").distinct()
