"""Anomaly scoring for shipments, used to queue probable mismatches for review.

A bill matched to the wrong ship or voyage looks normal column by column, but not in combination:
the cargo doesn't suit the ship, or the actual route differs from the declared one. Each feature
below therefore measures the surprisal of an outcome given a context, based on how often that
combination occurs across shipments. Numeric values are binned on a logarithmic scale first.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    log,
    log2,
    nullif,
    signum,
    struct,
    substring_index,
    try_divide,
    when,
)

from cargolink.functions.text import composite_key
from cargolink.functions.time import elapsed, day_start
from cargolink.operators.joins import salted_join
from cargolink.sources.scratch import stage

THEMES = ("ship", "route", "timing", "quantity")


def score_shipments(routes: DataFrame) -> DataFrame:
    """Return each shipment's anomaly ``score``, per-theme scores and top feature (``main_reason``).

    A feature scores the outcome's surprisal, in bits, in excess of its context's entropy, so a
    context with uniformly distributed outcomes adds nothing. Features with null values are skipped.
    """
    features = (
        struct(
            lit(name).alias("aspect"),
            composite_key(*context, lit(name)).alias("context"),
            outcome.cast("string").alias("outcome"),
        )
        for name, (context, outcome) in _define_aspects().items()
    )
    observations = stage(routes.select("file", "imo", inline(array(*features))))

    # Outcomes are low-cardinality (ports, countries, classes or bins), so each window is small.
    context_window = Window.partitionBy("context")
    surprisal = -log2("share")
    outcome_scores = (
        observations.dropna(subset=["context", "outcome"])
        .groupBy("context", "outcome")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(context_window))
        .withColumn(
            "bits", surprisal - F.sum(surprisal * col("share")).over(context_window)
        )
        .select("context", "outcome", "bits")
    )
    excess = greatest("bits", lit(0)).cast("decimal(8,4)")
    theme = substring_index("aspect", ":", 1)
    return (
        salted_join(observations, outcome_scores, ["context", "outcome"], "left")
        .groupBy("file", "imo")
        .agg(
            F.sum(excess).cast("double").alias("score"),
            *(
                F.sum(when(theme == name, excess)).cast("double").alias(f"{name}_score")
                for name in THEMES
            ),
            F.max(when(excess > 0, struct(excess, "aspect")))["aspect"].alias(
                "main_reason"
            ),
        )
    )


def _define_aspects() -> dict[str, tuple[list[Column], Column]]:
    """Map each feature name (``theme: detail``) to its context columns and outcome column."""
    ship = col("imo")
    grade = nullif("grade", lit(""))
    declared_country = nullif("dis_country_decl", lit(""))
    delay = elapsed(day_start(col("bill_date")), col("date_depart"), timedelta(days=1))
    return {
        "ship: commodity": ([ship], col("cmdty")),
        "ship: parcel size": ([ship], _log_bin(col("weight_mt"), 4)),
        "route: load port": ([col("port_custom")], col("load_port")),
        "route: destination": ([declared_country], col("arrive_country")),
        "timing: bill date": ([], _log_bin(delay, 2)),
        "timing: transit": ([col("arrive_country")], _log_bin(col("transit_days"), 2)),
        "quantity: barrels": ([col("cmdty")], _log_bin(col("bbls"), 2)),
        "quantity: density": ([grade], _log_bin(try_divide("bbls", "weight_mt"), 2)),
    }


def _log_bin(value: Column, base: float) -> Column:
    """Return a signed log-scale bin index; each bin is ``base`` times as wide as the previous."""
    return floor(signum(value) * log(float(base), 1 + F.abs(value)))
