"""Audits of automated and manual bill-to-departure matching."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from cargolink.functions.time import day_start
from cargolink.operators.joins import salted_join
from cargolink.operators.running import RunningAggregate
from cargolink.operators.temporal import (
    asof_aggregate,
    with_latest_in_band,
    with_surrounding_days,
)
from cargolink.plans.movements import compute_draught_rises
from cargolink.plans.voyages import DEPARTURE_KEY, SAME_DEPARTURE_TOLERANCE
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.inputs import filter_by_kind
from cargolink.sources.scratch import stage

BAND_WIDTHS = (1, 2, 4, 7, 14, 30)


def compute_band_sensitivity(
    bills: DataFrame, departures: DataFrame, widths: Sequence[int] = BAND_WIDTHS
) -> DataFrame:
    """Count bills matching zero, one or multiple departures for each departure band width.

    Bills and departures are counted per ship and day, and each band is a rolling sum over days.
    The band is an open interval, so departures at midnight on its lower bound are subtracted.
    """
    distinct_bills = bills.select("imo", "file", "bill_date").dropna().distinct()
    distinct_departures = departures.select("imo", *DEPARTURE_KEY).dropna().distinct()
    departure_date = col("date_depart").cast("date")
    daily_counts = (
        distinct_bills.unionByName(distinct_departures, allowMissingColumns=True)
        .groupBy("imo", unix_date(coalesce("bill_date", departure_date)).alias("day"))
        .agg(
            count("file").alias("bills"),
            count("date_depart").alias("departures"),
            count_if(col("date_depart") == day_start(departure_date)).alias(
                "at_midnight"
            ),
        )
    )
    ship_window = Window.partitionBy("imo").orderBy("day")
    band_counts = {
        f"within_{width}": F.sum("departures").over(
            ship_window.rangeBetween(-width, width - 1)
        )
        - zeroifnull(
            F.sum("at_midnight").over(ship_window.rangeBetween(-width, -width))
        )
        for width in widths
    }

    def summarize_band(width: int) -> Column:
        match_count = col(f"within_{width}")
        conditions = {
            "no_departure": match_count == 0,
            "one_departure": match_count == 1,
            "several_departures": match_count > 1,
        }
        counts = (
            zeroifnull(F.sum(when(condition, col("bills")))).alias(name)
            for name, condition in conditions.items()
        )
        return struct(lit(width).alias("band_days"), *counts)

    summary = daily_counts.withColumns(band_counts).agg(
        array(*map(summarize_band, widths)).alias("bands")
    )
    return summary.select(inline("bands"))


def override_audit(last_departures: DataFrame, overrides: DataFrame) -> DataFrame:
    """Classify each manual departure override against the tracked departures for its file.

    Each tracked departure is keyed by both its own site and the wildcard "any". An override looks
    up its site, or the wildcard if it has none, which avoids a many-to-many join within a file.
    """
    any_site = lit("any")
    departure_overrides = (
        filter_by_kind(overrides, "departure")
        .select("file", "poi", "event_time")
        .distinct()
        .withColumn("site", coalesce(col("poi").cast("string"), any_site))
    )
    tracked = last_departures.withColumn(
        "site", explode(array(col("poi_depart").cast("string"), any_site))
    )
    tolerance = lit(SAME_DEPARTURE_TOLERANCE)
    # An override without a timestamp matches any departure, so its lower bound is the minimum date.
    lower_bound = coalesce(
        col("event_time") - tolerance, day_start(lit("0001-01-01").cast("date"))
    )
    aggregates = {"next_depart": RunningAggregate(F.min, "date_depart", ">=")}
    with_next_departure = asof_aggregate(
        departure_overrides,
        tracked,
        ["file", "site"],
        lower_bound,
        col("date_depart"),
        aggregates,
    )
    departure_counts = last_departures.groupBy("file").agg(
        count("date_depart").alias("departures")
    )
    upper_bound = coalesce(col("event_time") + tolerance, "next_depart")
    verdict = (
        when(isnull("departures"), "no_bill")
        .when(isnull("poi") & isnull("event_time"), "empty")
        .when(col("departures") == 0, "fills_gap")
        .when(col("next_depart") <= upper_bound, "confirms")
        .otherwise("changes")
    )
    with_counts = salted_join(with_next_departure, departure_counts, "file", "left")
    return with_counts.select("file", "poi", "event_time", verdict.alias("verdict"))


def matcher_agreement(
    last_departures: DataFrame, cascade_matches: DataFrame
) -> DataFrame:
    """Compare the departures matched by the date band and the place cascade for each file."""
    by_band = last_departures.select("file", *DEPARTURE_KEY, lit(True).alias("by_band"))
    by_cascade = cascade_matches.select(
        "file", *DEPARTURE_KEY, lit(False).alias("by_band")
    )
    matches = (
        by_band.unionByName(by_cascade)
        .dropna(subset=["file", "date_depart"])
        .groupBy("file", *DEPARTURE_KEY)
        .agg(bool_or("by_band").alias("band"), (~bool_and("by_band")).alias("cascade"))
    )
    band_count = count_if("band")
    cascade_count = count_if("cascade")
    shared_count = count_if(col("band") & col("cascade"))
    verdict = (
        when(cascade_count == 0, "band_only")
        .when(band_count == 0, "cascade_only")
        .when(shared_count == count("*"), "same")
        .when(shared_count > 0, "overlap")
        .otherwise("different")
    )
    return matches.groupBy("file").agg(
        band_count.alias("band_matches"),
        cascade_count.alias("cascade_matches"),
        verdict.alias("verdict"),
    )


def suggest_bill_dates(
    bills: DataFrame, departures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Suggest a date for each bill whose date is missing or far from all of its ship's departures.

    Bills are entered within days of departure, and ``update_time`` is system-generated. The
    suggestion is therefore the date of the ship's latest departure at or before ``update_time``.
    """
    columns = ["file", "imo", "bill_date", "update_time"]
    band_matches = with_latest_in_band(
        bills.select(columns),
        departures,
        ["imo"],
        "bill_date",
        "date_depart",
        rules.departure_band_days,
    )
    unmatched = band_matches.where(isnull("date_depart")).dropna(subset=["file", "imo"])
    aggregates = {"sailed": RunningAggregate(F.max, "date_depart", "<=")}
    with_prior_departure = asof_aggregate(
        stage(unmatched.select(columns).distinct()),
        departures,
        ["imo"],
        col("update_time"),
        col("date_depart"),
        aggregates,
    )
    return with_prior_departure.where(isnotnull("sailed")).select(
        *columns, col("sailed").cast("date").alias("suggested_date")
    )


def find_departures_without_bills(
    bills: DataFrame, departures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find loadings whose ship has no bill in the departure band, indicating missing records."""
    loadings = compute_draught_rises(departures.where("draught_rose"))
    with_bill_dates = with_surrounding_days(
        loadings, bills, ["imo"], "date_depart", "bill_date"
    )
    gaps = (
        F.abs(col("date_depart") - day_start(col(c)))
        for c in ("day_before", "day_after")
    )
    has_bill = least(*gaps) < lit(timedelta(days=rules.departure_band_days))
    return with_bill_dates.where(~has_bill.eqNullSafe(True)).select(*loadings.columns)
