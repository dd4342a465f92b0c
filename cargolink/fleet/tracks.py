"""Ship track analyses: merged port stays, encounters during port calls, and voyage stops."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from cargolink.operators.groups import detect_hot_keys
from cargolink.operators.joins import salted_join
from cargolink.operators.running import RunningAggregate, with_running_aggregates
from cargolink.operators.temporal import asof_aggregate, merge_intervals
from cargolink.plans.voyages import ARRIVAL_KEY
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.scratch import stage


def symmetrize_encounters(encounters: DataFrame) -> DataFrame:
    """Emit both (``vessel``, ``partner``) directions of encounters between distinct known ships."""
    directions = (
        struct(col(vessel_col).alias("vessel"), col(partner_col).alias("partner"))
        for vessel_col, partner_col in (("vessel1", "vessel2"), ("vessel2", "vessel1"))
    )
    valid_encounters = encounters.where(col("vessel1") != col("vessel2"))
    return valid_encounters.select(inline(array(*directions)), "date_start")


def merge_port_stays(
    calls: DataFrame,
    max_gap: timedelta = timedelta(hours=1),
    busy_vessels: Column | None = None,
) -> DataFrame:
    """Merge port calls that overlap or were split by signal loss into continuous stays."""
    valid_calls = calls.dropna(subset=["vessel", "poi"]).where(
        col("date_arrive") <= col("date_depart")
    )
    key_cols = ["vessel", "poi"]
    stays = merge_intervals(
        valid_calls, key_cols, "date_arrive", "date_depart", max_gap, busy_vessels
    )
    return stays.withColumnRenamed("spans", "calls")


def flag_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Add a ``clashes`` flag marking merged stays whose tracking ID is elsewhere at the same time.

    Two stays overlap if each begins before the other ends. Stays with identical arrival and
    departure times are treated as one stay recorded at two sites, not as an overlap.
    """
    is_hot_key = detect_hot_keys(["vessel"], stays)
    return _flag_overlaps_by_count(stays.where(is_hot_key)).unionByName(
        _flag_overlaps_by_window(stays.where(~is_hot_key))
    )


def _flag_overlaps_by_window(stays: DataFrame) -> DataFrame:
    """Flag stays that overlap an earlier stay or the next one, in a single pass per vessel."""
    vessel_window = Window.partitionBy("vessel").orderBy("date_arrive", "date_depart")
    max_prior_departure = F.max("date_depart").over(
        vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = {
        "_behind": max_prior_departure > col("date_arrive"),
        "_ahead": lead("date_arrive").over(vessel_window) < col("date_depart"),
    }
    # Stays with identical times overlap each other. Only the first and last of these peer rows
    # are compared solely with other stays, so a flag must hold for every peer.
    peer_window = vessel_window.rangeBetween(Window.currentRow, Window.currentRow)
    overlaps_prior, overlaps_next = (
        bool_and(col(flag).eqNullSafe(True)).over(peer_window) for flag in overlaps
    )
    valid_stays = stays.dropna(subset=["vessel", "date_arrive", "date_depart"])
    return (
        valid_stays.withColumns(overlaps)
        .withColumn("clashes", overlaps_prior | overlaps_next)
        .drop(*overlaps)
    )


def _flag_overlaps_by_count(stays: DataFrame) -> DataFrame:
    """Flag overlaps using running counts, for hot keys too large for a single task.

    A stay overlaps if more of the other stays began before its end than ended by its start.
    """
    interval_cols = ["vessel", "date_arrive", "date_depart"]
    arrival = col("date_arrive")
    departure = col("date_depart")
    intervals = with_counts = (
        stays.select(interval_cols).distinct().withColumn("one", lit(1))
    )
    for name, asof_time, event_time, comparison in (
        ("begun", departure, arrival, "<"),
        ("ended", arrival, departure, "<="),
    ):
        count_agg = {name: RunningAggregate(F.sum, "one", comparison)}
        with_counts = asof_aggregate(
            with_counts, intervals, ["vessel"], asof_time, event_time, count_agg
        )
    # An interval counts itself in "begun" if its duration is positive, and in "ended" otherwise.
    self_contribution = when(arrival < departure, 1).otherwise(-1)
    has_overlap = zeroifnull("begun") - zeroifnull("ended") > self_contribution
    return salted_join(
        stays,
        with_counts.select(*interval_cols, has_overlap.alias("clashes")),
        interval_cols,
    )


def find_shared_transponders(stays: DataFrame) -> DataFrame:
    """Find tracking IDs at two sites at once, given the output of ``flag_overlapping_stays``.

    An occasional overlap indicates a missed departure. A high ``overlap_share`` means that several
    ships transmit the same ID, so the voyages derived from it are unreliable.
    """
    overlap_count = count_if("clashes")
    return (
        stays.groupBy("vessel")
        .agg(
            count("*").alias("stays"),
            overlap_count.alias("overlapping_stays"),
            (overlap_count / count("*")).alias("overlap_share"),
        )
        .where(col("overlapping_stays") > 0)
    )


def flag_shared_voyages(
    shipments: DataFrame, stays: DataFrame, vessels: DataFrame
) -> DataFrame:
    """Return each shipment's voyage with its ship's count of shared tracking IDs (``shared_ids``).

    A departure or arrival is flagged as in doubt if it matches that of an overlapping stay, since
    it may belong to another ship.
    """
    overlapping_stays = stage(
        salted_join(stays.where("clashes"), vessels.distinct(), "vessel")
    )
    shared_id_counts = overlapping_stays.groupBy("imo").agg(
        count_distinct("vessel").alias("shared_ids")
    )
    voyage_cols = [
        "file",
        "imo",
        "poi_depart",
        "date_depart",
        "poi_arrive",
        "date_arrive",
    ]
    flagged = salted_join(
        shipments.select(voyage_cols), shared_id_counts, "imo", "left"
    )
    flag_suffixes = {"departure_in_doubt": "depart", "arrival_in_doubt": "arrive"}
    for flag, suffix in flag_suffixes.items():
        endpoints = overlapping_stays.select(
            "imo", col("poi").alias(f"poi_{suffix}"), f"date_{suffix}"
        ).distinct()
        flagged = salted_join(
            flagged, endpoints.withColumn(flag, lit(True)), endpoints.columns, "left"
        )
    defaults = {"shared_ids": 0} | dict.fromkeys(flag_suffixes, False)
    return flagged.select(*voyage_cols, *defaults).fillna(defaults)


def count_call_encounters(
    calls: DataFrame, encounters: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the count and the first and last start times of encounters that began during each call.

    The count is the difference between running counts at the call's start and end, so the cost
    does not depend on the call's duration.
    """
    events = stage(
        symmetrize_encounters(encounters).distinct().withColumn("one", lit(1))
    )
    margin = lit(rules.encounter_margin)
    event_time = col("date_start")
    start = col("date_arrive") - margin
    end = col("date_depart") + margin

    start_aggs = {
        "before": RunningAggregate(F.sum, "one", "<"),
        "first": RunningAggregate(F.min, "date_start", ">="),
    }
    with_start_aggs = stage(
        asof_aggregate(calls, events, ["vessel"], start, event_time, start_aggs)
    )
    has_encounter = (col("first") <= end).eqNullSafe(True)

    end_aggs = {
        "so_far": RunningAggregate(F.sum, "one", "<="),
        "last": RunningAggregate(F.max, "date_start", "<="),
    }
    with_end_aggs = asof_aggregate(
        with_start_aggs.where(has_encounter),
        events,
        ["vessel"],
        end,
        event_time,
        end_aggs,
    )
    matched_calls = with_end_aggs.select(
        *calls.columns,
        (col("so_far") - zeroifnull("before")).alias("meetings"),
        col("first").alias("first_meeting"),
        col("last").alias("last_meeting"),
    )
    unmatched_calls = with_start_aggs.where(~has_encounter).select(
        *calls.columns, lit(0).alias("meetings")
    )
    return matched_calls.unionByName(unmatched_calls, allowMissingColumns=True)


def assign_foreign_stops_to_voyages(
    departures: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Match each foreign stop to the preceding loading departure and number it within the voyage."""
    stops = arrivals.select("imo", *ARRIVAL_KEY).dropna()
    prior_departure_agg = {"date_depart": RunningAggregate(F.max, "date_depart", "<")}
    stops_with_departure = stage(
        asof_aggregate(
            stops,
            departures,
            ["imo"],
            col("date_arrive"),
            col("date_depart"),
            prior_departure_agg,
        ).distinct()
    )
    voyage_key = ["imo", "date_depart"]
    arrival_times = (
        stops_with_departure.select(*voyage_key, "date_arrive")
        .dropna()
        .distinct()
        .withColumn("one", lit(1))
    )
    stop_numbers = with_running_aggregates(
        arrival_times,
        voyage_key,
        "date_arrive",
        {"stop_number": RunningAggregate(F.sum, "one", "<=")},
        slice_of=col("date_arrive").cast("date"),
    )
    return salted_join(
        stops_with_departure, stop_numbers, [*voyage_key, "date_arrive"], "left"
    ).select("imo", *ARRIVAL_KEY, "date_depart", "stop_number")
