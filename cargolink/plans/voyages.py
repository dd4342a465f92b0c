"""Reconstruct each bill's voyage from a departure near the bill date and the next foreign arrival.

Manual overrides are keyed by file, so voyages are resolved per file rather than per bill version.
If the versions of a file name different vessels, each version gets the voyages of all of them.
The file then has multiple shipments and is rejected at publishing.

A file's snapshot is therefore the cross product of its bills, departures and arrivals, which grows
cubically for placeholder file numbers. The three are kept in separate DataFrames and joined only
for the rows that are needed.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    explode_outer,
    floor,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    struct,
    unix_date,
    upper,
    when,
    zeroifnull,
)

from cargolink.functions.text import pack_text_columns, unpack_text_columns
from cargolink.functions.time import audit_timestamp, day_start
from cargolink.operators.joins import apply_overrides, salted_join
from cargolink.operators.running import RunningAggregate
from cargolink.operators.sieve import split_by_bloom_filter, sparse_join
from cargolink.operators.temporal import (
    asof_aggregate,
    with_adjacent_events,
    with_previous_and_next_events,
)
from cargolink.plans.bills import reorder_columns_for_shuffle
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.inputs import filter_by_kind
from cargolink.sources.schemas import AUDIT_COLUMN, SHIPMENT_FACTS
from cargolink.sources.scratch import stage

PARCEL_KEY = ["imo", "file", "grade"]
DEPARTURE_KEY = ["poi_depart", "date_depart"]
ARRIVAL_KEY = ["poi_arrive", "date_arrive"]

# Manual and tracked timestamps within this tolerance refer to the same departure.
SAME_DEPARTURE_TOLERANCE = timedelta(hours=1)


class SnapshotParts(NamedTuple):
    """Distinct bills, departures and arrivals by ``file``. Unknown endpoints are null rows."""

    bills: DataFrame
    departures: DataFrame
    arrivals: DataFrame


def get_manual_departures(overrides: DataFrame) -> DataFrame:
    """Return the manual departure overrides by file. Site or time may be null."""
    departure_overrides = filter_by_kind(overrides, "departure").select(
        "file", "poi", "event_time"
    )
    return departure_overrides.toDF("file", *DEPARTURE_KEY)


def get_manual_arrivals(overrides: DataFrame) -> DataFrame:
    """Return the manual arrival overrides by file. Site or time may be null."""
    arrival_overrides = filter_by_kind(overrides, "arrival").select(
        "file", "poi", "event_time"
    )
    return arrival_overrides.toDF("file", *ARRIVAL_KEY)


def get_manual_voyages(overrides: DataFrame) -> DataFrame:
    """Aggregate each file's overrides into a ``manual`` struct, valid unless ``conflicting``."""
    departures = get_manual_departures(overrides).withColumn("departs", lit(True))
    arrivals = get_manual_arrivals(overrides).withColumn("departs", lit(False))
    voyage_overrides = departures.unionByName(
        arrivals, allowMissingColumns=True
    ).distinct()
    return voyage_overrides.groupBy("file").agg(
        struct(
            *(F.max(name).alias(name) for name in DEPARTURE_KEY + ARRIVAL_KEY)
        ).alias("manual"),
        (greatest(count_if("departs"), count_if(~col("departs"))) > 1).alias(
            "conflicting"
        ),
    )


def prefilter_departures(
    bills: DataFrame, departures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter departures to the bills' date bands without a shuffle. May keep false positives."""
    band_days = rules.departure_band_days

    def date_bucket(day: Column) -> Column:
        return floor(unix_date(day) / max(2 * band_days, 1))

    # A bucket is as wide as a date band, so the buckets of the two bounds cover the whole band.
    boundary_buckets = array(
        *(
            date_bucket(date_add("bill_date", offset))
            for offset in (-band_days, band_days)
        )
    )
    bill_keys = bills.select("imo", explode(boundary_buckets).alias("period"))
    bucketed_departures = departures.withColumn(
        "period", date_bucket(col("date_depart").cast("date"))
    )
    return split_by_bloom_filter(
        bucketed_departures, bill_keys, bill_keys.columns
    ).likely.drop("period")


def find_last_departure(
    bills: DataFrame,
    departures: DataFrame,
    rules: Rules = DEFAULT_RULES,
    skewed_vessels: Column | None = None,
) -> DataFrame:
    """Find the latest departure in the band around a bill date for each vessel, file and grade.

    The latest is used rather than the nearest because a vessel may top up at a second terminal
    before sailing. All sites tied on time are kept, and parcels without a departure get nulls.
    """
    band_days = rules.departure_band_days
    candidates = with_adjacent_events(
        bills.select(*PARCEL_KEY, "bill_date"),
        departures.select("imo", *DEPARTURE_KEY),
        ["imo"],
        day_start(date_add("bill_date", band_days)),
        "<",
        "date_depart",
        skewed_vessels,
    )
    in_band = col("date_depart") > day_start(date_sub("bill_date", band_days))
    latest_departure = F.max(when(in_band, struct("date_depart", "found")))
    latest_per_parcel = candidates.groupBy(PARCEL_KEY).agg(
        latest_departure.alias("sailing")
    )
    return latest_per_parcel.select(
        *PARCEL_KEY, inline_outer("sailing.found"), "sailing.date_depart"
    )


def file_departures(last_departures: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return the distinct departures of each file with manual overrides applied."""
    computed = last_departures.where(isnotnull("file")).select("file", *DEPARTURE_KEY)
    return _corrected(computed, get_manual_departures(overrides)).distinct()


def override_departure(bills: DataFrame, departures: DataFrame) -> DataFrame:
    """Join each parcel to all the corrected ``departures`` of its file."""
    parcels = bills.select(PARCEL_KEY).distinct()
    return salted_join(parcels, departures, "file").select(*PARCEL_KEY, *DEPARTURE_KEY)


def select_representative_departures(
    bills: DataFrame, departures: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Join each parcel to enough of its file's departure times to find all its first arrivals.

    Departures between two consecutive arrivals of a vessel resolve to the same arrival. Each parcel
    uses the smaller set: all its file's departures, or the last one before each vessel arrival.
    """
    departure_times = departures.select("file", "date_depart").dropna()
    arrival_times = arrivals.select("imo", "date_arrive").dropna()
    parcels = bills.select(PARCEL_KEY).distinct()
    for df, key, count_col in (
        (departure_times, "file", "times"),
        (arrival_times, "imo", "calls"),
    ):
        parcels = salted_join(
            parcels, df.groupBy(key).agg(count("*").alias(count_col)), key
        )
    parcels = stage(parcels)
    has_fewer_arrivals = col("calls") < col("times")
    asof_parcels = parcels.where(has_fewer_arrivals)
    preceding_departures = asof_aggregate(
        salted_join(
            asof_parcels,
            split_by_bloom_filter(arrival_times, asof_parcels, ["imo"]).likely,
            "imo",
        ),
        split_by_bloom_filter(departure_times, asof_parcels, ["file"]).likely,
        ["file"],
        col("date_arrive"),
        col("date_depart"),
        {"date_depart": RunningAggregate(F.max, "date_depart", "<")},
    )
    all_departures = salted_join(
        parcels.where(~has_fewer_arrivals), departure_times, "file"
    )
    columns = [*PARCEL_KEY, "date_depart"]
    return all_departures.select(columns).union(preceding_departures.select(columns))


def find_first_arrival(
    parcel_departures: DataFrame,
    arrivals: DataFrame,
    rules: Rules = DEFAULT_RULES,
    skewed_vessels: Column | None = None,
    with_sites: bool = False,
) -> DataFrame:
    """Find the vessel's first foreign arrival after each departure, with no upper time limit.

    Lightering zones are skipped for grades that are only discharged at a berth. Returns one row per
    row of ``parcel_departures``, so a file with several grades may produce duplicates. With
    ``with_sites``, each row is exploded into one per ``poi_arrive`` reached at that time.
    """
    first_arrivals = with_adjacent_events(
        parcel_departures.withColumn("berth", _needs_berth(rules)).drop("grade"),
        arrivals.select("imo", *ARRIVAL_KEY, col("pc_eligible").alias("berth")),
        ["imo"],
        col("date_depart"),
        ">",
        "date_arrive",
        skewed_vessels,
        need="berth",
    )
    site_columns = [inline_outer("found")] if with_sites else []
    return first_arrivals.select(
        *parcel_departures.drop("grade").columns, *site_columns, "date_arrive"
    )


def resolve_file_arrivals(
    files: DataFrame, first_arrivals: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Join the distinct ``files`` to the sites and times of their ``first_arrivals``.

    Manual overrides are applied even to files with no tracked arrival.
    """
    tracked = first_arrivals.where(isnotnull("date_arrive")).select(
        "file", *ARRIVAL_KEY
    )
    computed = salted_join(files.select("file"), tracked, "file", "left")
    return apply_overrides(computed, get_manual_arrivals(overrides), "file").distinct()


def apply_voyage_overrides(voyages: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply arrival overrides to files with a single parcel and departure.

    A fast path for ``resolve_file_arrivals``, as these files need no regrouping.
    """
    return _corrected(voyages, get_manual_arrivals(overrides))


def assemble_shipments(
    parts: SnapshotParts,
    run_time: datetime,
    extra_join_keys: Sequence[str] = (),
    prejoined_voyages: DataFrame | None = None,
) -> DataFrame:
    """Join each bill to its file's departures and arrivals. Bills without a vessel get no voyage.

    Bills and departures must also match on ``extra_join_keys``. The narrow departures and arrivals
    are joined first, so the wide bills are shuffled only once. ``prejoined_voyages`` holds voyages
    of additional files, with the departure and arrival already in one row.
    """
    voyages = salted_join(parts.departures, parts.arrivals, "file", "left")
    if prejoined_voyages is not None:
        voyages = voyages.unionByName(prejoined_voyages)
    bills = reorder_columns_for_shuffle(parts.bills)
    is_identified = isnotnull("imo") & isnotnull("file")
    bills_with_voyages = salted_join(
        bills.where(is_identified), voyages, ["file", *extra_join_keys], "left"
    )
    shipments = bills_with_voyages.unionByName(
        bills.where(~is_identified), allowMissingColumns=True
    )
    return with_audit_timestamp(shipments, run_time)


def build_single_bill_voyages(
    bills: DataFrame,
    departures: DataFrame,
    arrivals: DataFrame,
    manual_voyages: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build voyages, with overrides applied, for identified bills in single-bill files.

    No regrouping by file is needed, so one shuffle by vessel finds both departure and arrival.
    Requires that no vessel is a skewed key and no ``manual_voyages`` row is conflicting. Bills with
    tied departures get arrivals only if ``in_full`` is true.
    """
    band_days = rules.departure_band_days
    bills_with_overrides = sparse_join(
        bills, manual_voyages.select("file", "manual"), "file", "left"
    )
    # Pack the bill into one column to keep the movement rows in the combined timeline narrow.
    text_columns = [name for name, dtype in bills.dtypes if dtype == "string"]
    non_text_columns = bills.drop("imo", *text_columns).columns
    packed_bill = struct(
        pack_text_columns(text_columns).alias("texts"), *non_text_columns
    ).alias("bill")
    in_band = col("before.time") > day_start(date_sub("bill.bill_date", band_days))
    tracked_departure = when(in_band, col("before"))
    tracked_arrival = col("after")
    date_depart = coalesce("manual.date_depart", tracked_departure["time"])
    bills_with_events = with_previous_and_next_events(
        bills_with_overrides.select(
            "imo", _needs_berth(rules).alias("berth"), packed_bill, "manual"
        ),
        departures.select("imo", *DEPARTURE_KEY).toDF("imo", "poi", "time"),
        arrivals.select("imo", *ARRIVAL_KEY, "pc_eligible").toDF(
            "imo", "poi", "time", "berth"
        ),
        ["imo"],
        day_start(date_add("bill.bill_date", band_days)),
        date_depart,
        "time",
        need="berth",
    )

    def resolve_sites(override_col: str, event: Column) -> Column:
        return when(isnotnull(override_col), array(override_col)).otherwise(
            event["found"]["poi"]
        )

    departure_sites = resolve_sites("manual.poi_depart", tracked_departure)
    include_arrivals = col("bill.in_full") | (
        zeroifnull(array_size(departure_sites)) <= 1
    )
    return bills_with_events.select(
        "imo",
        *(f"bill.{name}" for name in non_text_columns),
        *unpack_text_columns(col("bill.texts"), text_columns),
        explode_outer(departure_sites).alias("poi_depart"),
        date_depart.alias("date_depart"),
        when(
            include_arrivals, resolve_sites("manual.poi_arrive", tracked_arrival)
        ).alias("poi_arrive"),
        when(
            include_arrivals, coalesce("manual.date_arrive", tracked_arrival["time"])
        ).alias("date_arrive"),
    ).withColumn("poi_arrive", explode_outer("poi_arrive"))


def with_audit_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Select the shipment columns and add ``run_time`` as the audit timestamp."""
    return df.select(*SHIPMENT_FACTS, audit_timestamp(run_time).alias(AUDIT_COLUMN))


def _needs_berth(rules: Rules) -> Column:
    return upper("grade").startswith(rules.berth_grade_prefix.upper())


def _corrected(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply overrides without adding duplicates. Most files have none and skip the shuffle."""
    candidates, unaffected = split_by_bloom_filter(df, overrides, ["file"])
    return unaffected.unionByName(
        apply_overrides(candidates, overrides, "file").distinct()
    )
