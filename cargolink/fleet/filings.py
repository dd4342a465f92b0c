"""Ship name history and point-in-time lookups over customs filings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    lag,
    lead,
    least,
    when,
)

from cargolink.functions.text import normalize_lookup_key
from cargolink.functions.time import gap_ticks, ticks_as_days
from cargolink.operators.joins import salted_join
from cargolink.operators.running import RunningAggregate
from cargolink.operators.temporal import asof_aggregate, with_surrounding_days
from cargolink.plans.ships import normalize_filings
from cargolink.plans.voyages import DEPARTURE_KEY
from cargolink.rules import DEFAULT_RULES, Rules


def build_ship_name_history(filings: DataFrame) -> DataFrame:
    """Build validity periods for each ship's filed names, taking the minimum name per day.

    The window functions process at most one row per ship and day, however often a ship files.
    """
    named_filings = normalize_filings(filings).where(col("ship_name") != "")
    daily_names = (
        named_filings.dropna(subset=["imo", "filing_date"])
        .groupBy("imo", "filing_date")
        .agg(F.min("ship_name").alias("ship_name"))
    )
    ship_window = Window.partitionBy("imo").orderBy("filing_date")
    periods = (
        daily_names.withColumn(
            "renamed", col("ship_name") != lag("ship_name").over(ship_window)
        )
        .withColumn("period", count_if("renamed").over(ship_window))
        .groupBy("imo", "period", "ship_name")
        .agg(F.min("filing_date").alias("valid_from"), count("*").alias("filing_days"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy("imo").orderBy("period"))
    return periods.select(
        "imo", "ship_name", "valid_from", valid_to.alias("valid_to"), "filing_days"
    )


def resolve_vessels_as_of(
    raw_bills: DataFrame, filings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each bill's ship name using the latest tanker filing on or before the bill date.

    This also resolves bills for ships that have since been renamed. Ties are kept.
    """
    ship_name = normalize_lookup_key("vessel").alias("ship_name")
    bills = raw_bills.select("file", ship_name, "bill_date")
    tanker_filings = (
        normalize_filings(filings, rules).where("is_tanker").drop("is_tanker").dropna()
    )
    latest_filing_agg = {"filing_date": RunningAggregate(F.max, "filing_date", "<=")}
    with_filing_date = asof_aggregate(
        bills,
        tanker_filings,
        ["ship_name"],
        col("bill_date"),
        col("filing_date"),
        latest_filing_agg,
    )
    resolved = salted_join(
        with_filing_date,
        tanker_filings.distinct(),
        ["ship_name", "filing_date"],
        "left",
    )
    return resolved.select(*bills.columns, "imo", "filing_date").distinct()


def find_nearest_filings(departures: DataFrame, filings: DataFrame) -> DataFrame:
    """Match each departure to its ship's nearest filing dates, or nulls if there are none."""
    unique_departures = departures.select("imo", *DEPARTURE_KEY).dropna().distinct()
    with_adjacent_days = with_surrounding_days(
        unique_departures, filings, ["imo"], "date_depart", "filing_date"
    )
    gaps = {
        day_col: F.abs(gap_ticks(col("date_depart"), col(day_col)))
        for day_col in ("day_before", "day_after")
    }
    nearest_days = (
        when(gap == least(*gaps.values()), col(day_col))
        for day_col, gap in gaps.items()
    )
    filing_date = explode_outer(array_compact(array(*nearest_days))).alias(
        "filing_date"
    )
    return with_adjacent_days.select(
        *unique_departures.columns, filing_date
    ).withColumn(
        "time_diff", ticks_as_days(gap_ticks(col("date_depart"), col("filing_date")))
    )
