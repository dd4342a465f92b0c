"""Summary queries on the input tables: aggregates, duplicates, rankings and set operations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    desc_nulls_last,
)

from cargolink.functions.text import normalize_lookup_key
from cargolink.operators.groups import top_ranked_per_key, find_duplicate_keys
from cargolink.sources.inputs import Inputs, read_table


def last_filing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest filing date for each normalized vessel name."""
    filings_by_name = read_table(spark, folder, "filings").groupBy(
        normalize_lookup_key("vessel_name").alias("ship_name")
    )
    return filings_by_name.agg(F.max("filing_date").alias("filing_date"))


def first_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest port call arrival for each tracking ID."""
    calls_by_vessel = read_table(spark, folder, "port_calls").groupBy("vessel")
    return calls_by_vessel.agg(F.min("date_arrive").alias("date_arrive"))


def repeated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files received more than once, whether or not they were revised."""
    return find_duplicate_keys(read_table(spark, folder, "raw_bills"), "file")


def distinct_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encounters with exact duplicates removed."""
    return read_table(spark, folder, "encounters").distinct()


def latest_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all filings from each vessel's latest filing date."""
    filings_df = read_table(spark, folder, "filings").dropna(
        subset=["imo", "filing_date"]
    )
    return top_ranked_per_key(filings_df, ["imo"], desc("filing_date"))


def bills_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return files by descending bill date. Null dates sort first because they need attention."""
    bills_df = read_table(spark, folder, "raw_bills").select("bill_date", "file")
    return bills_df.orderBy(desc_nulls_first("bill_date"), asc_nulls_last("file"))


def heaviest_bills(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return the top bills by declared tonnage, to help spot weights entered in kilograms."""
    bills_df = read_table(spark, folder, "raw_bills").select("file", "weight_mt")
    return bills_df.orderBy(desc_nulls_last("weight_mt"), asc_nulls_last("file")).limit(
        count
    )


def sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all vessel sightings: port call arrivals and both sides of each encounter."""
    inputs = Inputs.from_folder(spark, folder)
    return (
        inputs.port_calls.select("vessel", col("date_arrive").alias("seen_at"))
        .unionByName(
            inputs.encounters.select("vessel1", "date_start").toDF("vessel", "seen_at")
        )
        .unionByName(
            inputs.encounters.select("vessel2", "date_start").toDF("vessel", "seen_at")
        )
    )


def ship_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct IMO numbers found in tracking data or customs filings."""
    inputs = Inputs.from_folder(spark, folder)
    return (
        inputs.vessels.select("imo")
        .unionByName(inputs.filings.select("imo"))
        .distinct()
    )


def untracked_ship_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return filed IMO numbers with no tracking ID. Their bills can't match a tracked voyage."""
    inputs = Inputs.from_folder(spark, folder)
    return inputs.filings.select("imo").subtract(inputs.vessels.select("imo"))
