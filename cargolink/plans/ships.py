"""Resolve the ship name on each bill to an IMO number using customs filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, isnotnull, when

from cargolink.functions.text import normalize_lookup_key
from cargolink.operators.groups import top_ranked_per_key
from cargolink.operators.joins import dimension_join, salted_join
from cargolink.operators.sieve import sparse_join
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.inputs import Inputs, filter_by_kind
from cargolink.sources.scratch import stage_compact


def normalize_filings(filings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the filings with a normalised ``ship_name`` and an ``is_tanker`` flag."""
    return filings.select(
        normalize_lookup_key("vessel_name").alias("ship_name"),
        "imo",
        "filing_date",
        col("vessel_type").isin(*rules.tanker_filing_types).alias("is_tanker"),
    )


def current_ship_names(filings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the current IMO number for each tanker name.

    Ships are renamed and names are reused, so a name/IMO pair is current only if it was filed as
    a tanker on the latest date that either value appears in any filing. Ties are kept.
    """
    pairs = stage_compact(
        normalize_filings(filings, rules)
        .groupBy("ship_name", "imo")
        .agg(
            F.max("filing_date").alias("filing_date"),
            F.max(when(col("is_tanker"), col("filing_date"))).alias("tanker_date"),
        )
    )
    # A pair with a null name or IMO still supersedes earlier pairs that share its non-null value.
    latest_first = desc_nulls_last("filing_date")
    latest_by_imo = top_ranked_per_key(
        pairs.where(isnotnull("imo")), ["imo"], latest_first
    )
    latest_by_name = pairs.groupBy("ship_name").agg(
        F.max("filing_date").alias("filing_date")
    )
    tankers = latest_by_imo.where(col("tanker_date") == col("filing_date"))
    current = salted_join(
        tankers, latest_by_name, ["ship_name", "filing_date"], "left_semi"
    )
    return current.select("ship_name", "imo", "filing_date")


def with_resolved_imo(
    bills: DataFrame, ship_names: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Add ``ship_name``, ``imo`` and ``resolved_by`` to raw bills.

    A manual IMO takes precedence over one from a filing. A bill with an ambiguous name or manual
    override produces one row per match.
    """
    return with_imo_from_name(with_manual_imo(bills, overrides), ship_names)


def with_manual_imo(bills: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add each ``manual_imo`` entered for the bill's file (first step of ``with_resolved_imo``)."""
    manual_imos = (
        filter_by_kind(overrides, "imo")
        .select("file", col("imo").alias("manual_imo"))
        .distinct()
    )
    return sparse_join(bills, manual_imos, "file", "left")


def with_imo_from_name(bills: DataFrame, ship_names: DataFrame) -> DataFrame:
    """Resolve the IMO by name if ``manual_imo`` is null (second step of ``with_resolved_imo``)."""
    imo_lookup = ship_names.select("ship_name", col("imo").alias("filed_imo"))
    keyed_bills = bills.withColumn("ship_name", normalize_lookup_key("vessel"))
    joined = dimension_join(keyed_bills, imo_lookup, "ship_name", "left")
    source = when(isnotnull("manual_imo"), "manual").when(
        isnotnull("filed_imo"), "filing"
    )
    resolved = joined.withColumns(
        {
            "imo": coalesce("manual_imo", "filed_imo"),
            "resolved_by": source.otherwise("none"),
        }
    )
    return resolved.drop("filed_imo", "manual_imo")


def resolve_vessels(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each bill's ship and whether it was resolved by a manual override or a filing."""
    bills = inputs.raw_bills.select("file", "vessel")
    ship_names = stage_compact(current_ship_names(inputs.filings, rules))
    resolved = with_resolved_imo(bills, ship_names, inputs.overrides)
    return resolved.select("file", "vessel", "imo", "resolved_by").distinct()
