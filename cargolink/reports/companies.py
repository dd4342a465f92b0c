"""Resolve exporters to their ultimate parent companies through takeover chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, rtrim, when

from cargolink.operators.graph import find_roots
from cargolink.operators.joins import resolve_aliases
from cargolink.sources.inputs import filter_by_kind


def resolve_takeover_chains(aliases: DataFrame) -> DataFrame:
    """Map each acquired company code (``node``) to its ultimate parent (``root``) and ``hops``.

    A takeover is recorded by making the acquired company's code an alias of its acquirer. Codes
    on bills have trailing spaces trimmed, so both the raw and trimmed forms are resolved.
    """
    companies = filter_by_kind(aliases, "company").where(col("code") != "")
    codes = companies.select(
        explode(array("code", rtrim("code"))).alias("node")
    ).distinct()
    parent_edges = (
        resolve_aliases(codes, "node", companies, {"buyer": "code"})
        .where(col("buyer") != col("node"))
        .groupBy("node")
        .agg(F.min("buyer").alias("parent"))
    )
    return find_roots(parent_edges)


def company_top_parents(bills: DataFrame, chains: DataFrame) -> DataFrame:
    """Return each shipper's bill count, barrels and ultimate parent (null for a cyclic chain)."""
    shipper_totals = (
        bills.where(col("shipper") != "")
        .groupBy("shipper")
        .agg(count("*").alias("bills"), F.sum("bbls").alias("bbls"))
    )
    is_independent = isnull("node")
    return shipper_totals.join(chains, col("shipper") == col("node"), "left").select(
        "shipper",
        when(is_independent, col("shipper")).otherwise(col("root")).alias("top_parent"),
        when(is_independent, 0).otherwise(col("hops")).cast("int").alias("hops"),
        "bills",
        "bbls",
    )
