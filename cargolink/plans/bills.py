"""Normalize raw bills by resolving free-text fields to codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import rtrim, upper

from cargolink.operators.joins import resolve_aliases
from cargolink.operators.sieve import stage_distinct
from cargolink.plans.cargo import with_cargo
from cargolink.plans.ships import (
    current_ship_names,
    with_manual_imo,
    with_imo_from_name,
)
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.inputs import Inputs, filter_by_kind
from cargolink.sources.schemas import BILLS, TEXT
from cargolink.sources.scratch import stage_compact

PARTY_COLUMNS = ["shipper", "consignee", "notification"]

# For each location field on a bill, maps its output columns to their alias table columns.
LOCATION_MAPPINGS = {
    "port": {
        "ld_city_decl": "lo_city_code",
        "ld_country_decl": "lo_country_code",
        "port_custom": "port_code",
    },
    "destination": {
        "dis_city_decl": "lo_city_code",
        "dis_country_decl": "lo_country_code",
    },
}
LOCATION_COLUMNS = [
    column for mapping in LOCATION_MAPPINGS.values() for column in mapping
]


def with_party_and_location_codes(bills: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace companies on raw bills with parent codes, and both locations with location codes.

    Unresolved string codes default to ``''``; an unresolved customs port is null.
    """
    companies = filter_by_kind(aliases, "company")
    ports = filter_by_kind(aliases, "port")
    for party in PARTY_COLUMNS:
        bills = resolve_aliases(bills, party, companies, {party: "code"})
    for location, mapping in LOCATION_MAPPINGS.items():
        bills = resolve_aliases(bills, location, ports, mapping).drop(location)
    return bills.fillna("", subset=PARTY_COLUMNS + LOCATION_COLUMNS)


def resolve_parties_ports(inputs: Inputs) -> DataFrame:
    """Resolve each bill's three parties, loading port and destination to codes."""
    raw_bills = inputs.raw_bills.select("file", *PARTY_COLUMNS, *LOCATION_MAPPINGS)
    resolved = with_party_and_location_codes(raw_bills, inputs.aliases)
    return resolved.select("file", *PARTY_COLUMNS, *LOCATION_COLUMNS).distinct()


def reorder_columns_for_shuffle(bills: DataFrame) -> DataFrame:
    """Move ``description`` last so codes have the same offset in every row, shrinking shuffles."""
    return bills.select(*bills.drop("description").columns, "description")


def normalize_bills(
    inputs: Inputs, rules: Rules = DEFAULT_RULES, ship_names: DataFrame | None = None
) -> DataFrame:
    """Return deduplicated bills with their IMO number, codes and both quantities.

    No raw bill is dropped. Revisions and ambiguous lookups produce multiple rows per file, which
    are rejected later during publishing. Pass ``ship_names`` to avoid recomputing the current
    names for every streaming micro-batch.
    """
    if ship_names is None:
        current_names = current_ship_names(inputs.filings, rules)
        ship_names = stage_compact(current_names.select("ship_name", "imo"))
    bills = with_manual_imo(inputs.raw_bills.drop("flag"), inputs.overrides)
    # Apply the small lookups first to shrink rows before the name join, which may shuffle them all.
    bills = bills.withColumn("description", upper("grade"))
    bills = with_party_and_location_codes(bills, inputs.aliases)
    bills = with_cargo(bills, inputs, rules)
    bills = with_imo_from_name(reorder_columns_for_shuffle(bills), ship_names)
    text_cols = [
        field.name for field in BILLS if field.dataType == TEXT and field.name != "file"
    ]
    trimmed = bills.withColumns({name: rtrim(name) for name in text_cols})
    return stage_distinct(trimmed.select(BILLS.names))
