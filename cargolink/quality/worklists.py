"""Worklists of bill names and quantities that the lookup tables cannot resolve."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from cargolink.functions.text import normalize_lookup_key
from cargolink.operators.groups import top_ranked_per_key
from cargolink.operators.joins import salted_join
from cargolink.operators.similarity import edit_distance_join, trigram_join
from cargolink.plans.bills import PARTY_COLUMNS, LOCATION_MAPPINGS
from cargolink.plans.cargo import GRADE_KINDS, build_grade_dictionary, with_grade_entry
from cargolink.plans.ships import current_ship_names
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.session import run_concurrently
from cargolink.sources.inputs import Inputs, filter_by_kind
from cargolink.sources.scratch import stage

# Maps each free-text bill column to the lookup that resolves it.
ALIAS_LOOKUPS = {
    "grade": "grade",
    **dict.fromkeys(PARTY_COLUMNS, "company"),
    **dict.fromkeys(LOCATION_MAPPINGS, "port"),
}
LOOKUPS = {"vessel": "ship", **ALIAS_LOOKUPS}


def unpivot_text_fields(
    raw_bills: DataFrame, fields: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to a row per bill and field: ``field_name``, ``lookup_name`` and ``spelling`` key."""
    field_structs = (
        struct(
            lit(field).alias("field_name"),
            lit(LOOKUPS[field]).alias("lookup_name"),
            normalize_lookup_key(field).alias("spelling"),
        )
        for field in fields
    )
    return raw_bills.select(*id_columns, inline(array(*field_structs)))


def get_known_spellings(aliases: DataFrame, *kinds: str) -> DataFrame:
    """Return the distinct normalised spellings for the given alias kinds."""
    spellings = filter_by_kind(aliases, *kinds).select(
        normalize_lookup_key("spelling").alias("spelling")
    )
    return spellings.where(isnotnull("spelling")).distinct()


def find_unknown_companies(inputs: Inputs) -> DataFrame:
    """Find normalised company names with no matching alias and count their bill ``mentions``."""
    party_names = unpivot_text_fields(inputs.raw_bills, PARTY_COLUMNS).where(
        col("spelling") != ""
    )
    name_counts = party_names.groupBy("spelling").agg(count("*").alias("mentions"))
    return name_counts.join(
        get_known_spellings(inputs.aliases, "company"), "spelling", "left_anti"
    )


def find_unresolved_names(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find ship, cargo, company and port names that have no lookup match, with usage counts."""
    lookup_name = when(col("kind").isin(*GRADE_KINDS), "grade").otherwise(col("kind"))
    known_aliases = filter_by_kind(
        inputs.aliases, *GRADE_KINDS, "company", "port"
    ).select(
        lookup_name.alias("lookup_name"),
        normalize_lookup_key("spelling").alias("spelling"),
    )
    known_ships = current_ship_names(inputs.filings, rules).select(
        lit("ship"), "ship_name"
    )
    join_keys = ["lookup_name", "spelling"]
    bill_names = unpivot_text_fields(
        inputs.raw_bills, list(LOOKUPS), "file", "update_time"
    )
    unmatched = bill_names.where(col("spelling") != "").join(
        known_aliases, join_keys, "left_anti"
    )
    return (
        salted_join(unmatched, known_ships.toDF(*join_keys), join_keys, "left_anti")
        .groupBy("field_name", "spelling")
        .agg(
            count("*").alias("bills"),
            count_distinct("file").alias("file_count"),
            F.max("update_time").alias("last_update"),
        )
    )


def find_ambiguous_aliases(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find aliases with multiple mappings, which fan out bills and get their files rejected."""
    lookups = {
        "grade": (build_grade_dictionary(inputs, rules), ["code", "t_to_b"]),
        "company": (filter_by_kind(inputs.aliases, "company"), ["code"]),
        "port": (
            filter_by_kind(inputs.aliases, "port"),
            ["port_code", "lo_city_code", "lo_country_code"],
        ),
    }
    grades, companies, ports = (
        lookup.select(
            lit(name).alias("lookup_name"),
            normalize_lookup_key("spelling").alias("spelling"),
            to_json(struct(value_columns)).alias("meaning"),
        )
        for name, (lookup, value_columns) in lookups.items()
    )
    join_keys = ["lookup_name", "spelling"]
    ambiguous = (
        grades.union(companies)
        .union(ports)
        .where(isnotnull("spelling"))
        .groupBy(join_keys)
        .agg(count_distinct("meaning").alias("meanings"))
        .where(col("meanings") > 1)
    )
    # Deduplicate within each bill so that naming a company twice counts only once.
    alias_structs = (
        struct(
            lit(name).alias("lookup_name"),
            normalize_lookup_key(field).alias("spelling"),
        )
        for field, name in ALIAS_LOOKUPS.items()
    )
    bill_aliases = inputs.raw_bills.select(
        inline(array_distinct(array(*alias_structs)))
    )
    bill_counts = bill_aliases.groupBy(join_keys).agg(count("*").alias("bills"))
    return ambiguous.join(bill_counts, join_keys, "left").fillna(0, subset="bills")


def suggest_vessel_matches(
    inputs: Inputs, rules: Rules = DEFAULT_RULES, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest current names by edit distance for each unmatched ship name."""
    name_counts = inputs.raw_bills.groupBy(
        normalize_lookup_key("vessel").alias("typed_name")
    ).count()
    name_counts, current_ships = run_concurrently(
        inputs.spark,
        lambda: stage(name_counts.where(col("typed_name") != "")),
        lambda: stage(current_ship_names(inputs.filings, rules)),
    )
    known_names = current_ships.select("ship_name").distinct()
    unmatched = name_counts.join(
        known_names.toDF("typed_name"), "typed_name", "left_anti"
    )
    candidates = edit_distance_join(
        unmatched.select("typed_name"), known_names, max_edits
    )
    best_matches = top_ranked_per_key(candidates, ["typed"], asc("edits")).toDF(
        "typed_name", "ship_name", "edits"
    )
    return salted_join(
        best_matches.join(name_counts, "typed_name"), current_ships, "ship_name"
    ).select("typed_name", "ship_name", "imo", "edits", col("count").alias("bills"))


def suggest_company_aliases(inputs: Inputs, threshold: float = 0.7) -> DataFrame:
    """Suggest known aliases by trigram similarity for each unmatched company name."""
    unmatched = find_unknown_companies(inputs).select("spelling")
    pairs = trigram_join(
        unmatched, get_known_spellings(inputs.aliases, "company"), threshold
    )
    return pairs.toDF("typed_name", "spelling", "similarity")


def find_quantity_conflicts(
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    min_ratio: Decimal = Decimal("0.8"),
    max_ratio: Decimal = Decimal("1.25"),
) -> DataFrame:
    """Find bills whose barrels are inconsistent with their tonnes, e.g. due to a unit error.

    ``ratio`` is declared barrels divided by the barrels implied by the tonnes. Bounds are checked
    with decimal multiplication, so a ratio exactly on a bound is never flagged.
    """
    barrels = col("bbls")
    implied_barrels = col("weight_mt") * col("t_to_b")
    bills = inputs.raw_bills.select("file", "grade", "bbls", "weight_mt")
    with_quantities = bills.where((barrels > 0) & (col("weight_mt") > 0))
    with_factors = with_grade_entry(with_quantities, inputs, rules)
    within_bounds = barrels.between(
        implied_barrels * lit(min_ratio), implied_barrels * lit(max_ratio)
    )
    return (
        with_factors.where((col("t_to_b") > 0) & ~within_bounds)
        .select("file", "code", "bbls", "weight_mt", "t_to_b")
        .distinct()
        .withColumn("ratio", barrels.cast("double") / implied_barrels.cast("double"))
    )
