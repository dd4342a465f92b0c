"""Resolve each bill's cargo grade, quantities (barrels and tonnes) and commodity class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cargolink.functions.quantities import fill_missing_barrels, fill_missing_tonnes
from cargolink.operators.joins import resolve_aliases, with_membership_flag
from cargolink.rules import CRUDE_REPORT_CLASS, DEFAULT_RULES, Rules
from cargolink.sources.inputs import Inputs, filter_by_kind
from cargolink.sources.schemas import FACTOR

GRADE_KINDS = ("product", "crude")

# Bill columns retained during departure matching.
MATCHED_BILL_COLUMNS = [
    "imo",
    "bill_date",
    "grade",
    "description",
    "ld_city_decl",
    "ld_country_decl",
    "port_custom",
    "dis_city_decl",
    "dis_country_decl",
    "weight_mt",
    "file",
]


def compute_crude_factors(
    catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each crude's barrels-per-tonne factor, ``t_to_b``, from its API gravity."""
    factor = F.round(rules.crude_formula(col("api")), FACTOR.scale).cast(FACTOR)
    return filter_by_kind(catalog, "crude").select(
        "code", "api", factor.alias("t_to_b")
    )


def build_grade_dictionary(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map every product and crude alias to its grade code and conversion factor."""
    grade_aliases = filter_by_kind(inputs.aliases, *GRADE_KINDS)
    entries = _with_conversion_factor(grade_aliases, inputs.cargo_catalog, rules)
    return entries.select("spelling", "code", "t_to_b").distinct()


def with_grade_entry(
    bills: DataFrame, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``code`` and ``t_to_b`` to raw bills from each matching grade dictionary entry."""
    grade_aliases = filter_by_kind(inputs.aliases, *GRADE_KINDS)
    resolved = resolve_aliases(
        bills, "grade", grade_aliases, {"kind": "kind", "code": "code"}
    )
    return _with_conversion_factor(resolved, inputs.cargo_catalog, rules).drop("kind")


def with_cargo(
    bills: DataFrame, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replace the cargo text on raw bills with its grade code and impute the missing quantity."""
    conversion_args = col("bbls"), col("weight_mt"), col("t_to_b")
    cargo_cols = {
        "grade": coalesce("code", lit("")),
        "bbls": fill_missing_barrels(*conversion_args),
        "weight_mt": fill_missing_tonnes(*conversion_args),
    }
    return (
        with_grade_entry(bills, inputs, rules)
        .withColumns(cargo_cols)
        .drop("code", "t_to_b")
    )


def impute_quantities(inputs: Inputs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each bill's grade code, barrels and tonnes, imputing the missing quantity."""
    columns = ["file", "grade", "bbls", "weight_mt"]
    return (
        with_cargo(inputs.raw_bills.select(columns), inputs, rules)
        .select(columns)
        .distinct()
    )


def with_commodity(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the report class ``cd_report`` and the commodity class ``cmdty`` for each ``grade``.

    A code listed as both a crude and a product is treated as a crude. If any crude has a null code,
    membership is unknown for unmatched grades, as with SQL ``IN``, and only known crudes are kept.
    """
    crudes = filter_by_kind(catalog, "crude").select("code")
    products = filter_by_kind(catalog, "product").select(
        col("code").alias("product"), "cd_report"
    )
    classes = filter_by_kind(catalog, "report").select(
        col("code").alias("cd_report"), "cmdty"
    )
    is_crude = col("is_crude")
    return (
        with_membership_flag(df, "grade", crudes, "is_crude")
        .where(is_crude.isNotNull())
        .withColumn("product", when(~is_crude, col("grade")))
        .join(products, "product", "left")
        .withColumn(
            "cd_report", when(is_crude, CRUDE_REPORT_CLASS).otherwise(col("cd_report"))
        )
        .join(classes, "cd_report", "left")
        .select(*df.columns, "cd_report", "cmdty")
    )


def classify_commodity(bills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify normalized bills, keeping only the columns needed for departure matching."""
    return with_commodity(bills.select(MATCHED_BILL_COLUMNS), catalog)


def _with_conversion_factor(
    df: DataFrame, catalog: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``t_to_b`` by ``kind`` and ``code``, defaulting to 0 for products and null for crudes."""
    products = filter_by_kind(catalog, "product").select("kind", "code", "t_to_b")
    crudes = compute_crude_factors(catalog, rules).select(
        lit("crude").alias("kind"), "code", "t_to_b"
    )
    joined = df.join(products.unionByName(crudes).distinct(), ["kind", "code"], "left")
    default = when(col("kind") == "product", lit(0).cast(FACTOR))
    return joined.withColumn("t_to_b", coalesce("t_to_b", default))
