"""Matching job that writes the departures matched by the cascade and the unmatched bills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when
from pyspark.sql.types import DecimalType, StructType

from cargolink.plans.cargo import MATCHED_BILL_COLUMNS
from cargolink.plans.matching import TIERS, MatchCascade
from cargolink.plans.reconciliation import Reconciliation
from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.session import run_concurrently
from cargolink.sources.inputs import Inputs
from cargolink.sources.schemas import BILLS, READING, TEXT, TIMESTAMP, LONG, schema
from cargolink.sources.tables import Table, TableSet

_DAYS_TYPE = DecimalType(12, 4)
_MATCH_FIELDS = [
    *(BILLS[name] for name in MATCHED_BILL_COLUMNS),
    *schema(poi_depart=LONG, date_depart=TIMESTAMP, port_code=LONG, port_name=TEXT),
    *schema(
        lo_country_code=TEXT,
        lo_city_code=TEXT,
        draught_arrive=READING,
        draught_depart=READING,
    ),
    *schema(cd_report=TEXT, cmdty=TEXT, loadunl=TEXT, time_diff=_DAYS_TYPE),
]
MATCH_TABLES = {
    "matches": Table(StructType([*_MATCH_FIELDS, *schema(tier=TEXT)])),
    "unmatched": Table(
        StructType(
            [
                *_MATCH_FIELDS,
                *schema(new_time_diff=_DAYS_TYPE, new_matched_poi=LONG, notes=TEXT),
            ]
        )
    ),
}


def open_matches(spark: SparkSession, output_folder: str) -> TableSet:
    """Open the latest committed match tables. They may share the export's output folder."""
    return TableSet(spark, f"{output_folder}/matching", MATCH_TABLES)


def run_matching(
    spark: SparkSession,
    inputs: str | Inputs,
    output_folder: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Atomically overwrite both match tables and summarize every file of an in-scope commodity.

    All inputs are validated before anything is written. The summary is built from the stored
    tables and holds each file's ``outcome``, per-tier and unmatched row counts, and ``best_gap``.
    """
    if isinstance(inputs, str):
        inputs = Inputs.from_folder(spark, inputs)
    cascade = MatchCascade(Reconciliation(inputs, rules).candidates(), rules)
    transaction = open_matches(spark, output_folder).begin()
    run_concurrently(
        spark,
        lambda: transaction.replace("matches", cascade.matches()),
        lambda: transaction.replace("unmatched", cascade.unmatched()),
    )
    return _summarize_file_outcomes(cascade.files(), transaction.commit("cascade"))


def _summarize_file_outcomes(files: DataFrame, outputs: TableSet) -> DataFrame:
    unmatched = outputs.read("unmatched").withColumn("tier", lit("unmatched"))
    files_and_matches = files.unionByName(
        outputs.read("matches"), allowMissingColumns=True
    )
    tier = col("tier")
    outcome = (
        when(bool_or(tier.isin(*TIERS)), "matched")
        .when(count(tier) > 0, "too_far")
        .otherwise("no_city_match")
    )
    return (
        files_and_matches.unionByName(unmatched, allowMissingColumns=True)
        .groupBy("file")
        .agg(
            outcome.alias("outcome"),
            *(
                count_if(tier == name).alias(f"{name}_rows")
                for name in (*TIERS, "unmatched")
            ),
            F.min(F.abs("time_diff")).alias("best_gap"),
        )
    )
