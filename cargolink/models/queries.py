"""Query entry points that train and apply the models on a folder of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cargolink.models import anomalies, companies, departures, grades, voyages
from cargolink.plans.cargo import build_grade_dictionary
from cargolink.plans.reconciliation import Reconciliation
from cargolink.quality.worklists import find_unknown_companies
from cargolink.reports.queries import routed_shipments, voyage_cargo
from cargolink.sources.inputs import Inputs, read_table

# Records before this time are used for training; those from this time on form the test set.
TRAIN_TEST_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def estimate_voyage_weight(
    spark: SparkSession, folder: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Estimate the tonnes loaded on each test-set voyage from the increase in draught."""
    tankers = read_table(spark, folder, "tankers")
    return voyages.estimate_voyage_weight(voyage_cargo(spark, folder), tankers, split)


def predict_transit_days(
    spark: SparkSession, folder: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Predict each test-set shipment's transit time to its first foreign site."""
    return voyages.predict_transit_days(routed_shipments(spark, folder), split)


def predict_arrival_country(
    spark: SparkSession, folder: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Predict each test-set shipment's actual arrival country."""
    return voyages.predict_arrival_country(routed_shipments(spark, folder), split)


def classify_unmapped_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a grade code for each cargo description with no matching alias."""
    inputs = Inputs.from_folder(spark, folder)
    return grades.classify_unmapped_grades(
        inputs.raw_bills, build_grade_dictionary(inputs)
    )


def learn_departure_matcher(
    spark: SparkSession, folder: str, split: datetime = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Match each test-set bill to a departure using a model trained on earlier manual overrides."""
    run = Reconciliation.from_folder(spark, folder).prepare("bills", "departures")
    return departures.learn_departure_matcher(
        run.bills, run.departures, run.inputs.overrides, split
    )


def cluster_unknown_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the company names with no matching alias into probable companies."""
    return companies.cluster_companies(
        find_unknown_companies(Inputs.from_folder(spark, folder))
    )


def score_unusual_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each published shipment's anomaly score from its ship, route, timing and quantity."""
    return anomalies.score_shipments(routed_shipments(spark, folder))
