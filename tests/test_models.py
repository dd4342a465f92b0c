"""Test model accuracy on held-out data."""

import random
from collections import defaultdict
from statistics import median, mode

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from cargolink import Reconciliation
from cargolink.functions.text import normalize_lookup_key
from cargolink.functions.time import timestamp_ntz_literal
from cargolink.models import anomalies, companies, departures, grades, voyages
from cargolink.operators.groups import top_ranked_per_key
from cargolink.plans.cargo import build_grade_dictionary
from cargolink.plans.voyages import (
    DEPARTURE_KEY,
    SAME_DEPARTURE_TOLERANCE,
    get_manual_departures,
)
from cargolink.publishing.previews import preview_published_shipments
from cargolink.reports.routes import aggregate_voyage_cargo, with_routes
from cargolink.sources.scratch import stage
from tests.builders import at, make_df, make_inputs
from tests.comparison import assert_results_equal, collect_rows
from tests.test_similarity import edit_distance

SPLIT_DATE = at("2024-07-01")
DATE_BEFORE_ALL_DATA = at("2000-01-01")


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return Reconciliation.from_folder(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def routes(run):
    return stage(
        with_routes(preview_published_shipments(run, at("2025-01-01")), run.inputs)
    )


@pytest.fixture(scope="module")
def finished(routes):
    return routes.where(col("date_arrive") < timestamp_ntz_literal(SPLIT_DATE))


def compute_error_ratio(pairs, training_values):
    """Return the median absolute error of (actual, predicted) pairs relative to a baseline.

    The baseline always predicts the median of the training values.
    """
    baseline = median(value for (value,) in training_values)
    errors = [
        (abs(float(actual) - predicted), abs(actual - baseline))
        for actual, predicted in pairs
    ]
    return median(model_error for model_error, _ in errors) / float(
        median(baseline_error for _, baseline_error in errors)
    )


def test_weight_estimate_from_draught_rise_beats_median_baseline(run, routes):
    cargo_df = stage(
        aggregate_voyage_cargo(routes, run.departures).where(
            "draught_rise > 0 AND weight_mt > 0"
        )
    )
    predictions_df = voyages.estimate_voyage_weight(
        cargo_df, run.inputs.tankers, SPLIT_DATE
    )
    pairs = collect_rows(predictions_df.select("weight_mt", "predicted_mt"))
    training_values = collect_rows(
        cargo_df.where(col("date_depart") < timestamp_ntz_literal(SPLIT_DATE)).select(
            "weight_mt"
        )
    )
    assert len(pairs) + len(training_values) == cargo_df.count()
    assert compute_error_ratio(pairs, training_values) < 0.4


def test_transit_prediction_beats_median_baseline(routes, finished):
    pairs = collect_rows(voyages.predict_transit_days(routes, SPLIT_DATE).drop("file"))
    assert all(predicted > 0 for _, predicted in pairs)
    training_values = collect_rows(
        finished.where("transit_days > 0").select("transit_days")
    )
    assert (
        compute_error_ratio(
            [pair for pair in pairs if (pair[0] or 0) > 0], training_values
        )
        < 0.5
    )


def test_country_prediction_beats_declared_country_baseline(routes, finished):
    most_common = mode(
        country
        for (country,) in collect_rows(finished.select("arrive_country").dropna())
    )
    predictions_df = voyages.predict_arrival_country(routes, SPLIT_DATE)
    eval_rows = collect_rows(
        predictions_df.join(routes.select("file", "dis_country_decl"), "file").drop(
            "file"
        )
    )
    assert (
        len(eval_rows)
        == routes.where(col("date_depart") >= timestamp_ntz_literal(SPLIT_DATE)).count()
    )
    model_errors = sum(
        actual != predicted for actual, predicted, _ in eval_rows if actual
    )
    baseline_errors = sum(
        actual != (declared or most_common)
        for actual, _, declared in eval_rows
        if actual
    )
    assert model_errors < 0.9 * baseline_errors


@pytest.mark.parametrize(
    "predict", [voyages.predict_transit_days, voyages.predict_arrival_country]
)
def test_predictions_avoid_leakage_and_are_null_without_training_data(routes, predict):
    arrived_before_split = col("date_arrive") < timestamp_ntz_literal(SPLIT_DATE)
    outcome_cols = ["arrive_country", "transit_days", "date_arrive"]
    masked_df = routes.withColumns(
        {name: when(arrived_before_split, col(name)) for name in outcome_cols}
    )
    assert_results_equal(
        predict(masked_df, SPLIT_DATE).drop(*outcome_cols),
        predict(routes, SPLIT_DATE).drop(*outcome_cols),
    )
    assert {row[-1] for row in collect_rows(predict(routes, DATE_BEFORE_ALL_DATA))} == {
        None
    }


def test_grade_classifier_is_accurate_on_unambiguous_descriptions(run):
    dictionary_df = build_grade_dictionary(run.inputs)
    aliases = [
        row
        for row in collect_rows(
            dictionary_df.select(normalize_lookup_key("spelling"), "code")
        )
        if all(row)
    ]
    correct_flags = []
    for text, _, code, confidence in collect_rows(
        grades.classify_unmapped_grades(run.inputs.raw_bills, dictionary_df)
    ):
        assert 0 <= confidence <= 1
        candidate_codes = {
            alias_code
            for spelling, alias_code in aliases
            if spelling in text
            or (
                len(set(spelling) ^ set(text)) <= 2
                and edit_distance(spelling, text) == 1
            )
        }
        if len(candidate_codes) == 1:
            correct_flags.append(candidate_codes == {code})
    assert len(correct_flags) > 100
    assert sum(correct_flags) > 0.9 * len(correct_flags)


def test_grade_classifier_returns_null_with_empty_dictionary(spark):
    inputs = make_inputs(
        spark, raw_bills=[{"grade": "tar "}, {"grade": "TAR"}, {"grade": " "}, {}]
    )
    predictions_df = grades.classify_unmapped_grades(
        inputs.raw_bills, build_grade_dictionary(inputs)
    )
    assert collect_rows(predictions_df) == [("TAR", 2, None, None)]


def test_learned_matcher_beats_band_matcher_on_manual_departures(run):
    manual_df = get_manual_departures(run.inputs.overrides).withColumnRenamed(
        "date_depart", "entered"
    )

    def count_correct(matches_df):
        within_tolerance = F.abs(col("entered") - col("date_depart")) <= lit(
            SAME_DEPARTURE_TOLERANCE
        )
        correct_df = matches_df.join(manual_df, ["file", "poi_depart"]).where(
            within_tolerance
        )
        return correct_df.select("file", "imo").distinct().count()

    learned_matches_df = stage(
        departures.learn_departure_matcher(
            run.bills, run.departures, run.inputs.overrides, SPLIT_DATE
        )
    )
    assert (
        learned_matches_df.count()
        == learned_matches_df.select("file", "imo").distinct().count()
    )
    band_matches_df = run.last_departures().join(
        learned_matches_df, ["file", "imo"], "left_semi"
    )
    assert count_correct(learned_matches_df) > 1.5 * count_correct(band_matches_df) > 0


def test_matcher_selects_highest_scoring_departure(spark, tangled_folder, monkeypatch):
    weights = dict(zip(departures.WEIGHT_SPECS, [-1.0, -0.7, -0.9, 0.6]))
    monkeypatch.setattr(
        departures, "fit_weights", lambda candidates_df, labels_df: weights
    )
    run = Reconciliation.from_folder(spark, tangled_folder).prepare(
        "bills", "departures"
    )
    grouped_departures = run.departures.dropna(subset="date_depart").groupBy(
        "imo", *DEPARTURE_KEY
    )
    pairs_df = departures.get_bill_anchors(run.bills).join(
        grouped_departures.agg(F.min("port_code").alias("port_code")), "imo"
    )
    scored_df = departures.with_features(pairs_df).withColumn(
        "score", departures.score(weights)
    )
    top_ranked_df = top_ranked_per_key(scored_df, ["file", "imo"], desc("score"))
    matches_df = departures.learn_departure_matcher(
        run.bills, run.departures, run.inputs.overrides, DATE_BEFORE_ALL_DATA
    )
    assert_results_equal(
        matches_df.join(scored_df, ["file", "imo", *DEPARTURE_KEY]).select(
            "file", "imo", "score"
        ),
        top_ranked_df.select("file", "imo", "score").distinct(),
    )


def test_clustering_groups_name_variants_and_separates_distinct_companies(spark):
    # Fictional companies, each keyed by its most frequent spelling.
    expected = {
        "DEVMELSIL ENERGY": [
            "DEVMELSIL ENERGY LLC",
            "DEVMELSIL ENERGY, INC.",
            "DEVMELSIL  ENERGY\t",
            "DÉVMELSIL ENERGY S.A.",
            "DEVMELSIL ENERYG",
            "DEVMELSL ENERGY LTD",
            "DEVMELSIL ENERGY LLX",
            "DEVMELSIL ENERGY LLC\r\nUNIT 5, QUAY 2",
        ],
        "DEVMELSIL FUELS": ["DEVMELSIL FUELS CO"],
        "DEVMELSIN ENERGY": [],
        "ABC": [],
        "ABD": [],
        "LLC": [],
        "...": [],
    }
    name_counts = [(name, 30) for name in expected] + [
        (v, 1) for variants in expected.values() for v in variants
    ]
    clusters_df = companies.cluster_companies(
        make_df(spark, "spelling string, mentions long", name_counts)
    )
    names_by_cluster = defaultdict(set)
    for name, cluster in collect_rows(clusters_df.select("typed_name", "cluster_name")):
        names_by_cluster[cluster].add(name)
    assert names_by_cluster == {
        name: {name, *variants} for name, variants in expected.items()
    }


def test_bills_with_swapped_voyages_get_high_anomaly_scores(spark, routes):
    shipments = routes.where("transit_days > 0").orderBy("file").toArrow().to_pylist()
    voyage_cols = ["imo", "load_port", "arrive_country", "transit_days"]
    rng = random.Random(4)
    swapped = [
        {
            **original,
            **{name: other[name] for name in voyage_cols},
            "file": f"swapped {original['file']}",
        }
        for original, other in zip(
            rng.sample(shipments, 100), rng.sample(shipments, 100)
        )
    ]
    scores_df = anomalies.score_shipments(
        make_df(spark, routes.schema, shipments + swapped)
    )
    ranked_files = [
        file
        for _, file in sorted(
            collect_rows(scores_df.select("score", "file")), reverse=True
        )
    ]
    assert len(ranked_files) == len(shipments) + len(swapped)
    assert (
        sum(
            file.startswith("swapped")
            for file in ranked_files[: len(ranked_files) // 10]
        )
        >= 60
    )
