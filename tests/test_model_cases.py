"""Test the models on small synthetic datasets with known results, including edge cases."""

import math
from datetime import timedelta

import pytest

from cargolink.models import anomalies, companies, departures, grades, voyages
from cargolink.plans.cargo import build_grade_dictionary
from cargolink.sources.schemas import BILLS
from tests.builders import at, make_df, make_inputs
from tests.comparison import collect_rows

SPLIT_DATE = at("2024-07-01")
EARLY, LATE = "2024-01-01", "2024-07-01"
ROUTES_SCHEMA = """
    file string, imo long, bill_date date, grade string, cmdty string, consignee string,
    port_custom long, dis_country_decl string, bbls long, weight_mt decimal(18,6), load_port long,
    load_state string, date_depart timestamp_ntz, date_arrive timestamp_ntz, arrive_country string,
    transit_days double
"""


def make_route(
    file, declared_country="", consignee="", country=None, days=None, sailed=LATE
):
    return {
        "file": file,
        "dis_country_decl": declared_country,
        "consignee": consignee,
        "arrive_country": country,
        "transit_days": days,
        "date_depart": sailed,
        "date_arrive": days and at(sailed) + timedelta(days),
    }


@pytest.fixture(scope="module")
def routes(spark):
    history = [
        make_route(f"near {n}", "AA", "ANN", "AA", 3.0, EARLY) for n in range(30)
    ]
    history += [
        make_route(f"far {n}", "BB", "BOB", "BB", 20.0, EARLY) for n in range(12)
    ]
    history += [
        make_route(f"diverted {n}", "CC", "", "BB", 19.0, EARLY) for n in range(12)
    ]
    history += [
        make_route("backwards", "AA", "", "AA", -9.0, EARLY),
        make_route("never left", sailed=None),
    ]
    history += [
        make_route(f"still at sea {n}", "DD", "", "DD", 300.0, EARLY) for n in range(60)
    ]
    holdout = [
        make_route("by consignee", consignee="BOB"),
        make_route("by declaration", "BB"),
        make_route("diverted", "CC"),
        make_route("no hint"),
        make_route("unseen", "DD", "DAN"),
    ]
    return make_df(spark, ROUTES_SCHEMA, history + holdout)


def test_transit_prediction_falls_back_to_coarser_groups(routes):
    predictions_df = voyages.predict_transit_days(routes, SPLIT_DATE).drop(
        "transit_days"
    )
    expected = {
        "by consignee": 20,
        "by declaration": 20,
        "diverted": 19,
        "no hint": 3,
        "unseen": 3,
    }
    assert dict(collect_rows(predictions_df)) == expected


def test_arrival_country_is_predicted_from_similar_past_shipments(routes):
    predictions_df = voyages.predict_arrival_country(routes, SPLIT_DATE).drop(
        "arrive_country"
    )
    assert [country for _, country in collect_rows(predictions_df)] == [
        "BB",
        "BB",
        "BB",
        "AA",
        "AA",
    ]


def test_weight_per_metre_is_learned_per_vessel_despite_unit_error(spark):
    schema = """imo long, poi_depart long, date_depart timestamp_ntz, draught_rise decimal(6,2),
        weight_mt decimal(28,6)"""
    history = [
        (1, 1, EARLY, 2, 2000),
        (1, 2, EARLY, 4, 4000),
        (1, 3, EARLY, 3, 3_000_000),
    ]
    history += [(2, poi, EARLY, 1, 50) for poi in range(5)]
    holdout = [(imo, 1, LATE, 5, 1) for imo in (1, 3, 4)] + [
        (1, 2, LATE, 0, 1),
        (1, 3, LATE),
    ]
    inputs = make_inputs(
        spark, tankers=[(1, "Large"), (1, "Large"), (3, "Large"), (4, None)]
    )
    cargo_df = make_df(spark, schema, history + holdout)
    predictions_df = voyages.estimate_voyage_weight(
        cargo_df, inputs.tankers, SPLIT_DATE
    )
    assert collect_rows(predictions_df.select("imo", "predicted_mt")) == [
        (1, 5000),
        (3, 5000),
        (4, 250),
    ]


def test_grade_classifier_handles_typos_and_long_descriptions(spark):
    descriptions = [
        "jet kerosine",
        "0 " * 3000 + "marine diesel",
        "Marine Diesel ",
        "",
        None,
    ]
    aliases = [
        ("marine diesel", "product", "DS"),
        ("jet kerosene", "product", "JT"),
        ("x", "crude"),
    ]
    inputs = make_inputs(
        spark, aliases=aliases, raw_bills=[{"grade": text} for text in descriptions]
    )
    predictions_df = grades.classify_unmapped_grades(
        inputs.raw_bills, build_grade_dictionary(inputs)
    )
    assert [code for _, _, code, _ in collect_rows(predictions_df)] == ["DS", "JT"]


def test_untrained_matcher_selects_departure_nearest_bill_date(spark):
    bill_rows = [
        ("A", 1, "2024-08-10"),
        ("A", 1, "2024-12-01"),
        ("early", 1, EARLY),
        ("undated", 1),
    ]
    bill_rows += [(None, 1, "2024-08-10"), ("idle ship", 2, "2024-08-10")]
    bills_df = make_df(
        spark,
        BILLS,
        [dict(zip(["file", "imo", "bill_date"], row)) for row in bill_rows],
    )
    departures_df = make_df(
        spark,
        "imo long, poi_depart long, date_depart timestamp_ntz, port_code long",
        [
            (1, 5, "2024-08-01"),
            (1, 5, "2024-08-01"),
            (1, 6, "2024-12-01"),
            (1, 7),
            (2, 7),
        ],
    )
    matches_df = departures.learn_departure_matcher(
        bills_df, departures_df, make_inputs(spark).overrides, SPLIT_DATE
    )
    assert collect_rows(matches_df) == [("A", 1, 2, 5, at("2024-08-01"))]


def test_training_includes_manual_departure_far_from_both_anchors(spark, monkeypatch):
    examples = []

    def fake_fit_weights(candidates_df, labels_df):
        examples.extend(
            collect_rows(departures.build_training_examples(candidates_df, labels_df))
        )
        return {"days_from_bill": -1.0}

    monkeypatch.setattr(departures, "fit_weights", fake_fit_weights)
    bill = {
        "file": "A",
        "imo": 1,
        "bill_date": "2024-03-10",
        "update_time": "2024-03-10",
    }
    departures_df = make_df(
        spark,
        "imo long, poi_depart long, date_depart timestamp_ntz, port_code long",
        [(1, 5, f"2024-03-{day:02}") for day in (1, 9, 12, 20, 30)],
    )
    overrides_df = make_inputs(
        spark, overrides=[("A", "departure", None, 5, "2024-03-29 23:00")]
    ).overrides
    departures.learn_departure_matcher(
        make_df(spark, BILLS, [bill]), departures_df, overrides_df, SPLIT_DATE
    )
    labeled_offsets = sorted(
        (label, round(math.expm1(log_days))) for label, log_days, *_ in examples
    )
    assert labeled_offsets == [(0, 1), (0, 2), (1, 20)]


@pytest.mark.parametrize(
    ("min_typo_length", "cluster_of_typo"), [(6, "ACNE"), (4, "ACME")]
)
def test_clustering_flags_placeholders_and_respects_min_typo_length(
    spark, min_typo_length, cluster_of_typo
):
    name_counts = [
        ("ACME", 9),
        ("ACNE", 1),
        ("SAME AS CONSIGNEE", 5),
        ("TO ORDER", 5),
        ("TOO GOOD", 2),
    ]
    names_df = make_df(spark, "spelling string, mentions long", name_counts)
    clusters_df = companies.cluster_companies(names_df, min_typo_length)
    assert collect_rows(
        clusters_df.select("typed_name", "cluster_name", "stand_in")
    ) == [
        ("ACME", "ACME", False),
        ("ACNE", cluster_of_typo, False),
        ("SAME AS CONSIGNEE", "SAME AS CONSIGNEE", True),
        ("TO ORDER", "TO ORDER", True),
        ("TOO GOOD", "TOO GOOD", False),
    ]


def test_anomalous_shipments_get_score_and_reason(spark):
    normal_routes = [
        make_route(f"usual {n}", "AA", country="AA", days=5.0) for n in range(40)
    ]
    outliers = [
        make_route("astray", "AA", country="ZZ", days=5.0),
        make_route("slow", "AA", "", "AA", 90.0),
    ]
    scores_df = anomalies.score_shipments(
        make_df(spark, ROUTES_SCHEMA, [*normal_routes, *outliers, {"file": "blank"}])
    )
    scored_rows = collect_rows(scores_df.select("file", "main_reason", "score"))
    assert len(scored_rows) == 43
    reasons_by_file = {file: reason for file, reason, score in scored_rows if score > 0}
    assert reasons_by_file == {
        "astray": "route: destination",
        "slow": "timing: transit",
    }
