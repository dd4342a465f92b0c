"""Test audits, worklists and run accounting against hand-computed boundary cases."""

import pytest

from cargolink import Reconciliation
from cargolink.publishing import accounting, previews
from cargolink.quality import audits, worklists
from cargolink.sources.schemas import SHIPMENTS
from tests.builders import (
    LOOKUPS,
    PLACES,
    at,
    make_bill,
    make_port_call,
    day,
    make_fleet,
    make_df,
    make_inputs,
)
from tests.comparison import collect_rows

BILLS_SCHEMA = "file string, imo long, bill_date date, update_time timestamp_ntz"
DEPARTURES_SCHEMA = """imo long, poi_depart long, date_depart timestamp_ntz, draught_rose boolean,
    draught_arrive int, draught_depart int"""
MATCHES_SCHEMA = "file string, poi_depart long, date_depart timestamp_ntz"
RUN_TIME = at("2025-01-01")


@pytest.fixture(scope="module")
def run(spark):
    raw_bills = [
        make_bill("good", 1),
        make_bill("no ship", 9),
        make_bill("undated", 1, None),
        make_bill(None, 1),
    ]
    raw_bills += [
        make_bill("too old", 1, "2019-12-31"),
        make_bill("two ships", 1),
        make_bill("two ships", 2),
    ]
    raw_bills += [
        make_bill("respelt", 9, update_time="2024-06-15"),
        make_bill("respelt", 1, update_time="2024-06-16"),
    ]
    raw_bills += [
        make_bill("idle", 9, update_time="2024-06-15"),
        make_bill("idle", 3, update_time="2024-06-16"),
    ]
    port_calls = [
        make_port_call(1, 1, "2024-06-15"),
        make_port_call(2, 2, "2024-06-15"),
    ]
    port_calls += [
        make_port_call(1, 9, "2024-06-20"),
        make_port_call(2, 9, "2024-06-21"),
    ]
    inputs = make_inputs(
        spark,
        **PLACES,
        **LOOKUPS,
        **make_fleet(3),
        raw_bills=raw_bills,
        port_calls=port_calls,
    )
    return Reconciliation(inputs)


def test_accounting_reports_outcome_and_join_fanout_per_file(run):
    parts = run.parts()
    assert collect_rows(
        accounting.bill_outcomes(run.inputs.raw_bills, parts, RUN_TIME)
    ) == [
        (None, "no_file", 1, 1),
        ("good", "published", 1, 1),
        ("idle", "published", 2, 2),
        ("no ship", "no_imo", 1, 1),
        ("respelt", "several_rows", 2, 3),
        ("too old", "bad_date", 1, 1),
        ("two ships", "several_rows", 2, 8),
        ("undated", "no_date", 1, 1),
    ]
    assert collect_rows(accounting.find_duplicate_files(parts)) == [
        ("respelt", 2, "date_depart,poi_depart"),
        ("two ships", 8, "date_arrive,imo,poi_depart"),
    ]


def test_shipment_with_corrected_vessel_name_is_recoverable(run):
    recoverable_df = previews.find_recoverable_shipments(run, RUN_TIME)
    assert collect_rows(
        recoverable_df.select("file", "imo", "poi_depart", "poi_arrive")
    ) == [("respelt", 1, 1, 9)]


def test_change_feed_ignores_audit_timestamp_changes(spark):
    def make_shipments(audit_time, **barrels_by_file):
        rows = [
            {"file": f, "bbls": n, "update_time_arr": audit_time}
            for f, n in barrels_by_file.items()
        ]
        return make_df(spark, SHIPMENTS, rows)

    changes_df = accounting.build_change_feed(
        make_shipments("2024-01-01", a=1, b=2, c=3),
        make_shipments("2025-01-01", b=2, c=1, d=4),
    )
    expected = [
        ("a", "delete", None, -1),
        ("c", "update", "bbls", -2),
        ("d", "insert", None, 4),
    ]
    assert collect_rows(changes_df) == expected


def test_band_bounds_are_exclusive(spark):
    bills_df = make_df(spark, BILLS_SCHEMA, [("A", 1, "2024-05-10", "2024-05-14")] * 2)
    boundary_df = make_df(
        spark,
        DEPARTURES_SCHEMA,
        [(1, 1, f"2024-05-{n:02}", True, 8, 9) for n in (6, 14)],
    )
    assert collect_rows(
        audits.compute_band_sensitivity(bills_df, boundary_df, [4, 5])
    ) == [(4, 1, 0, 0), (5, 0, 0, 1)]
    assert audits.find_departures_without_bills(bills_df, boundary_df).count() == 2
    suggestions_df = audits.suggest_bill_dates(bills_df, boundary_df).select(
        "file", "suggested_date"
    )
    assert collect_rows(suggestions_df) == [("A", day("2024-05-14"))]

    in_band_df = make_df(
        spark, DEPARTURES_SCHEMA, [(1, 1, "2024-05-06 00:00:01", True, 8, 9)]
    )
    assert audits.find_departures_without_bills(bills_df, in_band_df).count() == 0
    assert audits.suggest_bill_dates(bills_df, in_band_df).count() == 0


def test_override_confirms_departure_within_one_hour_at_same_poi(spark):
    expected_verdicts = {
        ("A", None, None): "empty",
        ("A", None, at("2024-05-01 11:00")): "confirms",
        ("A", 1, None): "confirms",
        ("A", 1, at("2024-05-01 13:00:01")): "changes",
        ("A", 2, at("2024-05-01 12:00")): "changes",
        ("B", 1, None): "fills_gap",
        ("C", 1, None): "no_bill",
    }
    inputs = make_inputs(
        spark,
        overrides=[
            (file, "departure", None, *departure)
            for file, *departure in expected_verdicts
        ],
    )
    tracked_df = make_df(spark, MATCHES_SCHEMA, [("A", 1, "2024-05-01 12:00"), ("B",)])
    audit_rows = collect_rows(audits.override_audit(tracked_df, inputs.overrides))
    assert {row[:3]: row[3] for row in audit_rows} == expected_verdicts


def test_compare_matchers_classifies_departure_set_overlap(spark):
    def make_matches(**pois_by_file):
        return make_df(
            spark,
            MATCHES_SCHEMA,
            [(f, poi, "2024-05-01") for f in pois_by_file for poi in pois_by_file[f]],
        )

    band_matches_df = make_matches(
        same=[1, 1], overlap=[1, 2], different=[1], band_only=[1]
    )
    cascade_matches_df = make_matches(
        same=[1], overlap=[2], different=[2], cascade_only=[1]
    )
    verdicts = collect_rows(
        audits.matcher_agreement(band_matches_df, cascade_matches_df).select(
            "file", "verdict"
        )
    )
    assert len(verdicts) == 5 and all(file == verdict for file, verdict in verdicts)


def test_worklists_report_unresolved_and_ambiguous_names_with_bill_counts(spark):
    aliases = [*LOOKUPS["aliases"], ("acme", "company", "A"), ("ACME ", "company", "B")]
    aliases += [("bolt", "company", "B")] * 2
    raw_bills = [
        make_bill("A", 1, shipper="acme", consignee="Acme"),
        make_bill("B", 1, shipper="bolt", consignee=" "),
    ]
    raw_bills += [make_bill("C", 12, port="diesel"), make_bill("C", 12)]
    inputs = make_inputs(
        spark, **{**LOOKUPS, "aliases": aliases}, **make_fleet(3), raw_bills=raw_bills
    )
    assert collect_rows(worklists.find_ambiguous_aliases(inputs)) == [
        ("company", "ACME", 2, 1)
    ]
    unresolved_df = worklists.find_unresolved_names(inputs).drop("last_update")
    assert collect_rows(unresolved_df) == [
        ("port", "DIESEL", 1, 1),
        ("vessel", "SHIP 12", 2, 1),
    ]
    suggestions_df = worklists.suggest_vessel_matches(inputs).select(
        "imo", "edits", "bills"
    )
    assert collect_rows(suggestions_df) == [(1, 1, 2), (2, 1, 2)]


def test_quantities_exactly_at_threshold_do_not_conflict(spark):
    raw_bills = [
        make_bill(n, 1, bbls=n, weight_mt=100)
        for n in ("599.999", "600", "937.5", "937.501", "-1")
    ]
    conflicts_df = worklists.find_quantity_conflicts(
        make_inputs(spark, **LOOKUPS, raw_bills=raw_bills)
    )
    assert collect_rows(conflicts_df.select("file")) == [("599.999",), ("937.501",)]
