"""Edge-case tests for the reports, with manually calculated expected results."""

import pytest

from cargolink.inspection.summaries import bills_newest_first
from cargolink.reports import discharges, routes, trade
from cargolink.sources.schemas import SHIPMENTS
from tests.builders import (
    LOOKUPS,
    at,
    make_bill,
    day,
    make_df,
    make_inputs,
    write_inputs,
)
from tests.comparison import collect_rows

DEPARTURES_SCHEMA = """imo long, poi_depart long, date_depart timestamp_ntz, draught_arrive decimal(5,2),
    draught_depart decimal(5,2)"""


def test_bills_sort_by_date_descending_with_nulls_first(spark, tmp_path):
    expected_order = [
        (None, "a"),
        (None, None),
        ("2024-02-01", "a"),
        ("2024-02-01", "b"),
    ]
    expected_order += [("2024-02-01", None), ("2024-01-01", "a")]
    raw_bills = [
        make_bill(file, 1, bill_date)
        for bill_date, file in expected_order[1::2] + expected_order[::2]
    ]
    actual = bills_newest_first(
        spark, write_inputs(tmp_path, {"raw_bills": raw_bills})
    ).collect()
    assert actual == [
        (bill_date and day(bill_date), file) for bill_date, file in expected_order
    ]


def test_monthly_export_volumes_distinguishes_subtotals_from_null_groups(spark):
    schema = """bill_date date, cmdty string, arrive_country string, imo long, bbls long,
        weight_mt int"""
    shipments_df = make_df(
        spark,
        schema,
        [("2024-01-01", None, None, 1, 5), ("2024-01-31", "D", "FL", 1, -2)],
    )
    january = day("2024-01-01")
    assert collect_rows(
        trade.monthly_export_volumes(shipments_df).drop("weight_mt")
    ) == [
        (0, None, None, None, 2, 1, 3),
        (1, january, None, None, 2, 1, 3),
        (2, january, None, None, 1, 1, 5),
        (2, january, "D", None, 1, 1, -2),
        (3, january, None, None, 1, 1, 5),
        (3, january, "D", "FL", 1, 1, -2),
    ]


def test_top_shippers_includes_ties_at_cutoff(spark):
    barrels_by_shipper = {"A": 50, "B": 20, "C": 20, "D": 10, "": 999}
    shipments_df = make_df(
        spark,
        "bill_date date, cmdty string, shipper string, bbls long",
        [("2024-01-01", "D", *entry) for entry in barrels_by_shipper.items()],
    )
    top_df = trade.top_shippers(shipments_df, places=2).select(
        "shipper", "shipper_rank", "market_share"
    )
    assert collect_rows(top_df) == [("A", 1, 0.5), ("B", 2, 0.2), ("C", 2, 0.2)]


def test_destination_mismatches_requires_declared_and_arrival_countries(spark):
    rows = [("AA", "AA", 1)] * 3 + [("AA", "BB", 7), ("AA", None, 1), ("", "BB", 1)]
    shipments_df = make_df(
        spark, "dis_country_decl string, arrive_country string, bbls long", rows
    )
    assert collect_rows(trade.destination_mismatches(shipments_df)) == [
        ("AA", "AA", False, 3, 3, 0.75),
        ("AA", "BB", True, 1, 7, 0.25),
    ]


def test_lane_quantiles_deduplicate_voyages_and_interpolate(spark):
    schema = """load_port long, arrive_port long, imo long, date_depart int, date_arrive int,
        transit_days double"""
    voyages = [(1, 2, 1, 0, days, days) for days in (1, 2, 3, 10, 10, 0, -4)]
    (lane,) = collect_rows(trade.lane_transit_times(make_df(spark, schema, voyages)))
    assert lane == pytest.approx((1, 2, 4, 4, 2.5, 7.9))


def test_cargo_on_water_includes_midnight_departure_and_excludes_midnight_arrival(
    spark,
):
    shipments_df = make_df(
        spark,
        "cmdty string, imo long, bbls long, date_depart timestamp_ntz, date_arrive timestamp_ntz",
        [
            ("D", 1, 10, "2024-01-01", "2024-01-03"),
            ("D", 1, 5, "2024-01-01 00:00:01", "2024-01-03 00:00:01"),
            ("D", 2, 99, "2024-01-01", None),
        ],
    )
    assert collect_rows(trade.cargo_on_water(shipments_df)) == [
        (day("2024-01-01"), "D", 1, 1, 10),
        (day("2024-01-02"), "D", 2, 1, 15),
        (day("2024-01-03"), "D", 1, 1, 5),
    ]


def test_conflicting_lookup_rows_do_not_duplicate_routes(spark):
    sites = [
        (1, 20),
        (1, 10),
        (9, 90, None, None, None, ""),
        (9, 90, None, None, None, "FL"),
    ]
    ports = [(10, "A", None, "TX"), (10, "A", None, "LA")]
    voyage = {"poi_depart": 1, "date_depart": "2024-03-09", "poi_arrive": 9}
    shipments_df = make_df(
        spark,
        SHIPMENTS,
        [{"grade": "DS01", "date_arrive": "2024-03-10 12:00", **voyage}, {}],
    )
    routes_df = routes.with_routes(
        shipments_df, make_inputs(spark, **LOOKUPS, sites=sites, ports=ports)
    )
    assert collect_rows(routes_df.select(routes.ROUTE_COLUMNS[-6:])) == [
        (None,) * 6,
        (10, "LA", 90, "FL", "D", 1.5),
    ]


def test_voyage_cargo_aggregates_total_volume_and_max_draught_rise(spark):
    shipment = {"imo": 1, "poi_depart": 1, "date_depart": "2024-01-01", "bbls": 3}
    shipments_df = make_df(
        spark,
        SHIPMENTS,
        [{**shipment, "grade": grade} for grade in ("A", "A", "")] + [{"imo": 1}],
    )
    departures_df = make_df(
        spark,
        DEPARTURES_SCHEMA,
        [(1, 1, "2024-01-01", 8, 9), (1, 1, "2024-01-01", 8, 12)],
    )
    cargo_df = routes.aggregate_voyage_cargo(shipments_df, departures_df)
    assert collect_rows(
        cargo_df.select("shipments", "grades", "bbls", "draught_rise")
    ) == [(3, 1, 9, 4)]


def test_sites_are_reported_only_for_unlisted_commodities(spark):
    schema = "poi_depart long, poi_arrive long, cmdty string, imo long, bbls long"
    shipments_df = make_df(
        spark,
        schema,
        [(1, 9, "D", 1, 2), (1, 9, "D", 1, 3), (1, None, "G", 1, 7), (5, 5)],
    )
    site_commodities_df = make_inputs(
        spark, site_commodities=[(1, "D", "U")]
    ).site_commodities
    assert collect_rows(
        routes.find_unlisted_site_commodities(shipments_df, site_commodities_df)
    ) == [
        (1, "G", "departure", 1, 1, 7),
        (9, "D", "arrival", 2, 1, 5),
    ]


def test_discharge_window_includes_arrival_and_excludes_next_loading(spark):
    draught_falls = {"01-09": 5, "01-10": 1, "01-12": 0, "01-15": 3, "01-20": 5}
    calls_df = make_df(
        spark,
        "imo long, poi long, date_arrive timestamp_ntz, draught_arrive int, draught_depart int",
        [(1, 9, f"2024-{date}", 10, 10 - fall) for date, fall in draught_falls.items()]
        * 2,
    )
    departures_df = make_df(
        spark, DEPARTURES_SCHEMA, [(1, 1, "2024-01-10"), (1, 1, "2024-01-20")]
    )
    arrivals = {"split": "2024-01-10", "last leg": "2024-01-20", "at sea": None}
    shipments_df = make_df(
        spark,
        SHIPMENTS,
        [
            {"file": file, "imo": 1, "bbls": -8, "date_arrive": date}
            for file, date in arrivals.items()
        ],
    )
    allocated_df = discharges.allocate_discharges(
        shipments_df, discharges.extract_discharges(calls_df), departures_df
    )
    assert collect_rows(
        allocated_df.select("file", "date_discharge", "cargo_share", "allocated_bbls")
    ) == [
        ("at sea", None, 1, -8),
        ("last leg", at("2024-01-20"), 1, -8),
        ("split", at("2024-01-10"), 0.25, -2),
        ("split", at("2024-01-15"), 0.75, -6),
    ]
