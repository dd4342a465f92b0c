"""Boundary case tests for the fleet analyses, with hand-computed expected results."""

import pytest

from cargolink.fleet import filings, tracks
from cargolink.sources.schemas import SHIPMENTS
from cargolink.sources.scratch import stage
from tests.builders import at, make_bill, day, make_df, make_inputs
from tests.comparison import collect_rows

DEPARTURES_SCHEMA = "imo long, poi_depart long, date_depart timestamp_ntz"


def may(date):
    return at(f"2024-05-{date:02}")


@pytest.fixture(scope="module")
def stays(spark):
    intervals = {
        1: [(1, 4), (4, 6)],
        2: [(1, 4), (1, 4)],
        3: [(1, 4), (1, 3), (8, 9)],
        4: [(1, 9), (5, 5)],
        5: [(1, 1), (1, 3)],
    }
    rows = [
        (ship, poi, *map(may, interval))
        for ship in intervals
        for poi, interval in enumerate(intervals[ship])
    ]
    return stage(
        tracks.flag_overlapping_stays(make_inputs(spark, port_calls=rows).port_calls)
    )


def test_stays_with_same_start_overlap_unless_intervals_are_identical(stays):
    assert collect_rows(tracks.find_shared_transponders(stays)) == [
        (3, 3, 2, 2 / 3),
        (4, 2, 2, 1),
    ]


def test_flags_only_voyage_endpoints_from_overlapping_stays(spark, stays):
    voyage = {
        "poi_depart": 0,
        "date_depart": may(4),
        "poi_arrive": 2,
        "date_arrive": may(8),
    }
    shipments_df = make_df(
        spark, SHIPMENTS, [{"imo": 70, **voyage}, {"imo": 71, **voyage}, {"imo": 72}]
    )
    vessels_df = make_inputs(
        spark, vessels=[(3, 70), (3, 70), (4, 70), (1, 71), (4, 72)]
    ).vessels
    flagged_df = tracks.flag_shared_voyages(shipments_df, stays, vessels_df)
    assert collect_rows(flagged_df.select("imo", *flagged_df.columns[-3:])) == [
        (70, 2, True, False),
        (71, 0, False, False),
        (72, 1, False, False),
    ]


def test_merges_port_calls_across_gap_of_exactly_one_hour(spark):
    intervals = [
        ("01:00", "02:00"),
        ("03:00", "04:00"),
        ("05:00:01", "06:00"),
        ("09:00", "08:00"),
    ]
    calls = [
        (1, 1, f"2024-05-01 {start}", f"2024-05-01 {end}") for start, end in intervals
    ]
    merged_df = tracks.merge_port_stays(make_inputs(spark, port_calls=calls).port_calls)
    assert [(row[2].hour, row[3].hour, row[4]) for row in collect_rows(merged_df)] == [
        (1, 4, 2),
        (5, 6, 1),
    ]


def test_counts_distinct_encounters_within_one_hour_of_port_call(spark):
    times = ["08:59:59", "09:00", "13:00", "13:00:01"]
    encounters = [
        (*ships, f"2024-05-01 {time}")
        for time in times
        for ships in ((1, 2), (2, 1), (1, 1))
    ]
    inputs = make_inputs(
        spark,
        encounters=encounters,
        port_calls=[(1, 1, "2024-05-01 10:00", "2024-05-01 12:00")],
    )
    (row,) = collect_rows(
        tracks.count_call_encounters(inputs.port_calls, inputs.encounters)
    )
    assert row[-3:] == (2, at("2024-05-01 09:00"), at("2024-05-01 13:00"))


def test_stops_are_numbered_from_latest_strictly_earlier_loading(spark):
    stops = [
        (1, poi, may(date)) for poi, date in ((9, 1), (8, 3), (9, 3), (9, 5), (9, 6))
    ]
    arrivals_df = make_df(
        spark, "imo long, poi_arrive long, date_arrive timestamp_ntz", stops
    )
    voyage_stops_df = tracks.assign_foreign_stops_to_voyages(
        make_df(spark, DEPARTURES_SCHEMA, [(1, 1, may(2)), (1, 1, may(5))]), arrivals_df
    )
    assert collect_rows(
        voyage_stops_df.select("date_arrive", "date_depart", "stop_number")
    ) == [
        (may(1), None, None),
        *[(may(3), may(2), 1)] * 2,
        (may(5), may(2), 2),
        (may(6), may(5), 1),
    ]


def test_reused_ship_name_starts_new_validity_period(spark):
    dated_names = [("ann", 1), ("ANN ", 2), ("zoe", 2), ("bea", 3), ("", 4), ("ann", 5)]
    inputs = make_inputs(
        spark,
        filings=[(name, 1, "111", may(date).date()) for name, date in dated_names],
    )
    assert collect_rows(
        filings.build_ship_name_history(inputs.filings).drop("imo")
    ) == [
        ("ANN", day("2024-05-01"), day("2024-05-03"), 2),
        ("ANN", day("2024-05-05"), None, 1),
        ("BEA", day("2024-05-03"), day("2024-05-05"), 1),
    ]


def test_resolves_ship_name_to_latest_tanker_filing_as_of_bill_date(spark):
    filing_rows = [
        (1, "111", "2024-05-02"),
        (2, "111", "2024-05-04"),
        (3, "999", "2024-05-05"),
    ]
    raw_bills = [make_bill(str(date), 1, f"2024-05-0{date}") for date in (1, 3, 4, 6)]
    inputs = make_inputs(
        spark,
        raw_bills=raw_bills,
        filings=[("SHIP 1", *filing) for filing in filing_rows],
    )
    resolved_df = filings.resolve_vessels_as_of(inputs.raw_bills, inputs.filings)
    assert collect_rows(resolved_df.select("file", "imo")) == [
        ("1", None),
        ("3", 1),
        ("4", 2),
        ("6", 2),
    ]


def test_departure_equidistant_from_two_filings_matches_both(spark):
    inputs = make_inputs(
        spark, filings=[("A", 1, None, f"2024-05-0{date}") for date in (1, 2, 2)]
    )
    departures_df = make_df(
        spark, DEPARTURES_SCHEMA, [(1, 1, "2024-05-01 12:00"), (2, 1, "2024-05-01")]
    )
    nearest_df = filings.find_nearest_filings(departures_df, inputs.filings).select(
        "imo", "time_diff"
    )
    assert collect_rows(nearest_df) == [(1, -0.5), (1, 0.5), (2, None)]
