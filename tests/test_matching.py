"""Test the match cascade against hand-computed cases. All bills declare the city of terminal 1."""

from datetime import timedelta
from decimal import Decimal

import pytest

from cargolink import Reconciliation, Rules, open_matches
from cargolink.__main__ import main
from cargolink.definitions import build_sql_definition
from cargolink.plans import matching, queries
from cargolink.plans.candidates import get_compatible_departures, with_bill_join_keys
from tests.builders import (
    LOOKUPS,
    PLACES,
    at,
    make_bill,
    make_port_call,
    make_fleet,
    make_inputs,
    write_inputs,
)
from tests.comparison import assert_results_equal, collect_rows, run_sql

# Maps each file to its vessel's departures as (terminal, days, seconds), offset from the bill date.
CASES = {
    "city at the limit": [(1, 14, 4), (2, 0, 0)],
    "city tie": [(1, -2, 0), (1, 2, 3)],
    "city just missed": [(1, 14, 5), (2, -14, 0), (3, 0, 0)],
    "state": [(1, 20, 0), (3, 7, 0)],
    "state missed": [(1, 20, 0), (3, 8, 0)],
    "other state": [(1, -30, 0), (4, 1, 0)],
    "no city match": [(2, 1, 0)],
    "manual": [],
    "manual unused": [(1, 300, 0)],
}
MANUAL_FILES = ["manual", "manual unused"]


@pytest.fixture(scope="module")
def candidates(spark):
    port_calls = [
        make_port_call(vessel, poi, at("2024-06-15") + timedelta(days, seconds))
        for vessel, departures in enumerate(CASES.values(), 1)
        for poi, days, seconds in departures
    ]
    inputs = make_inputs(
        spark,
        **PLACES,
        **LOOKUPS,
        **make_fleet(len(CASES)),
        port_calls=port_calls,
        raw_bills=[make_bill(file, vessel) for vessel, file in enumerate(CASES, 1)],
        overrides=[(file, "departure", None, 1, "2024-06-16") for file in MANUAL_FILES],
    )
    return Reconciliation(inputs).candidates()


@pytest.fixture(scope="module")
def cascade(candidates):
    return matching.MatchCascade(candidates)


def test_each_file_matches_at_first_eligible_tier(cascade):
    assert collect_rows(
        cascade.matches().select("file", "tier", "poi_depart", "time_diff")
    ) == [
        ("city at the limit", "city", 1, 14),
        ("city just missed", "port", 2, -14),
        ("city tie", "city", 1, -2),
        ("city tie", "city", 1, 2),
        ("manual", "city", 1, 1),
        ("state", "state", 3, 7),
    ]


def test_unmatched_files_are_sorted_by_descending_absolute_time_diff(cascade):
    unmatched_df = cascade.unmatched().select(
        "file", "time_diff", "new_matched_poi", "notes"
    )
    assert list(map(tuple, unmatched_df.collect())) == [
        ("manual unused", 300, 1, None),
        ("other state", -30, 4, "Smaller Diff"),
        ("state missed", 20, 3, None),
    ]


def test_port_match_is_missed_without_city_match(candidates):
    missed_df = matching.find_missed_port_matches(candidates)
    assert collect_rows(missed_df.select("file", "poi_depart")) == [
        ("no city match", 2)
    ]


def test_day_thresholds_are_configurable(candidates):
    cascade = matching.MatchCascade(
        candidates, Rules(city_days=1, port_days=2, state_days=8)
    )
    tier_totals_df = cascade.matches().groupBy("tier").sum("time_diff")
    assert collect_rows(tier_totals_df) == [
        ("city", 1),
        ("port", 0),
        ("state", Decimal(7 + 8)),
    ]


def test_placeholder_file_shared_by_many_vessels_gets_all_city_matches(spark, tmp_path):
    vessels = range(1, 32)
    day_offsets = {vessel: [vessel % 9, -(vessel % 5), 12] for vessel in vessels} | {
        1: range(-40, 40)
    }
    port_calls = [
        make_port_call(n, 1, at("2024-06-15") + timedelta(days))
        for n in vessels
        for days in day_offsets[n]
    ]
    raw_bills = [make_bill("N/A", vessel) for vessel in vessels] + [
        make_bill("N/A", 1, bbls=1),
        make_bill("ordinary", 2),
    ]
    tables = {
        **PLACES,
        **LOOKUPS,
        **make_fleet(len(vessels)),
        "port_calls": port_calls,
        "raw_bills": raw_bills,
    }
    input_dir = write_inputs(tmp_path, tables)
    expected = run_sql(build_sql_definition("nearest_by_city"), input_dir)
    assert_results_equal(queries.nearest_by_city(spark, input_dir), expected)


def test_cli_overwrites_stored_matches(spark, tmp_path, capsys):
    port_calls = [
        make_port_call(1, 1, "2024-06-18"),
        make_port_call(2, 1, "2024-09-01"),
        make_port_call(3, 2, "2024-06-15"),
    ]
    raw_bills = [
        make_bill("near", 1),
        make_bill("far", 2),
        make_bill("elsewhere", 3),
        make_bill("other", 1, grade="xylene"),
    ]
    tables = {
        **PLACES,
        **LOOKUPS,
        **make_fleet(3),
        "port_calls": port_calls,
        "raw_bills": raw_bills,
    }
    args = [
        write_inputs(tmp_path / "inputs", tables),
        str(tmp_path / "outputs"),
        "--job",
        "match",
    ]
    main([*args, "--city-days", "100"], spark)
    assert capsys.readouterr().out.splitlines() == [
        "matched: 2 files",
        "no_city_match: 1 files",
    ]
    main(args, spark)
    outputs = open_matches(spark, args[1])
    assert collect_rows(
        outputs.read("matches").select("file", "tier", "time_diff")
    ) == [("near", "city", 3)]
    assert collect_rows(outputs.read("unmatched").select("file", "time_diff")) == [
        ("far", 78)
    ]


def test_candidates_use_imo_or_file_as_join_key(candidates):
    keyed_df = with_bill_join_keys(get_compatible_departures(candidates)).where(
        "date_depart = '2024-06-16'"
    )
    keyed_rows = collect_rows(keyed_df.select("imo", "file", "poi_depart"))
    assert keyed_rows == [(None, "manual", 1), (6, None, 4), (7, None, 2)]
