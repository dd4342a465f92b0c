"""Tests for movement cleaning and bill resolution, with hand-computed expected results."""

from decimal import Decimal

import pytest

from cargolink import Rules
from cargolink.plans import cargo, movements, ships
from cargolink.plans.bills import normalize_bills
from cargolink.quality.profiling import profile_inputs
from cargolink.sources.schemas import INPUT_SCHEMAS
from tests.builders import (
    LOOKUPS,
    PLACES,
    make_bill,
    make_port_call,
    make_fleet,
    make_df,
    make_inputs,
)
from tests.comparison import collect_rows

ZONE = 104142
GAS, OTHER_GAS, OIL, INLAND, UNTYPED, UNRATED = range(1, 7)
VESSEL_REGISTRY = {
    "vessels": make_fleet(20)["vessels"],
    "tankers": [
        (GAS, "LPG Tanker", "In Service"),
        (OTHER_GAS, "Pressurised lpg carrier", "In Service"),
        (OIL, "Products Tanker", "In Service"),
        (INLAND, "Inland tanker", "In Service"),
        (UNTYPED, None, "In Service"),
        (UNRATED, "Products Tanker", None),
    ],
}
MIXED_PAIRS = [(GAS, OIL), (OIL, GAS), (GAS, 99)]
OTHER_PAIRS = [(GAS, None), (GAS, OTHER_GAS), (OIL, 99)]


def test_drops_encounters_between_gas_carriers_and_other_ship_types(spark):
    inputs = make_inputs(spark, **VESSEL_REGISTRY, encounters=MIXED_PAIRS + OTHER_PAIRS)
    assert (
        collect_rows(movements.clean_encounters(inputs).drop("date_start"))
        == OTHER_PAIRS
    )


def test_keeps_mixed_encounters_when_a_gas_carrier_has_null_tracking_id(spark):
    registry = {
        **VESSEL_REGISTRY,
        "vessels": [*VESSEL_REGISTRY["vessels"], (None, GAS)],
    }
    inputs = make_inputs(spark, **registry, encounters=MIXED_PAIRS)
    assert movements.clean_encounters(inputs).count() == len(MIXED_PAIRS)


def test_monitored_zone_call_requires_seagoing_encounter_within_time_window(spark):
    stay = ("2024-05-01 10:00", "2024-05-02 10:00")
    inputs = make_inputs(
        spark,
        **VESSEL_REGISTRY,
        sites=[(ZONE, 10, "Lightering Zone"), (8, 90, "Lightering Zone")],
        port_calls=[(ship, ZONE, *stay) for ship in (10, 10, 11, 12, 13, 14, 15, 16)]
        + [(17, ZONE, stay[0], None), (18, 8, *stay), (19, None, *stay)],
        encounters=[
            (10, OIL, "2024-05-01 09:00:00"),
            (11, OIL, "2024-05-01 08:59:59"),
            (12, UNRATED, "2024-05-02 11:00:00"),
            (OIL, 13, "2024-05-01 12:00"),
            (14, UNTYPED, "2024-05-01 12:00"),
            (15, INLAND, "2024-05-01 12:00"),
            (16, GAS, "2024-05-01 12:00"),
            (17, OIL, "2024-05-01 12:00"),
        ],
    )
    valid_calls_df = movements.corroborate_lightering(inputs).select("vessel")
    assert collect_rows(valid_calls_df) == [(10,), (12,), (18,)]


def test_monitored_zone_also_listed_as_terminal_still_requires_encounter(spark):
    places = {
        **PLACES,
        "sites": [(ZONE, 10, "Lightering Zone", "D"), (ZONE, 10, "Terminal", "D")],
    }
    calls = [
        make_port_call(10, ZONE, "2024-05-01"),
        make_port_call(11, ZONE, "2024-05-01"),
    ]
    encounters = [(10, OIL, "2024-05-01")]
    inputs = make_inputs(
        spark, **VESSEL_REGISTRY, **places, port_calls=calls, encounters=encounters
    )
    assert collect_rows(movements.loading_departures(inputs).select("vessel")) == [
        (10,)
    ]


@pytest.mark.parametrize(
    ("gas_sites", "kept_sites"), [([1], [None, 1]), ([1, None], [None, 1, 2]), ([], [])]
)
def test_keeps_gas_carrier_calls_only_at_sites_that_may_handle_gas(
    spark, gas_sites, kept_sites
):
    calls = [(ship, poi) for ship in (GAS, OIL) for poi in (None, 1, 2)]
    site_commodities = [(poi, "P") for poi in gas_sites] + [(2, "D")]
    inputs = make_inputs(
        spark, **VESSEL_REGISTRY, port_calls=calls, site_commodities=site_commodities
    )
    valid_calls_df = movements.clean_port_calls(inputs).select("vessel", "poi")
    assert (
        collect_rows(valid_calls_df) == [(GAS, poi) for poi in kept_sites] + calls[3:]
    )


def test_unchanged_draught_counts_as_loading_unless_strict(spark):
    calls = [
        make_port_call(10 + draught_change, 1, "2024-05-01", draught_change)
        for draught_change in (-1, 0, 1)
    ]
    inputs = make_inputs(spark, **VESSEL_REGISTRY, **PLACES, port_calls=calls)
    assert collect_rows(movements.loading_departures(inputs).select("imo")) == [
        (10,),
        (11,),
    ]
    strict_df = movements.loading_departures(inputs, Rules(strict_loading=True))
    assert collect_rows(strict_df.select("imo")) == [(11,)]


def test_current_ship_name_requires_latest_filing_for_both_name_and_imo(spark):
    old, new = "2023-01-01", "2024-01-01"
    filings = [
        ("former", 1, "111", old),
        (" renamed ", 1, "111", new),
        ("retyped", 2, "111", old),
        ("retyped", 2, "999", new),
        ("shared", 3, "112", new),
        ("SHARED", 4, "229", new),
        ("lost number", 5, "111", old),
        ("lost number", None, "111", new),
        ("lost name", 6, "111", old),
        (None, 6, "111", new),
        ("undated", 7, "111", None),
        ("", 8, "111", old),
    ]
    names_df = ships.current_ship_names(make_inputs(spark, filings=filings).filings)
    expected = [("", 8), ("RENAMED", 1), ("SHARED", 3), ("SHARED", 4)]
    assert collect_rows(names_df.drop("filing_date")) == expected


def test_crude_formula_is_configurable(spark):
    inputs = make_inputs(
        spark,
        cargo_catalog=[("K", "crude", None, 35)],
        aliases=[("oil", "crude", "K")],
        raw_bills=[{"grade": "Oil", "weight_mt": 10}],
    )
    factors_df = cargo.compute_crude_factors(inputs.cargo_catalog)
    assert collect_rows(factors_df) == [("K", 35, Decimal("7.408375"))]
    imputed_df = cargo.impute_quantities(
        inputs, Rules(crude_formula=lambda api: api / 5)
    )
    assert collect_rows(imputed_df) == [(None, "K", 70, 10)]


@pytest.mark.parametrize(
    ("crudes", "expected"),
    [
        (["BOTH"], [("BOTH", "CRUDE"), ("DS", "DISTILLATE"), ("UNKNOWN", None)]),
        (["BOTH", None], [("BOTH", "CRUDE")]),
    ],
)
def test_crude_code_takes_precedence_over_product_code(spark, crudes, expected):
    catalog = [(code, "crude") for code in crudes]
    catalog += [
        (code, "product", None, None, "DISTILLATE") for code in ("BOTH", "BOTH", "DS")
    ]
    grades_df = make_df(spark, "grade string", [("BOTH",), ("DS",), ("UNKNOWN",)])
    classified_df = cargo.with_commodity(
        grades_df, make_inputs(spark, cargo_catalog=catalog).cargo_catalog
    )
    assert collect_rows(classified_df.drop("cmdty")) == expected


def test_normalize_bills_preserves_all_bills_and_versions(spark):
    raw_bills = [
        make_bill("A ", 1, grade=" Diesel "),
        make_bill("A ", 1, grade=" diesel"),
        make_bill("A ", 2),
        {},
    ]
    bills_df = normalize_bills(
        make_inputs(spark, **make_fleet(2), **LOOKUPS, raw_bills=raw_bills)
    )
    columns = ["file", "imo", "grade", "description", "port_custom", "weight_mt"]
    assert collect_rows(bills_df.select(columns)) == [
        (None, None, "", None, None, 0),
        ("A ", 1, "DS01", " DIESEL", 10, 100),
        ("A ", 2, "DS01", "DIESEL", 10, 100),
    ]


def test_profile_includes_empty_tables(spark):
    profile = collect_rows(
        profile_inputs(make_inputs(spark, vessels=[(1, None), (1, None), (2, 5)]))
    )
    assert len(profile) == sum(map(len, INPUT_SCHEMAS.values()))
    assert [row for row in profile if row[2:] != (0, 0, 0, 0)] == [
        ("vessels", "imo", 3, 1, 2, 1),
        ("vessels", "vessel", 3, 1, 0, 2),
    ]
