"""Test voyages against hand-computed results. Each ship is one scenario; all bills are dated 15 June."""

import pytest

from cargolink import Reconciliation
from cargolink.sources.schemas import VOYAGE
from tests.builders import (
    LOOKUPS,
    PLACES,
    at,
    make_bill,
    make_port_call,
    make_fleet,
    make_inputs,
)
from tests.comparison import collect_rows

CALLS = [
    *(
        make_port_call(1, 1, "2024-06-14"),
        make_port_call(1, 2, "2024-06-18"),
        make_port_call(1, 3, "2024-06-19"),
    ),
    make_port_call(2, 1, "2024-06-11"),
    *(make_port_call(3, 1, "2024-06-15"), make_port_call(3, 2, "2024-06-15")),
    *(make_port_call(4, 1, "2024-06-15"), make_port_call(4, 9, "2024-06-15")),
    *(make_port_call(4, 8, "2024-06-20"), make_port_call(4, 9, "2026-01-01")),
    *(
        make_port_call(5, 1, "2024-06-15"),
        make_port_call(5, 8, "2024-06-20"),
        make_port_call(5, 9, "2024-06-20"),
    ),
]
BILLS = [
    make_bill("latest in band", 1),
    make_bill("band is open", 2),
    make_bill("tied sites", 3),
    make_bill("any site", 4),
    make_bill("berth only", 4, grade="xylene"),
    make_bill("berth ties with zone", 5, grade="xylene"),
    make_bill("manual site", 4),
    make_bill("manual time", 4),
    make_bill("manual arrival", 2),
    make_bill("no ship", 99),
    make_bill(None, 4),
]
OVERRIDES = [
    ("manual site", "departure", None, 77, None),
    ("manual time", "departure", None, None, "2024-07-01"),
    ("manual arrival", "arrival", None, 78, "2024-01-01"),
    ("no ship", "departure", None, 1, "2024-06-15"),
    (None, "departure", None, 1, "2024-06-15"),
]
EXPECTED = {
    "latest in band": [(2, at("2024-06-18"), None, None)],
    "band is open": [(None, None, None, None)],
    "tied sites": [
        (1, at("2024-06-15"), None, None),
        (2, at("2024-06-15"), None, None),
    ],
    "any site": [(1, at("2024-06-15"), 8, at("2024-06-20"))],
    "berth only": [(1, at("2024-06-15"), 9, at("2026-01-01"))],
    "berth ties with zone": [
        (1, at("2024-06-15"), poi, at("2024-06-20")) for poi in (8, 9)
    ],
    "manual site": [(77, at("2024-06-15"), 8, at("2024-06-20"))],
    "manual time": [(1, at("2024-07-01"), 9, at("2026-01-01"))],
    "manual arrival": [(None, None, 78, at("2024-01-01"))],
    "no ship": [(None, None, None, None)],
    None: [(None, None, None, None)],
}


@pytest.fixture(scope="module")
def voyages(spark):
    fact_tables = {"port_calls": CALLS, "raw_bills": BILLS, "overrides": OVERRIDES}
    inputs = make_inputs(spark, **PLACES, **LOOKUPS, **make_fleet(5), **fact_tables)
    return collect_rows(
        Reconciliation(inputs).snapshot(at("2025-01-01")).select("file", *VOYAGE.names)
    )


@pytest.mark.parametrize("case", EXPECTED)
def test_resolves_departure_and_arrival(voyages, case):
    assert [row[1:] for row in voyages if row[0] == case] == EXPECTED[case]
