"""Generate small synthetic input tables with frequent edge cases and data quality issues.

Values are drawn from narrow ranges to force collisions: timestamps tie or fall exactly on a
boundary, duplicate keys have conflicting values, and any column may be null.
"""

import random
from datetime import date, datetime, timedelta

from cargolink.sources.schemas import INPUT_SCHEMAS

FIRST_DAY = datetime(2024, 8, 20)
SHIPS = range(1, 13)
HOME_SITES = [1, 2, 3, 4, 5, 6]
FOREIGN_SITES = [11, 12, 13, 14]
LIGHTERING_ZONES = [104142, 105016]

# Seconds from midnight, chosen to be near gap rounding boundaries or one encounter margin apart.
OFFSETS = [0, 0, 1, 4, 4.32, -4.32, 5, 108, -108, 1e-6, 3600, 7200, 43200, 43200, 46800]

# Dates on and just outside the boundaries of the five-year windows around the run dates.
EDGE_DATES = [
    "2019-09-30",
    "2019-10-01",
    "2019-12-31",
    "2020-01-01",
    "2030-01-01",
    "2030-01-02",
]

SHIP_NAMES = (
    "ALDER BIRCH CEDAR DOGWOOD ELM FIR GINKGO HAZEL IROKO JUNIPER KAURI LÄRCHE".split()
)
COMPANIES = [
    "Acme Fuels",
    "ACME FUELS LTD",
    "Borealis Trading",
    "Corvus Oil",
    "Delta Refining",
]
UNKNOWN_TEXTS = [
    "",
    "TO ORDER",
    "acme fuels\t",
    "BOREALIS TRADINGS",
    "Corvus\u00a0Oil",
    'a"b\\c\n',
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_date() -> date:
        return FIRST_DAY.date() + timedelta(days=rng.randrange(90))

    def random_timestamp() -> datetime:
        return FIRST_DAY + timedelta(days=rng.randrange(90), seconds=pick(OFFSETS))

    def add_noise(text: str) -> str:
        return pick([text, text, text.lower(), f" {text}  "])

    def noisy_ship_name(ship: int) -> str:
        return add_noise(SHIP_NAMES[ship - 1])

    def random_file_id() -> str:
        return f"F{rng.randrange(900)}"

    def random_company() -> str:
        return add_noise(pick(COMPANIES * 4 + UNKNOWN_TEXTS))

    calls = []
    for _ in range(520):
        arrival = random_timestamp()
        departure = arrival + timedelta(hours=pick([0, 24, 24, 48, 1, -24, 240]))
        ship, site = pick([*SHIPS[:10], 1, 1, 1, 77]), pick(
            HOME_SITES + FOREIGN_SITES + LIGHTERING_ZONES
        )
        calls.append(
            (ship, site, arrival, departure, pick([8, 9]), pick([8, 9, 10, 10]))
        )
        if rng.random() < 0.1:
            calls.append(
                (
                    ship,
                    pick(HOME_SITES + FOREIGN_SITES + [99]),
                    arrival,
                    departure,
                    8,
                    10,
                )
            )
    margins = [timedelta(seconds=seconds) for seconds in (-3601, -3600, 3600, 3601)]
    encounters = [
        (ship, pick([*SHIPS, 77]), pick(times) + pick(margins))
        for ship, _, *times in (row[:4] for row in rng.sample(calls, 220))
    ]
    bills = [
        (
            random_file_id(),
            random_date() if rng.random() < 0.9 else pick(EDGE_DATES),
            (
                noisy_ship_name(pick(SHIPS))
                if rng.random() < 0.9
                else pick(["", "ALDRE", "CEDR", "LARCHE", "X"])
            ),
            "FLAG",
            add_noise(
                pick(
                    ["diesel"] * 5
                    + ["petrol", "xylene", "sweet", "blend", "tar", "mystery"]
                )
            ),
            random_company(),
            random_company(),
            random_company(),
            add_noise(
                pick(["north", "north", "south", "east", "inlet", "twin", "nowhere"])
            ),
            add_noise(pick(["far", "far", "farther", "nowhere"])),
            pick([None, 0, -75, 750, "600.5", 600, "937.5", 31500]),
            pick([None, None, 0, 100, 100, "0.2", "-0.2"]),
            random_timestamp(),
        )
        for _ in range(420)
    ]
    overrides = [
        (
            pick(bills)[0] if rng.random() < 0.95 else "NO SUCH FILE",
            pick(["imo", "departure", "departure", "departure", "arrival"]),
            100 + pick(SHIPS),
            pick([None, *HOME_SITES, 11, 99]),
            pick([None, random_timestamp(), random_timestamp(), random_timestamp()]),
        )
        for _ in range(190)
    ]
    filings = [
        (noisy_ship_name(ship), 100 + ship, "111", "2024-09-01") for ship in SHIPS
    ]
    filings += [
        (
            noisy_ship_name(pick(SHIPS)),
            100 + pick(SHIPS),
            pick(["112", "999"]),
            random_date() - timedelta(88),
        )
        for _ in range(60)
    ]
    filings += [
        ("BIRCH", 113, "140", "2024-09-01"),
        ("NEW HAZEL", 108, "229", "2024-10-01"),
    ]
    fact_tables = {
        "port_calls": calls,
        "encounters": encounters,
        "raw_bills": bills,
        "overrides": overrides,
    }
    tables = {
        name: _inject_nulls_and_duplicates(name, rows, rng)
        for name, rows in fact_tables.items()
    }
    tables["filings"] = filings + _inject_nulls_and_duplicates(
        "filings", rng.sample(filings, 30), rng
    )
    return {**tables, **_build_lookup_tables()}


def _inject_nulls_and_duplicates(
    table_name: str, rows: list[tuple], rng: random.Random
) -> list[tuple]:
    """Return the rows shuffled, with a few values set to null and a few rows duplicated."""
    preserve_mask = [name == "kind" for name in INPUT_SCHEMAS[table_name].names]
    rows = [
        tuple(
            value if preserve or rng.random() > 0.03 else None
            for preserve, value in zip(preserve_mask, row)
        )
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 15)
    rng.shuffle(rows)
    return rows


def _build_lookup_tables() -> dict[str, list[tuple]]:
    return {
        "vessels": [(ship, 100 + ship) for ship in SHIPS]
        + [(3, 103), (9, 110), (101, 109), (None, 101), (4, None)],
        "tankers": [
            (101, "Products Tanker", "In Service"),
            (102, "Products Tanker", None),
            (103, "Crude Oil Tanker", "In Service"),
            (104, "Inland tanker", "In Service"),
            (105, "Chemical/Lpg Tanker", "In Service"),
            (106, "LPG Tanker", "In Service"),
            (106, "Products Tanker", "Laid Up"),
            (107, None, "In Service"),
            (108, "Inland Tanker", "In Service"),
            (109, "Products Tanker", "in service"),
            (None, "LPG Tanker", None),
        ],
        "sites": [
            (1, 10, "Terminal", "DG", "AAA", "US"),
            (2, 10, "Terminal", "DGP", "BBB", "US"),
            (2, 20, "Refinery", "D", "BBB", "US"),
            (3, 20, "Terminal", "DGC", "CCC", "US"),
            (4, 30, "Terminal", "D", "", ""),
            (5, 30, "Terminal", "DK", "EEE", "US"),
            (6, 10, "Anchorage", "", "AAA", "US"),
            (104142, 10, "Lightering Zone", "CD", "AAA", "US"),
            (104142, 10, "Terminal", "D", None, "US"),
            (105016, 91, "Lightering Zone", "CD", "YYY", "FB"),
            (11, 90, "Terminal", "DP", "ZZZ", "FA"),
            (12, 90, "Lightering Zone", "D", "ZZZ", ""),
            (13, 91, None, "D", "YYY", "FB"),
            (13, 90, "Terminal", None, "YYY", "FA"),
            (14, 91, "Terminal", "D", "YYY", "FB"),
            (15, 55, "Terminal", "D", "XXX", "FC"),
            (None, 10, "Terminal", "D", "AAA", "US"),
        ],
        "ports": [
            (10, "NORTH", "UNITED STATES", "TX"),
            (20, "SOUTH", "UNITED STATES", "TX"),
            (20, "SOUTH", "United States", "LA"),
            (30, "EAST", "UNITED STATES", "LA"),
            (30, "EAST TOO", None, None),
            (90, "FAR", "FARLAND", None),
            (91, "FARTHER", "FARBERIA", None),
            (None, "LOST", "UNITED STATES", "TX"),
        ],
        "site_commodities": [
            (poi, "D", "L") for poi in (1, 2, 3, 4, 5, 11, 12, *LIGHTERING_ZONES)
        ]
        + [(1, "D", "U"), (1, "G", None), (2, "G", "B"), (3, "G", "L"), (3, "C", "L")]
        + [(2, "P", "L"), (11, "P", "U"), (5, "K", "L"), (1, "K", "L"), (13, None, "U")]
        + [(None, "D", "L")],
        "cargo_catalog": [
            ("DS", "product", "7.5", None, "DISTILLATE"),
            ("MG", "product", None, None, "OXYGENATE"),
            ("pc1", "product", 0, None, "CHEMICAL"),
            ("BL", "product", "6.5", None, "DISTILLATE"),
            ("BL", "crude", None, 35),
            ("SW", "crude", None, "41.25"),
            ("SW", "crude", None, "41.25"),
            ("TR", "crude", None, None),
            (None, "product", 8, None, "DISTILLATE"),
            ("DISTILLATE", "report", None, None, None, "D"),
            ("OXYGENATE", "report", None, None, None, "G"),
            ("OXYGENATE", "report", None, None, None, "K"),
            ("CRUDE", "report", None, None, None, "C"),
        ],
        "aliases": [
            ("Diesel ", "product", "DS"),
            ("DIESEL", "product", "DS"),
            ("petrol", "product", "MG"),
            ("xylene", "product", "pc1"),
            ("blend", "product", "BL"),
            ("blend", "crude", "BL"),
            ("sweet", "crude", "SW"),
            ("tar", "crude", None),
            (None, "crude", "TR"),
            ("acme fuels", "company", "A1"),
            ("Acme Fuels Ltd", "company", "A1 "),
            ("borealis trading", "company", "B1"),
            ("corvus oil", "company", "C1"),
            ("delta refining", "company", "D1"),
            ("to order", "company", None),
            ("to order", "company", "B1"),
            ("a1", "company", "B1"),
            ("B1", "company", "Z9"),
            ("B1", "company", "B1"),
            ("B1", "company", "H1"),
            ("C1", "company", "C2"),
            ("C2", "company", "C3"),
            ("C3", "company", "C2"),
            ("north", "port", None, 10, "AAA", "US"),
            ("south", "port", None, 20, "CCC", "US"),
            ("east", "port", None, 30, "EEE", "US"),
            ("inlet", "port", None, 10, "III", "US"),
            ("twin", "port", None, 10, "BBB", "US"),
            ("twin", "port", None, None, "CCC", "US"),
            ("far", "port", None, 90, "ZZZ", "FA"),
            ("farther", "port", None, 91, None, "FB"),
        ],
    }
