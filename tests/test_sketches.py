"""Test sketch estimates against exact values, on groups large enough to trigger approximation."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit, make_dt_interval, make_timestamp_ntz

from cargolink.reports import sketches
from tests.builders import day, make_df
from tests.comparison import collect_rows

NUM_CALLS = 120_000


@pytest.fixture(scope="module")
def calls(spark):
    """At site 1, call n lasts n seconds; each ship calls twice in January and once in February."""
    call_id = col("id")
    arrival_time = make_timestamp_ntz(
        *map(lit, (2024, 1 + floor(call_id / 80_000), 1, 0, 0, 0))
    )
    high_volume_df = spark.range(NUM_CALLS).select(
        (call_id % 40_000).alias("vessel"),
        lit(1).alias("poi"),
        arrival_time.alias("date_arrive"),
        (arrival_time + make_dt_interval(secs=call_id)).alias("date_depart"),
    )
    edge_cases = [
        (1, 2, "2024-01-02", "2024-01-01"),
        (None, 2, "2024-01-01", "2024-01-02"),
        (1, None),
    ]
    return high_volume_df.union(
        make_df(spark, "a long, b int, c timestamp_ntz, d timestamp_ntz", edge_cases)
    )


def test_ships_per_site(calls):
    expected_ships = pytest.approx(40_000, rel=0.03)
    assert collect_rows(sketches.estimate_ships_per_site(calls)) == [
        (1, None, NUM_CALLS, expected_ships),
        (1, day("2024-01-01"), 80_000, expected_ships),
        (1, day("2024-02-01"), 40_000, expected_ships),
        (2, None, 1, 1),
        (2, day("2024-01-01"), 1, 1),
    ]


def test_stay_quantiles(calls):
    max_stay_hours = NUM_CALLS / 3600
    expected = [
        pytest.approx(q * max_stay_hours, abs=0.002 * max_stay_hours)
        for q in (0.5, 0.9, 0.99)
    ]
    assert collect_rows(sketches.estimate_stay_quantiles(calls)) == [
        (1, NUM_CALLS, *expected),
        (2, 1, 24, 24, 24),
    ]


def test_frequent_trade_pairs(spark):
    pair_counts = Counter({(f"S{n}", f"C{n}"): 1 for n in range(80_000)})
    pair_counts.update(
        {("A", 'B","'): 5000, ("B", "A"): 90, ("A", "A"): 42, ("A", ""): 9000}
    )
    valid_count = pair_counts.total() - 9000
    bills_df = make_df(
        spark, "shipper string, consignee string", pair_counts.elements()
    )
    frequent_pairs = collect_rows(sketches.find_frequent_trade_pairs(bills_df))
    assert [row[:2] for row in frequent_pairs] == [("A", 'B","'), ("B", "A")]
    assert all(
        abs(count - pair_counts[a, b]) <= 0.0005 * valid_count
        for a, b, count in frequent_pairs
    )


def test_frequent_trade_pairs_is_empty_for_empty_input(spark):
    assert sketches.find_frequent_trade_pairs(
        make_df(spark, "shipper string, consignee string", [])
    ).isEmpty()
