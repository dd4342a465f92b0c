from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import array, col

from cargolink.functions import quantities, text, time
from tests.builders import at, make_df


def evaluate(spark, schema, rows, expression):
    return (
        make_df(spark, schema, rows).select(expression).toArrow().column(0).to_pylist()
    )


def test_normalize_lookup_key_trims_only_ascii_spaces(spark):
    raw_values = [("  mv Ñandú ",), ("\tx\u00a0",), ("",), (None,)]
    keys = evaluate(spark, "s string", raw_values, text.normalize_lookup_key("s"))
    assert keys == ["MV ÑANDÚ", "\tX\u00a0", "", None]


def test_composite_key_avoids_collisions(spark):
    parts = [
        ("ab", "c"),
        ("a", "bc"),
        ("a#1 b", ""),
        ("a", "b#0 "),
        ("", ""),
        ("a", None),
    ]
    keys = evaluate(
        spark, "a string, b string", parts, text.composite_key(col("a"), col("b"))
    )
    assert len(set(keys)) == len(parts)
    assert keys[-1] is None


def test_trigrams_are_distinct_and_require_three_characters(spark):
    texts = [("ABABA",), ("AB",), ("",), (None,)]
    trigrams = evaluate(spark, "s string", texts, text.trigrams(col("s")))
    assert trigrams == [["ABA", "BAB"], [], [], []]


def test_gaps_round_half_away_from_zero(spark):
    expected = {
        1: "0.0000",
        4.319999: "0.0000",
        4.32: "0.0001",
        -4.32: "-0.0001",
        108: "0.0013",
        -108: "-0.0013",
        14 * 86400 + 4: "14.0000",
        14 * 86400 + 5: "14.0001",
    }
    rows = [
        (at("2024-03-01") + timedelta(seconds=seconds), "2024-03-01")
        for seconds in expected
    ]
    gap_expr = time.ticks_as_days(time.gap_ticks(col("t"), col("d")))
    gaps = evaluate(spark, "t timestamp_ntz, d date", rows, gap_expr)
    assert gaps == [Decimal(days) for days in expected.values()]


def test_epoch_micros_ignores_session_daylight_saving(spark):
    dst_gap_time = at("2024-03-10 02:30")
    micros = evaluate(
        spark, "t timestamp_ntz", [(dst_gap_time,)], time.epoch_micros(col("t"))
    )
    assert micros == [dst_gap_time.replace(tzinfo=UTC).timestamp() * 1e6]


def test_audit_timestamp_assumes_utc_unless_timezone_aware(spark):
    for run_time in ("2025-01-01T00:00", "2025-01-01T02:00+02:00"):
        timestamps = evaluate(
            spark, "n int", [(1,)], time.audit_timestamp(at(run_time))
        )
        assert timestamps == [datetime(2025, 1, 1, tzinfo=UTC)]


def test_within_years_clamps_leap_day_bounds_to_end_of_february(spark):
    dates = [
        ("2019-02-27",),
        ("2019-02-28",),
        ("2029-02-28",),
        ("2029-03-01",),
        (None,),
    ]
    in_window = time.within_years(col("d"), at("2024-02-29 23:00"), 5)
    assert evaluate(spark, "d date", dates, in_window) == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_imputes_missing_quantities_and_keeps_declared_values(spark):
    cases = {
        (None, 1, "6.5"): (7, 1),
        (None, -1, "6.5"): (-7, -1),
        (100, None, 0): (100, 0),
        ("0.5", None, 3): (1, Decimal("0.166667")),
        (0, 0, 7): (0, 0),
        (None, None, 7): (0, 0),
        (None, 5, None): (0, 5),
    }
    columns = col("b"), col("t"), col("f")
    quantities_expr = array(
        quantities.fill_missing_barrels(*columns),
        quantities.fill_missing_tonnes(*columns),
    )
    imputed = evaluate(
        spark,
        "b decimal(18,6), t decimal(18,6), f decimal(12,6)",
        cases,
        quantities_expr,
    )
    assert list(map(tuple, imputed)) == list(cases.values())
