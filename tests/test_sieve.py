"""Tests that key prefiltering and hot-key handling affect only data distribution, not results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline_outer

from cargolink.functions.text import fingerprint
from cargolink.operators import sieve
from cargolink.operators.groups import detect_hot_keys
from cargolink.operators.running import RunningAggregate
from cargolink.operators.temporal import asof_aggregate, with_adjacent_events
from tests.builders import make_df
from tests.comparison import assert_results_equal, collect_rows

DAYS = [None, "2024-01-01", "2024-01-02", "2024-01-03"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_with_saturated_filter_matches_regular_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    left_df = make_df(spark, "n long", [(n,) for n in [None, 0, *range(200)]])
    right_df = make_df(
        spark, "n int, y int", [(n, 2) for n in [None, 0, *range(0, 200, 7)]]
    )
    assert_results_equal(
        sieve.sparse_join(left_df, right_df, "n", how), left_df.join(right_df, "n", how)
    )


def test_sparse_distinct_keeps_rows_differing_only_in_null_position(spark):
    df = make_df(spark, "a int, b int", [(1, None), (None, 1), (2, 2), (2, 2), (3, 3)])
    assert_results_equal(sieve.sparse_distinct(df), df.distinct())


def test_fingerprint_distinguishes_nulls_separators_and_microseconds(spark):
    text_pairs = [
        ("a,", "b"),
        ("a", ",b"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-", "a"),
    ]
    timestamps = [None, "2024-01-01", "2024-01-01T00:00:00.000001"]
    rows = [(*pair, timestamp) for pair in text_pairs for timestamp in timestamps]
    df = make_df(spark, "a string, b string, t timestamp_ntz", rows * 2)
    assert df.select(fingerprint("a", "b", "t")).distinct().count() == len(rows)


def test_detect_hot_keys_flags_only_high_frequency_keys(spark):
    df = spark.range(6000).selectExpr(
        "if(id < 4000, nullif(id % 2, 0), id % 20 + 2) AS key"
    )
    assert collect_rows(df.where(detect_hot_keys(["key"], df)).distinct()) == [
        (None,),
        (1,),
    ]


@pytest.fixture(scope="module")
def timelines(spark):
    key_dates = [(key, day) for key in (None, 1, 2) for day in DAYS]
    rows = [(*key_date, flag) for key_date in key_dates for flag in (None, False, True)]
    events = [
        (key, day, day == DAYS[3] and n == 1, n)
        for key, day in key_dates
        for n in (1, 2, 2)
    ]
    return (
        make_df(spark, "key int, at date, flag boolean", [*rows, (3, DAYS[1], True)]),
        make_df(spark, "key int, t date, flag boolean, n int", events),
    )


def test_asof_aggregates_match_for_hot_and_regular_keys(timelines):
    aggregates = {
        f"m{n}": RunningAggregate(F.sum, "n", side)
        for n, side in enumerate(["<", "<=", ">", ">="])
    }
    args = (*timelines, ["key"], col("at"), col("t"), aggregates)
    assert_results_equal(
        asof_aggregate(*args, expr("key <=> 2")), asof_aggregate(*args)
    )


@pytest.mark.parametrize("side", ["<", ">"])
def test_adjacent_events_match_for_hot_and_regular_keys(timelines, side):
    def get_adjacent_events(is_hot_key):
        adjacent_df = with_adjacent_events(
            *timelines, ["key"], col("at"), side, "t", is_hot_key, "flag"
        )
        return adjacent_df.select("key", "at", "flag", "t", inline_outer("found"))

    assert_results_equal(
        get_adjacent_events(expr("key <=> 2")), get_adjacent_events(None)
    )
