"""Test temporal joins against brute-force reference implementations."""

from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cargolink.operators import temporal
from cargolink.operators.running import RunningAggregate
from tests.builders import make_df
from tests.comparison import sort_rows, collect_rows

# Generate dates around the Unix epoch to cover both negative and positive timestamps.
DAYS = st.integers(-4, 4).map(lambda days: datetime(1970, 1, 1) + timedelta(days))
SECONDS = st.sampled_from(
    [0, 1e-6, 1, 4, 4.32, -4.32, 5, 12.96, -12.96, 3600, 7200, 43200]
)
TIMES = st.builds(
    lambda start, seconds: start + timedelta(seconds=seconds), DAYS, SECONDS
)
KEYS = st.sampled_from([1, 1, 1, 2, 3, 4, None])

few_examples = settings(
    max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate]
)


def keyed_rows(values):
    """Return a strategy for (key, value) rows that include a duplicate, a null value and a null key."""
    rows_strategy = st.lists(st.tuples(KEYS, values), min_size=25, max_size=60)
    return rows_strategy.map(
        lambda rows: [*rows, rows[0], (1, None), (None, rows[0][1])]
    )


def get_event_times(events, key):
    return [t for k, t in events if key is not None and k == key and t is not None]


def start_of_day(day):
    return datetime.combine(day, time())


def compute_day_diff(timestamp, day):
    micros = (timestamp - start_of_day(day)) // timedelta(microseconds=1)
    return (Decimal(micros) / 86_400_000_000).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def make_events_df(spark, events):
    return make_df(spark, "key int, t timestamp_ntz", events)


@few_examples
@given(rows=keyed_rows(TIMES), events=keyed_rows(TIMES))
def test_asof_aggregate_with_all_comparison_operators(spark, rows, events):
    aggregates = {
        "earlier": RunningAggregate(F.sum, "one", "<"),
        "last": RunningAggregate(F.max, "t", "<="),
        "next": RunningAggregate(F.min, "t", ">"),
        "from_now": RunningAggregate(F.sum, "one", ">="),
    }
    left_df = make_df(spark, "key int, at timestamp_ntz", rows)
    events_df = make_events_df(spark, events).withColumn("one", lit(1))
    expected = []
    for key, timestamp in rows:
        event_times = get_event_times(events, key) if timestamp else []
        expected_values = (
            sum(t < timestamp for t in event_times) or None,
            max((t for t in event_times if t <= timestamp), default=None),
            min((t for t in event_times if t > timestamp), default=None),
            sum(t >= timestamp for t in event_times) or None,
        )
        expected.append((key, timestamp, *expected_values))
    result = temporal.asof_aggregate(
        left_df, events_df, ["key"], col("at"), col("t"), aggregates
    )
    assert collect_rows(result) == sort_rows(expected)


@few_examples
@given(rows=keyed_rows(TIMES), events=keyed_rows(TIMES))
def test_asof_forward_join(spark, rows, events):
    expected = []
    for key, timestamp in rows:
        later_times = [
            t for t in get_event_times(events, key) if timestamp and t > timestamp
        ]
        expected += [
            (key, timestamp, t) for t in later_times if t == min(later_times)
        ] or [(key, timestamp, None)]
    left_df = make_df(spark, "key int, at timestamp_ntz", rows)
    result = temporal.asof_forward_join(
        left_df, make_events_df(spark, events), ["key"], "at", "t"
    )
    assert collect_rows(result.select("key", "at", "t")) == sort_rows(expected)


@few_examples
@given(rows=keyed_rows(TIMES), events=keyed_rows(TIMES))
def test_filter_spans_with_event(spark, rows, events):
    duration_hours = [1, 0, -1, 30, None]
    spans = [
        (
            key,
            start,
            (
                start + timedelta(hours=duration)
                if start and duration is not None
                else None
            ),
        )
        for (key, start), duration in zip(rows, duration_hours * len(rows))
    ]
    expected = [
        (key, start, end)
        for key, start, end in spans
        if end and any(start <= t <= end for t in get_event_times(events, key))
    ]
    spans_df = make_df(spark, "key int, a timestamp_ntz, b timestamp_ntz", spans)
    result = temporal.filter_spans_with_event(
        spans_df, make_events_df(spark, events), ["key"], col("a"), col("b"), "t"
    )
    assert collect_rows(result) == sort_rows(expected)


@few_examples
@given(rows=keyed_rows(DAYS.map(datetime.date)), events=keyed_rows(TIMES))
def test_with_latest_in_band(spark, rows, events):
    def get_latest_event_time(key, day):
        times_in_band = [
            t
            for t in get_event_times(events, key)
            if day and abs(t - start_of_day(day)) < timedelta(2)
        ]
        return max(times_in_band, default=None)

    left_df = make_df(spark, "key int, day date", rows)
    events_df = make_events_df(spark, events)
    result = temporal.with_latest_in_band(left_df, events_df, ["key"], "day", "t", 2)
    assert collect_rows(result) == sort_rows(
        (*row, get_latest_event_time(*row)) for row in rows
    )


@few_examples
@given(rows=keyed_rows(DAYS.map(datetime.date)), events=keyed_rows(TIMES))
def test_nearest_join(spark, rows, events):
    expected = []
    for key, day in rows:
        day_diffs = [
            (t, compute_day_diff(t, day)) for t in get_event_times(events, key) if day
        ]
        min_abs_diff = min((abs(diff) for _, diff in day_diffs), default=None)
        expected += [
            (key, day, t, diff) for t, diff in day_diffs if abs(diff) == min_abs_diff
        ]
    left_df = make_df(spark, "key int, day date", rows)
    result = temporal.nearest_join(
        left_df, make_events_df(spark, events), ["key"], "day", "t"
    )
    assert collect_rows(result) == sort_rows(expected)


@few_examples
@given(
    st.lists(
        st.tuples(TIMES, st.sampled_from([0, 0, 1, 11, 30])), min_size=12, max_size=30
    )
)
def test_merge_intervals(spark, interval_specs):
    max_gap = timedelta(hours=1)
    intervals = sorted(
        (start, start + timedelta(hours=hours)) for start, hours in interval_specs
    )
    expected = []
    for start, end in intervals:
        if expected and start <= expected[-1][2] + max_gap:
            _, prev_start, prev_end, count = expected.pop()
            expected.append((1, prev_start, max(prev_end, end), count + 1))
        else:
            expected.append((1, start, end, 1))
    df = make_df(
        spark,
        "key int, a timestamp_ntz, b timestamp_ntz",
        [(1, *interval) for interval in intervals],
    )
    assert (
        collect_rows(temporal.merge_intervals(df, ["key"], "a", "b", max_gap))
        == expected
    )
