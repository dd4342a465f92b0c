"""Temporal joins that avoid pairing each row with the full history of its key.

Spark would evaluate a range condition on every pair of rows with equal keys, which is quadratic for
a ship with many events. These operators union the query times and event times into one timeline
per key, compute each result with a running aggregate, and attach it with an equi-join.

That takes several shuffles, which are only needed for keys too large for one task. Callers can
identify those hot keys with the ``is_hot`` predicate returned by ``detect_hot_keys``. Rows for all
other keys are then included directly in the timeline and shuffled once. The choice of predicate
does not affect the result.

Throughout, ``df`` holds the query rows and ``events`` the records to look up. Both have the key
columns ``by``. A null key or time matches nothing.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    desc_nulls_first,
    explode,
    isnull,
    last,
    least,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import DateType

from cargolink.functions.time import (
    MICROSECOND,
    TICK,
    epoch_micros,
    gap_ticks,
    day_start,
    ticks_as_days,
)
from cargolink.operators.joins import salted_join
from cargolink.operators.running import RunningAggregate, with_running_aggregates
from cargolink.operators.sieve import split_by_bloom_filter
from cargolink.sources.scratch import stage


def asof_aggregate(
    df: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    row_time: Column,
    event_time: Column,
    aggregates: Mapping[str, RunningAggregate],
    is_hot: Column | None = None,
) -> DataFrame:
    """For each row, add aggregates over its key's events before or after ``row_time``.

    The times must both be dates or both be timestamps. Equal times are pre-aggregated before the
    shuffle, and timestamps are partitioned by day. For any key, a task therefore processes either
    its distinct days or the distinct times of a single day, regardless of the row count.
    """
    if is_hot is not None:
        hot_df = asof_aggregate(
            df.where(is_hot), events.where(is_hot), by, row_time, event_time, aggregates
        )
        agg_inputs = (col(agg.value).alias(name) for name, agg in aggregates.items())
        event_values = events.select(*by, event_time.alias("_time"), *agg_inputs)
        window_exprs = {
            name: _running_aggregate(agg.combine(name), by, agg.side)
            for name, agg in aggregates.items()
        }
        cold_df = (
            _build_timeline(df, event_values, by, row_time)
            .where(~is_hot)
            .withColumns(window_exprs)
        )
        return hot_df.unionByName(cold_df.where("_asked").select(hot_df.columns))

    value_cols = sorted({agg.value for agg in aggregates.values()})
    queries = df.withColumn("_time", row_time)
    combined = queries.select(*by, "_time", lit(True).alias("_asked")).unionByName(
        events.select(*by, event_time.alias("_time"), *value_cols),
        allowMissingColumns=True,
    )
    timeline = (
        combined.dropna(subset=[*by, "_time"])
        .groupBy(*by, "_time")
        .agg(
            bool_or("_asked").alias("_asked"),
            *(agg.combine(agg.value).alias(name) for name, agg in aggregates.items()),
        )
    )
    is_date = isinstance(timeline.schema["_time"].dataType, DateType)
    aggregated = with_running_aggregates(
        timeline,
        by,
        "_time",
        {name: agg._replace(value=name) for name, agg in aggregates.items()},
        slice_of=None if is_date else col("_time").cast("date"),
        keep=col("_asked"),
    )
    return salted_join(queries, aggregated, [*by, "_time"], "left").drop(
        "_time", "_asked"
    )


def with_adjacent_events(
    df: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    row_time: Column,
    side: Literal["<", ">"],
    time_col: str,
    is_hot: Column | None = None,
    need: str | None = None,
) -> DataFrame:
    """Add ``time_col``, the nearest event time on one ``side`` of ``row_time``, and ``found``.

    ``found`` lists the distinct events at that time, as structs of their remaining columns.
    ``need`` names a boolean column in both inputs: a flagged row skips times with no flagged event.
    """
    is_hot = lit(True) if is_hot is None else is_hot
    flag = col(need) if need else lit(False)
    payload = struct(
        [name for name in events.columns if name not in (*by, time_col, need)]
    )

    hot_events = events.where(is_hot).withColumn("_flagged", when(flag, col(time_col)))
    agg_func = F.max if side == "<" else F.min
    aggregates = {
        name: RunningAggregate(agg_func, name, side) for name in (time_col, "_flagged")
    }
    asof_df = asof_aggregate(
        df.where(is_hot), hot_events, by, row_time, col(time_col), aggregates
    )
    asof_df = asof_df.withColumn(
        time_col, when(flag, col("_flagged")).otherwise(col(time_col))
    )
    events_by_time = hot_events.groupBy(*by, time_col).agg(
        collect_set(payload).alias("found")
    )
    hot_df = salted_join(asof_df, events_by_time, [*by, time_col], "left").drop(
        "_flagged"
    )

    timeline = _build_timeline(
        df, events.withColumnRenamed(time_col, "_time"), by, row_time
    ).where(~is_hot)
    cold_df = _with_nearest_events(
        timeline, by, side, isnull("_asked"), payload, time_col, need
    )
    return cold_df.where("_asked").select(*df.columns, "_moment.*").unionByName(hot_df)


def with_previous_and_next_events(
    df: DataFrame,
    earlier_events: DataFrame,
    later_events: DataFrame,
    by: Sequence[str],
    until: Column,
    since: Column,
    time_col: str,
    need: str | None = None,
) -> DataFrame:
    """Run two lookups like ``with_adjacent_events`` in one shuffle. Not intended for hot keys.

    ``before`` holds ``time_col`` and ``found`` for the last ``earlier_events`` before ``until``.
    ``after`` holds them for the first ``later_events`` after ``since``, which may reference
    ``before``. Both event inputs have the same columns, but only ``later_events`` has ``need``.
    """
    is_query = col("_asked")
    is_later = col("_later")
    payload = struct(earlier_events.drop(*by, time_col).columns)
    events = earlier_events.withColumn("_later", lit(False)).unionByName(
        later_events.withColumn("_later", lit(True)), allowMissingColumns=True
    )
    timeline = _build_timeline(
        df, events.withColumnRenamed(time_col, "_time"), by, until
    )
    forward_timeline = (
        _with_nearest_events(timeline, by, "<", ~is_later, payload, time_col)
        .where(is_query | is_later)
        .withColumn("before", when(is_query, col("_moment")))
        .withColumn("_time", when(is_query, since).otherwise(col("_time")))
    )
    result = _with_nearest_events(
        forward_timeline, by, ">", is_later, payload, time_col, need
    ).where(is_query)
    return result.select(*df.columns, "before", col("_moment").alias("after"))


def filter_spans_with_event(
    intervals: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    start: Column,
    end: Column,
    time_col: str,
) -> DataFrame:
    """Return the intervals that contain an event, bounds inclusive, without duplicating them."""
    aggregates = {"_first": RunningAggregate(F.min, time_col, ">=")}
    asof_df = asof_aggregate(intervals, events, by, start, col(time_col), aggregates)
    return asof_df.where(col("_first") <= end).select(*intervals.columns)


def asof_forward_join(
    df: DataFrame, events: DataFrame, by: Sequence[str], after_col: str, time_col: str
) -> DataFrame:
    """Join each row to the first events strictly after it, keeping ties and unmatched rows."""
    aggregates = {time_col: RunningAggregate(F.min, time_col, ">")}
    asof_df = asof_aggregate(df, events, by, col(after_col), col(time_col), aggregates)
    return salted_join(asof_df, events, [*by, time_col], "left")


def with_latest_in_band(
    df: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    date_col: str,
    time_col: str,
    days: int,
) -> DataFrame:
    """Add ``time_col``: the latest event time under ``days`` days from the start of ``date_col``."""
    aggregates = {time_col: RunningAggregate(F.max, time_col, "<")}
    asof_df = asof_aggregate(
        df, events, by, date_add(date_col, days), col(time_col).cast("date"), aggregates
    )
    in_band = col(time_col) > day_start(date_sub(date_col, days))
    return asof_df.withColumn(time_col, when(in_band, col(time_col)))


def with_surrounding_days(
    df: DataFrame, events: DataFrame, by: Sequence[str], time_col: str, date_col: str
) -> DataFrame:
    """Add the event dates around ``time_col``: ``day_before`` (inclusive) and ``day_after``."""
    aggregates = {
        "day_before": RunningAggregate(F.max, date_col, "<="),
        "day_after": RunningAggregate(F.min, date_col, ">"),
    }
    return asof_aggregate(
        df, events, by, col(time_col).cast("date"), col(date_col), aggregates
    )


def with_nearest_gap(
    df: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    date_col: str,
    time_col: str,
    is_hot: Column | None = None,
) -> DataFrame:
    """Add ``gap``: the ticks from the start of ``date_col`` to the nearest event on either side."""
    aggregates = {
        "_before": RunningAggregate(F.max, time_col, "<"),
        "_after": RunningAggregate(F.min, time_col, ">="),
    }
    asof_df = asof_aggregate(
        df, events, by, col(date_col), col(time_col).cast("date"), aggregates, is_hot
    )
    gaps = [F.abs(gap_ticks(col(name), col(date_col))) for name in aggregates]
    return asof_df.withColumn("gap", least(*gaps)).drop(*aggregates)


def join_at_gap(
    df: DataFrame, events: DataFrame, by: Sequence[str], date_col: str, time_col: str
) -> DataFrame:
    """Join each row to all events exactly ``gap`` ticks from the start of its ``date_col``.

    Replaces ``gap`` with ``time_diff``, the signed gap in days. Days start on a tick boundary, so
    rounding a gap is equivalent to rounding the event time, which can then be a join key. An event
    halfway between two ticks is keyed under both, since its gap is rounded away from zero.
    """
    tick_micros = TICK // MICROSECOND
    shifted_micros = epoch_micros(col(time_col)) + tick_micros // 2
    rounded_times = [
        t - pmod(t, tick_micros) for t in (shifted_micros, shifted_micros - 1)
    ]
    keyed_events = events.withColumn(
        "_tick", explode(array_distinct(array(*rounded_times)))
    )

    signed_gaps = explode(array_distinct(array(-col("gap"), col("gap"))))
    queries = (
        stage(df)
        .withColumn("gap", signed_gaps)
        .withColumn(
            "_tick", epoch_micros(day_start(col(date_col))) + col("gap") * tick_micros
        )
    )
    join_keys = [*by, "_tick"]
    return (
        salted_join(
            queries,
            split_by_bloom_filter(keyed_events, queries, join_keys).likely,
            join_keys,
        )
        .where(gap_ticks(col(time_col), col(date_col)) == col("gap"))
        .withColumn("time_diff", ticks_as_days(col("gap")))
        .drop("gap", "_tick")
    )


def nearest_join(
    df: DataFrame, events: DataFrame, by: Sequence[str], date_col: str, time_col: str
) -> DataFrame:
    """Join each row to the events nearest to the start of its ``date_col``, adding ``time_diff``.

    Gaps are compared after rounding to ticks. Ties are kept; rows without any event are dropped.
    """
    return join_at_gap(
        with_nearest_gap(df, events, by, date_col, time_col),
        events,
        by,
        date_col,
        time_col,
    )


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    is_hot: Column | None = None,
) -> DataFrame:
    """Merge intervals that overlap or are at most ``max_gap`` apart, counting them in ``spans``.

    Intervals are first merged within each start date. That leaves each key with at most one
    interval per ``max_gap`` of calendar time, and those are then merged across dates.
    """
    if is_hot is not None:
        cold_df = merge_intervals(
            intervals.where(~is_hot).repartition(*by), by, start, end, max_gap
        )
        return cold_df.unionByName(
            merge_intervals(intervals.where(is_hot), by, start, end, max_gap)
        )

    def merge_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(start)
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn("_opens", col(start) > prev_max_end + lit(max_gap))
            .withColumn("_run", count_if("_opens").over(window))
            .groupBy(*keys, "_run")
            .agg(
                F.min(start).alias(start),
                F.max(end).alias(end),
                F.sum("spans").alias("spans"),
            )
        )

    per_start = intervals.groupBy(*by, start).agg(
        F.max(end).alias(end), count("*").alias("spans")
    )
    daily = merge_by_keys(
        per_start.withColumn("_day", col(start).cast("date")), [*by, "_day"]
    )
    return merge_by_keys(daily, by).select(*by, start, end, "spans")


def _build_timeline(
    df: DataFrame, events: DataFrame, by: Sequence[str], row_time: Column
) -> DataFrame:
    """Union query rows, flagged ``_asked``, with events that have a non-null key and ``_time``."""
    queries = df.withColumns({"_time": row_time, "_asked": lit(True)})
    return queries.unionByName(
        events.dropna(subset=[*by, "_time"]), allowMissingColumns=True
    )


def _with_nearest_events(
    timeline: DataFrame,
    by: Sequence[str],
    side: str,
    is_event: Column,
    payload: Column,
    time_col: str,
    need: str | None = None,
) -> DataFrame:
    """Add ``_moment``: the time and payloads of the nearest ``is_event`` rows on ``side``."""
    peer_window = _timeline_window(by, side).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    tied_events = collect_set(when(is_event, payload)).over(peer_window)
    event_group = struct(col("_time").alias(time_col), tied_events.alias("found"))
    nearest = _running_aggregate(last("_moment", ignorenulls=True), by, side)
    if need:
        last_flagged = last(when(col(need), col("_moment")), ignorenulls=True)
        nearest = when(col(need), _running_aggregate(last_flagged, by, side)).otherwise(
            nearest
        )
    return timeline.withColumn("_moment", when(is_event, event_group)).withColumn(
        "_moment", nearest
    )


def _timeline_window(by: Sequence[str], side: str) -> WindowSpec:
    """Build a window in which each query row sorts after exactly the events on that ``side``."""
    time_order = asc_nulls_first if side.startswith("<") else desc_nulls_first
    tie_breaker = asc_nulls_first if side.endswith("=") else asc_nulls_last
    return Window.partitionBy(*by).orderBy(time_order("_time"), tie_breaker("_asked"))


def _running_aggregate(aggregate: Column, by: Sequence[str], side: str) -> Column:
    window = _timeline_window(by, side).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return aggregate.over(window)
