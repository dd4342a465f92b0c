"""Skew-resistant running minima, maxima and sums per key.

A plain window sends all rows for a key to one task. Here each key's rows are split into slices that
are scanned in parallel, each starting from a carry-in value: the aggregate of the preceding slices.
The task that combines a key's slices only receives one partial aggregate per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, bool_or, col, desc_nulls_first, lit


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding or following the current row.

    ``RunningAggregate(F.min, "date_arrive", ">")`` is the minimum ``date_arrive`` of the rows
    strictly after the current row. ``combine`` must also be able to merge partial aggregates, as
    ``F.min``, ``F.max`` and ``F.sum`` can.
    """

    combine: Callable[[Column | str], Column]
    value: str
    side: Literal["<", "<=", ">", ">="]


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, RunningAggregate],
    slice_of: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add one column per running aggregate; it is null where the window frame is empty.

    Args:
        df: One row for each combination of ``by`` and the non-null ``order_col``.
        slice_of: Expression assigning each row to a slice; must be non-decreasing in ``order_col``.
            Omit it only if each key has inherently few rows, such as one per calendar day.
        keep: Filter for the rows to return; defaults to all. Excluded rows are still aggregated.
    """
    prepared = df.select(
        *(name for name in df.columns if name not in aggregates),
        (lit(True) if keep is None else keep).alias("_keep"),
        *(col(agg.value).alias(name) for name, agg in aggregates.items()),
    )
    if slice_of is None:
        return (
            _apply_running_windows(prepared, by, order_col, aggregates)
            .where("_keep")
            .drop("_keep")
        )

    sliced = prepared.withColumn("_slice", slice_of)
    partials = sliced.groupBy(*by, "_slice").agg(
        bool_or("_keep").alias("_keep"),
        *(agg.combine(name).alias(name) for name, agg in aggregates.items()),
    )
    exclusive_aggs = {
        name: agg._replace(side=agg.side.rstrip("="))
        for name, agg in aggregates.items()
    }
    carry_ins = (
        _apply_running_windows(partials, by, "_slice", exclusive_aggs)
        .where("_keep")
        .drop("_keep")
    )
    # A carry-in row has a null order column, so it sorts first in its slice in either direction.
    with_carry_ins = sliced.unionByName(carry_ins, allowMissingColumns=True)
    scanned = _apply_running_windows(
        with_carry_ins, [*by, "_slice"], order_col, aggregates
    )
    return scanned.where("_keep").drop("_slice", "_keep")


def _apply_running_windows(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    columns = {}
    for name, agg in aggregates.items():
        sort_order = asc_nulls_first if agg.side.startswith("<") else desc_nulls_first
        frame_end = Window.currentRow if agg.side.endswith("=") else -1
        window = Window.partitionBy(*by).orderBy(sort_order(order_col))
        columns[name] = agg.combine(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
    return df.withColumns(columns)
