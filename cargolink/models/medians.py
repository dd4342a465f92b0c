"""Robust regression that predicts the median of the most specific group with enough rows.

Outliers such as quantities in the wrong unit or timestamps a month off would distort least squares
but barely affect a median. The model is stored as a table, so it scales to one row per ship.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
)

from cargolink.functions.text import composite_key
from cargolink.operators.joins import salted_join
from cargolink.sources.scratch import stage

MEDIAN_ACCURACY = 1000


@dataclass(frozen=True)
class GroupMedians:
    """Target medians for each of the grouping ``levels``, ordered from most to least specific."""

    levels: Sequence[Sequence[str]]
    medians: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        levels: Sequence[Sequence[str]],
        min_rows: int,
    ) -> "GroupMedians":
        """Compute the median of each group with at least ``min_rows`` rows, and the global median."""
        groups = (
            struct(lit(level).alias("level"), _group_key(columns).alias("_group"))
            for level, columns in enumerate([*levels, []])
        )
        medians = (
            df.select(inline(array(*groups)), target.cast("double").alias("target"))
            .dropna()
            .groupBy("level", "_group")
            .agg(
                percentile_approx("target", 0.5, MEDIAN_ACCURACY).alias("_median"),
                count("*").alias("rows"),
            )
            .where((col("rows") >= min_rows) | (col("level") == len(levels)))
        )
        return cls(levels, stage(medians))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``; it is null only if the model is empty."""
        df = df.withColumn(output_col, lit(None).cast("double"))
        for level, columns in enumerate(self.levels):
            keyed = df.withColumn("_group", _group_key(columns))
            joined = salted_join(keyed, self._level(level), "_group", "left")
            df = joined.withColumn(output_col, coalesce(output_col, "_median")).drop(
                "_group", "_median"
            )
        global_median = self._level(len(self.levels)).agg(F.max("_median"))
        return df.withColumn(output_col, coalesce(output_col, global_median.scalar()))

    def _level(self, level: int) -> DataFrame:
        return self.medians.where(col("level") == level).select("_group", "_median")


def _group_key(columns: Sequence[str]) -> Column:
    return composite_key(*map(col, columns)) if columns else lit("")
