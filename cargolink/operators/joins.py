"""Equi-joins and lookups.

Spark broadcasts a side when its size is under the session's threshold, and shuffles it otherwise.
Only ``dimension_join`` requests a larger broadcast, and only after estimating the table's size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from cargolink.functions.text import normalize_lookup_key

# Broadcast limits for a dimension table (bytes and heap fraction), and per-row overhead in bytes.
REGISTER_BYTES = 256 * 2**20
REGISTER_HEAP_SHARE = 1 / 16
ROW_OVERHEAD = 64


def salted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two large tables without forcing a skewed key into a single task.

    The result equals ``left.join(right, on, how)``, but a salt is added to the join keys:

    * Left rows with a null key never match, so they are salted with a row hash to distribute them
      across all tasks.
    * Neither side is partitioned by the salt, so each gets its own shuffle for this join. That lets
      adaptive query execution (AQE) split a hot key across tasks, which it won't do when a side is
      already partitioned by the join keys, such as after deduplication or aggregation.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Rows that can match get a salt of zero, written so that the optimiser can't constant-fold it.
    salt = left_salt = f"hash(`{keys[0]}`) & 0"
    if how in ("left", "left_anti"):
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        hashable_cols = ", ".join(
            f"`{name}`" for name, dtype in left.dtypes if "map<" not in dtype
        )
        left_salt = f"if({keys_not_null}, {salt}, hash({hashable_cols}))"
    left = left.withColumn("_salt", expr(left_salt))
    right = right.withColumn("_salt", expr(salt))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def dimension_join(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to a much smaller, materialised dimension table.

    The dimension table is broadcast if it fits the size limits, which avoids shuffling ``rows``.
    If it is too large, or the session has broadcasts disabled, this falls back to ``salted_join``.
    """
    spark = rows.sparkSession
    if not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        row_text = concat_ws(
            "", *(col(name).cast("string") for name in dimension.columns)
        )
        size_bytes = (
            dimension.agg(F.sum(octet_length(row_text) + ROW_OVERHEAD)).first()[0] or 0
        )
        heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        if size_bytes <= min(REGISTER_BYTES, REGISTER_HEAP_SHARE * heap_bytes):
            return rows.join(broadcast(dimension), key, how)
    return salted_join(rows, dimension, key, how)


def with_membership_flag(
    rows: DataFrame, column: str, members: DataFrame, flag: str
) -> DataFrame:
    """Add ``flag`` with the result of ``column IN members`` under SQL's three-valued logic.

    The result is null when nothing matches and the value or any member is null; it is false when
    ``members`` is empty. ``members`` must have one column. This uses an equi-join because Spark
    plans a ``NOT IN`` inside a larger condition as a nested loop join.
    """
    unique_members = members.toDF(column).distinct()
    has_null = unique_members.agg(F.max(isnull(column))).scalar()
    false_if_unmatched = has_null.isNull() | (isnotnull(column) & ~has_null)
    joined = salted_join(
        rows, unique_members.withColumn(flag, lit(True)), column, "left"
    )
    return joined.withColumn(flag, coalesce(flag, when(false_if_unmatched, False)))


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop matching rows like SQL ``DELETE``, keeping those where the condition is false or null."""
    return rows.where(~condition.eqNullSafe(True))


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with a match in ``other`` on the ``on`` columns, treating nulls as equal."""
    return _null_safe_filter_join(rows, other, on, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``other`` on the ``on`` columns, treating nulls as equal."""
    return _null_safe_filter_join(rows, other, on, "left_anti")


def resolve_aliases(
    rows: DataFrame, text: str, aliases: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Look up the free text in column ``text`` among the ``spelling`` values of ``aliases``.

    ``column_mapping`` maps each output column to its source column in ``aliases``. A row appears
    once per distinct lookup result, or once with nulls if its text has no match.
    """
    lookup = aliases.select(
        normalize_lookup_key("spelling").alias("_spelling"),
        *(col(source).alias(name) for name, source in column_mapping.items()),
    ).distinct()
    keyed = rows.withColumn("_spelling", normalize_lookup_key(text)).drop(
        *column_mapping
    )
    return salted_join(keyed, lookup, "_spelling", "left").drop("_spelling")


def apply_overrides(rows: DataFrame, overrides: DataFrame, key: str) -> DataFrame:
    """Replace computed values with manual overrides, column by column.

    Non-null values in each non-key column of ``overrides`` replace those in the same-named column.
    Conflicting overrides for the same key produce one row each.
    """
    renames = {name: f"_manual_{name}" for name in overrides.columns if name != key}
    joined = salted_join(
        rows, overrides.distinct().withColumnsRenamed(renames), key, "left"
    )
    merged = joined.withColumns(
        {name: coalesce(override, name) for name, override in renames.items()}
    )
    return merged.select(*rows.columns)


def _null_safe_filter_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    join_key = struct(*on).alias("_content")
    return (
        rows.select("*", join_key)
        .join(other.select(join_key), "_content", how)
        .drop("_content")
    )
