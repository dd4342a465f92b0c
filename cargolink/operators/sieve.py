"""Bloom filter pruning for operations in which only a few rows need to be shuffled.

The filter passes every row with a matching key, plus a few false positives that a subsequent exact
step handles, so it never affects the result. Its maximum size is fixed: at tens of millions of
keys, the only effect is a rising false positive rate.

Inputs are read more than once, so they should be materialized or cheap to recompute.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftrightunsigned, xxhash64

from cargolink.operators.groups import find_duplicate_keys
from cargolink.operators.joins import salted_join
from cargolink.sources.scratch import stage, stage_compact

SIEVE_WORDS = 2**20

# Each key sets three bits in a single 64-bit word.
_BLOOM_WORD_INDEX = f"pmod(_hash, {SIEVE_WORDS})"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (20, 26, 32)
)


class BloomSplit(NamedTuple):
    """Rows that may match a key (``likely``) and rows that definitely do not (``others``)."""

    likely: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> BloomSplit:
    """Split ``rows``, without shuffling them, by whether their ``on`` values may be in ``keys``.

    Nulls compare as equal, and rows with equal values end up on the same side of the split.
    """
    cast_keys = (col(name).try_cast(rows.schema[name].dataType) for name in on)
    return _split_by_hashes(
        rows, on, keys.select(_short_hash(*cast_keys).alias("_hash"))
    )


def sparse_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``salted_join`` when most left rows have no match, pruning them before the shuffle."""
    candidates, unmatched = split_by_bloom_filter(
        left, right, [on] if isinstance(on, str) else on
    )
    joined = salted_join(candidates, right, on, how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def bloom_filter_join(
    left: DataFrame, right: DataFrame, key: str, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Semi-join or anti-join wide rows while shuffling little more than the join key.

    A key-only join finds the first Bloom filter's false positives. A second filter built from
    those leaves only a few ambiguous rows, and only they are joined with all their columns.
    """
    candidates, unmatched = split_by_bloom_filter(left, right, [key])
    false_positives = stage(
        salted_join(candidates.select(key), right.select(key), key, "left_anti")
    )
    ambiguous, matched = split_by_bloom_filter(candidates, false_positives, [key])
    joined = salted_join(
        ambiguous, split_by_bloom_filter(right, ambiguous, [key]).likely, key, how
    )
    return (matched if how == "left_semi" else unmatched).unionByName(joined)


def sparse_distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate mostly unique rows. Only hashes and possible duplicates are shuffled."""
    hashes = rows.select(_short_hash(*rows.columns).alias("_hash"))
    candidates, unique = _split_by_hashes(
        rows, rows.columns, find_duplicate_keys(hashes, "_hash")
    )
    return unique.unionByName(candidates.distinct())


def stage_distinct(rows: DataFrame) -> DataFrame:
    """Like ``sparse_distinct``, but staged. Only possible duplicates are written twice."""
    hashed = stage_compact(rows.withColumn("_row", _short_hash(*rows.columns)))
    candidates, unique = split_by_bloom_filter(
        hashed, stage(find_duplicate_keys(hashed, "_row")), ["_row"]
    )
    return unique.unionByName(stage_compact(candidates.distinct())).drop("_row")


def _short_hash(*columns: Column | str) -> Column:
    """Hash to 40 bits: the Bloom filter uses no more, and extra random bits would not compress."""
    return shiftrightunsigned(xxhash64(*columns), 24)


def _split_by_hashes(
    rows: DataFrame, on: Sequence[str], hashes: DataFrame
) -> BloomSplit:
    bloom_filter = hashes.groupBy(expr(f"{_BLOOM_WORD_INDEX} AS _word")).agg(
        expr(f"bit_or({_BLOOM_BIT_MASK}) AS _set")
    )
    hashed = rows.withColumn("_hash", _short_hash(*on))
    probed = hashed.join(
        broadcast(bloom_filter), expr(f"{_BLOOM_WORD_INDEX} = _word"), "left"
    )
    may_match = expr(f"(({_BLOOM_BIT_MASK}) & ~coalesce(_set, 0L)) = 0")
    return BloomSplit(
        *(probed.where(cond).select(rows.columns) for cond in (may_match, ~may_match))
    )
