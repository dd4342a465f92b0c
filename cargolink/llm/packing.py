"""Distributed best-fit-decreasing sequence packing, equivalent to the sequential algorithm.

Pieces are range-partitioned and sorted by descending length, which gives each a global rank. The
placement of a rank depends only on the length histogram: the sequence with the least remaining
capacity that fits a piece takes as many as it can, capacities are updated, and the process repeats
for the rest. A new sequence is opened only if the piece fits in no existing one. Consecutive
sequences that were filled identically are planned as one group, and each piece is then joined to
the plan by rank.

Each length adds at most two groups, and filling a group more than halves its remaining capacity.
The plan therefore has O(capacity log capacity) entries, regardless of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cargolink.llm.staging import get_partition_count, checkpoint_table


class _Placement(NamedTuple):
    """Placement of the equal-length pieces with ranks in [``begin``, ``end``).

    Consecutive sequences starting at ``first_sequence`` receive ``each`` pieces per sequence,
    appended after the ``used`` tokens they already contain.
    """

    begin: int
    end: int
    first_sequence: int
    each: int
    used: int


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    ``pieces`` must have a ``doc_id``, a ``piece`` number and a ``length`` from 1 to ``capacity``.
    All rows are packed, including duplicates and null ids. Ties are broken by a hash of the id and
    piece number, so the result is independent of row order. Other columns are shuffled once and
    passed through, unless an output column of the same name replaces them.
    """
    length = col("length").cast("bigint")
    length_error = raise_error(f"Every piece must have a length from 1 to {capacity}")
    keyed_pieces = checkpoint_table(
        pieces.select(
            when(length.between(1, capacity), length)
            .otherwise(length_error)
            .alias("size"),
            xxhash64("doc_id", "piece").alias("lot"),
            monotonically_increasing_id().alias("row"),
            struct("*").alias("content"),
        )
    )
    ranked, counts = _rank_by_length(keyed_pieces)
    packed = _apply_placements(
        ranked, list(_plan_placements(counts, capacity)), counts.total()
    )
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(
        *(col("content")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("members"))
    return grouped.select(
        "sequence_id",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


def _rank_by_length(pieces: DataFrame) -> tuple[DataFrame, Counter[int]]:
    """Return the pieces with a zero-based global rank (``turn``), and the piece count per size."""
    sort_keys = [desc("size"), "lot", "row"]
    sorted_pieces = pieces.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Row ids are consecutive within a partition, so a per-partition offset converts them to ranks.
    partition_id = spark_partition_id()
    row_id = monotonically_increasing_id()
    numbered = checkpoint_table(
        sorted_pieces.select(
            "size", "content", partition_id.alias("part"), row_id.alias("serial")
        )
    )
    # The data is range-sorted, so there are at most (capacity + partition count) runs to collect.
    runs = numbered.groupBy("part", "size").agg(
        F.min("serial").alias("first"), F.count("*")
    )
    counts, offsets, rank = Counter(), {}, 0
    for partition, size, first_row_id, count in sorted(
        runs.collect(), key=lambda run: run["first"]
    ):
        offsets.setdefault(partition, rank - first_row_id)
        counts[size] += count
        rank += count
    with_offsets = numbered.join(
        _build_broadcast_lookup(
            pieces.sparkSession, ["part", "shift"], [*offsets.items()]
        ),
        "part",
    )
    return with_offsets.withColumn("turn", col("serial") + col("shift")), counts


def _plan_placements(counts: Mapping[int, int], capacity: int) -> Iterator[_Placement]:
    """Yield the best-fit-decreasing placements for all ranks, given the piece count per size."""
    # Each group is (free space, first sequence id, sequence count), sorted by ascending free space.
    groups: list[tuple[int, int, int]] = []
    rank = next_id = 0
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = bisect_left(groups, (size,))
            if best_fit < len(groups):
                free_space, first_id, n_sequences = groups.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                n_sequences = get_partition_count(remaining, capacity // size)
                next_id += n_sequences
            per_sequence = min(free_space // size, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            yield _Placement(
                rank,
                rank + n_filled * per_sequence,
                first_id,
                per_sequence,
                capacity - free_space,
            )
            rank += n_filled * per_sequence
            remaining -= n_filled * per_sequence
            insort(groups, (free_space - per_sequence * size, first_id, n_filled))
            if n_filled < n_sequences:
                insort(
                    groups, (free_space, first_id + n_filled, n_sequences - n_filled)
                )


def _apply_placements(
    ranked: DataFrame, plan: Sequence[_Placement], n_pieces: int
) -> DataFrame:
    """Join the pieces to the plan by rank to add ``sequence_id`` and ``offset``."""
    # Bin the ranks and placement ranges to turn the range join into an equi-join.
    bin_size = get_partition_count(n_pieces, max(len(plan), 1))
    binned_plan = [
        (bin_id, *placement)
        for placement in plan
        for bin_id in range(
            placement.begin // bin_size, (placement.end - 1) // bin_size + 1
        )
    ]
    placements = _build_broadcast_lookup(
        ranked.sparkSession, ["cell", *_Placement._fields], binned_plan
    )
    rank, begin, per_sequence = map(col, ("turn", "begin", "each"))
    return (
        ranked.join(placements, floor(rank / bin_size) == col("cell"))
        .where((rank >= begin) & (rank < col("end")))
        .withColumn(
            "sequence_id", col("first_sequence") + floor((rank - begin) / per_sequence)
        )
        .withColumn("offset", col("used") + (rank - begin) % per_sequence * col("size"))
    )


def _build_broadcast_lookup(
    spark: SparkSession, names: Sequence[str], rows: Sequence[Sequence[int]]
) -> DataFrame:
    """Create a small integer lookup table with a broadcast hint."""
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(names)
    }
    return broadcast(spark.createDataFrame(pa.table(columns)))
