"""Weighted source mixing, interleaved so that every window of the mix tracks the target weights.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. Slot i looks up the i-th van der Corput point in the cumulative targets to select a
source, then takes that source's next block. In any window of n slots, a source's count is therefore
within O(log n) of its share, compared with O(sqrt(n)) for random sampling.

Each source gets exactly the slots its target requires, and its last block contains only the
remainder. Every target is therefore met to within one word, regardless of block size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    conv,
    explode,
    floor,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    size,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from cargolink.llm.expressions import text_or_empty, split_words
from cargolink.llm.staging import get_partition_count, checkpoint_table
from cargolink.operators.running import RunningAggregate, with_running_aggregates

type Source = str | None

# One row per source is collected and broadcast.
MAX_SOURCES = 100_000
# Block size shrinks until the smallest target has SLOTS_PER_SOURCE or the mix has ENOUGH_SLOTS.
SLOTS_PER_SOURCE, ENOUGH_SLOTS = 1 << 10, 1 << 21
# A source's running totals use at least MIN_SLICES slices of up to about ROWS_PER_SLICE rows each.
MIN_SLICES, ROWS_PER_SLICE = 64, 1 << 20

_POINT_BITS = 52


@dataclass(frozen=True)
class Mixture:
    """A weighted mix of documents and its sampling schedule.

    Attributes:
        documents: One record per input ``row``, with its passthrough columns in the ``document``
            struct, plus ``size``, ``source``, ``source_size`` and ``target``.
        schedule: The segments that make up the mix. Each places ``length`` words of a ``row``,
            beginning at word ``start``, at ``offset`` within a ``slot``. ``epoch`` identifies
            which repetition of the document the segment comes from.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled across all epochs."""
        usage_df = self.schedule.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.documents.join(usage_df, "row", "left").fillna({"taken": 0})

    def whole_documents(self) -> DataFrame:
        """Return the passthrough columns once per sampled document and epoch.

        A source's last document is included in full even if only part of it is scheduled.
        """
        samples_df = self.schedule.select("row", "epoch").distinct()
        return self.documents.join(samples_df, "row").select("document.*")


def mix_sources(
    docs_df: DataFrame,
    weight_fn: Callable[[Sequence[Source]], Sequence[float]],
    carry: Sequence[str] = ("doc_id",),
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Build a mix with the input's word count, using each document at most ``max_epochs`` times.

    ``weight_fn`` receives the ``source`` values, sorted by code point with null last, and returns a
    positive weight for each. Null is treated as a regular source. Null or empty texts have size 0
    and are never sampled. Each row is a separate document, even if it is a duplicate or has no ID.
    The result depends on the seed and the rows, but not on row order. Only the ``carry`` columns
    pass through, nested in a struct to avoid name collisions.
    """
    spark = docs_df.sparkSession
    sized_df = checkpoint_table(
        docs_df.select(
            monotonically_increasing_id().alias("row"),
            struct(*carry).alias("document"),
            size(split_words(text_or_empty())).cast("bigint").alias("size"),
            "source",
            xxhash64(lit(seed), "doc_id", "text").alias("lot"),
        )
    )
    source_totals = (
        sized_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")
    sizes = dict(
        sorted(source_totals, key=lambda row: (row["source"] is None, row["source"]))
    )
    targets = compute_capped_targets(
        sizes, dict(zip(sizes, weight_fn(list(sizes)), strict=True)), max_epochs
    )

    total_words = sum(sizes.values())
    min_target = min(filter(None, targets.values()), default=0)
    block_size = min(
        block_words, max(min_target // SLOTS_PER_SOURCE, total_words // ENOUGH_SLOTS, 1)
    )
    quotas = _round_targets(targets)
    block_counts = [-(-quota // block_size) for quota in quotas]
    sources_df = _build_source_table(spark, sizes, targets, quotas, block_counts)
    enriched_df = sized_df.join(
        broadcast(sources_df), col("source").eqNullSafe(col("name"))
    )
    slots_df = _rank_slots(sources_df, len(sizes), sum(block_counts))
    schedule_df = _split_into_blocks(enriched_df, sized_df.count(), block_size).join(
        slots_df, ["number", "rank"]
    )
    return Mixture(
        enriched_df.select(
            "row", "document", "size", "source", "source_size", "target"
        ),
        schedule_df.select("slot", "offset", "row", "epoch", "start", "length"),
    )


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate words by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    if max_epochs < 1 or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("Every source needs a positive weight and at least one epoch")
    exact_weights = {source: Fraction(weight) for source, weight in weights.items()}
    remaining_words = Fraction(sum(sizes.values()))
    remaining_weight = sum(exact_weights.values())
    targets = dict.fromkeys(sizes)
    for source in sorted(
        sizes, key=lambda source: sizes[source] / exact_weights[source]
    ):
        share = remaining_words * exact_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def van_der_corput(index: Column) -> Column:
    """Compute the base-2 van der Corput point in [0, 1) by reversing the bits of ``index``."""
    reversed_bits = reverse(lpad(F.bin(index), _POINT_BITS, "0"))
    return conv(reversed_bits, 2, 10).cast("bigint") / (1 << _POINT_BITS)


def _round_targets(targets: Mapping[Source, Fraction]) -> list[int]:
    """Round targets while preserving their sum, except that a positive target never becomes 0."""
    intervals = pairwise(accumulate(targets.values(), initial=0))
    return [
        max(math.floor(high) - math.floor(low), int(high > low))
        for low, high in intervals
    ]


def _find_quantile_boundary(rank: int, num_points: int) -> float:
    """Return a value greater than exactly ``rank`` of the first ``num_points`` sequence points.

    The points are those of the base-2 van der Corput sequence.
    """
    boundary, width = 0.0, 1.0
    while 0 < rank < num_points:
        # Even-indexed points fall in the lower half, and odd-indexed points in the upper half.
        num_even, width = (num_points + 1) // 2, width / 2
        if rank < num_even:
            num_points = num_even
        else:
            boundary = boundary + width
            rank = rank - num_even
            num_points = num_points - num_even
    return boundary + width if rank else boundary


def _build_source_table(
    spark: SparkSession,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    quotas: Sequence[int],
    blocks: Sequence[int],
) -> DataFrame:
    """Build the source lookup table. Each ``[low, high)`` interval contains one point per block."""
    num_slots = sum(blocks)
    bounds = [
        _find_quantile_boundary(rank, num_slots)
        for rank in accumulate(blocks, initial=0)
    ]
    columns = {
        "name": pa.array(sizes.keys(), pa.string()),
        "number": pa.array(range(len(sizes)), pa.int32()),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array(map(float, targets.values()), pa.float64()),
        "quota": pa.array(quotas, pa.int64()),
        "low": pa.array(bounds[:-1], pa.float64()),
        "high": pa.array(bounds[1:], pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _rank_slots(sources_df: DataFrame, num_bins: int, num_slots: int) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and a ``rank`` among that source's slots."""
    # Bin the points and intervals to turn the range join into an equi-join.
    bin_ids = sequence(floor(col("low") * num_bins), floor(col("high") * num_bins))
    intervals_df = sources_df.select(
        "number", "low", "high", explode(bin_ids).alias("cell")
    )
    point = col("point")
    assigned_df = (
        sources_df.sparkSession.range(num_slots)
        .select(col("id").alias("slot"), van_der_corput(col("id")).alias("point"))
        .join(broadcast(intervals_df), floor(point * num_bins) == col("cell"))
        .where((point >= col("low")) & (point < col("high")))
        .select("slot", "number", lit(1).cast("bigint").alias("one"))
    )
    slice_id = floor(
        col("slot") / min(get_partition_count(num_slots, MIN_SLICES), ROWS_PER_SLICE)
    )
    ranked_df = with_running_aggregates(
        assigned_df,
        ["number"],
        "slot",
        {"rank": RunningAggregate(F.sum, "one", "<")},
        slice_id,
    )
    return ranked_df.select("slot", "number", zeroifnull("rank").alias("rank"))


def _split_into_blocks(docs_df: DataFrame, rows: int, block_size: int) -> DataFrame:
    """Split documents into segments at block boundaries. ``rank`` is the per-source block index."""
    last_epoch = ceil(try_divide("quota", "source_size")) - 1
    random_key = pmod(xxhash64("lot", "epoch"), lit(1 << _POINT_BITS)) / (
        1 << _POINT_BITS
    )
    samples_df = (
        docs_df.where(col("size") > 0)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch.cast("int"))))
        .withColumn("turn", struct("epoch", random_key.alias("draw"), "row"))
        .select("number", "row", "size", "quota", "epoch", "turn")
    )
    num_slices = max(MIN_SLICES, get_partition_count(rows, ROWS_PER_SLICE))
    slice_id = col("epoch") * num_slices + floor(col("turn.draw") * num_slices)
    offsets_df = with_running_aggregates(
        samples_df,
        ["number"],
        "turn",
        {"begin": RunningAggregate(F.sum, "size", "<")},
        slice_id,
    )

    doc_start = zeroifnull("begin")
    doc_end = least(doc_start + col("size"), col("quota"))
    within_quota_df = offsets_df.where(doc_start < doc_end)
    block_ranks = sequence(
        floor(doc_start / block_size), floor((doc_end - 1) / block_size)
    )
    block_start = col("rank") * block_size
    segment_start = greatest(doc_start, block_start)
    return within_quota_df.withColumn("rank", explode(block_ranks)).select(
        "number",
        "rank",
        "row",
        "epoch",
        (segment_start - block_start).alias("offset"),
        (segment_start - doc_start).alias("start"),
        (least(doc_end, block_start + block_size) - segment_start).alias("length"),
    )
