"""Exact top-k search by inner product with vector-approximation files (Weber et al., 1998).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
handles one shard and one block. It scans the shard's quantised cells to bound every distance (the
negated inner product), then reads exact vectors in order of lower bound, stopping once the top k
are final. The per-shard results are then merged, so the full set of pairs is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from cargolink.llm.staging import get_partition_count

_QUERY_BATCH_SIZE = 64
_HIT_COLUMNS = ("query_id", "version", "vec_id", "score")


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to a ``vector`` of floor(scale * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


class VectorApproximationFile:
    """An index that stores integer vectors along with the grid cell of each component.

    The grid divides every dimension into ``2 ** bits`` equal-frequency cells.

    Attributes:
        exact_reads: Total number of exact vectors read across all searches.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bits: int):
        self._ids, self._vectors = ids, vectors
        ranks = np.linspace(0, len(vectors) - 1, (1 << bits) + 1).astype(int)
        self._edges = np.sort(vectors, axis=0)[ranks]
        self._cells = np.empty(vectors.shape, np.uint8)
        for axis, inner_edges in enumerate(self._edges[1:-1].T):
            self._cells[:, axis] = inner_edges.searchsorted(vectors[:, axis])
        self.exact_reads = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top-k ids and scores for each query, excluding vectors with the query's id."""
        for query_id, query, (lower, upper) in zip(
            query_ids, queries, self._bounds(queries)
        ):
            candidates = np.flatnonzero(self._ids != query_id)
            if len(candidates) > k:
                candidates = candidates[
                    lower[candidates] <= np.partition(upper[candidates], k - 1)[k - 1]
                ]
            candidates = candidates[np.argsort(lower[candidates])]
            ids = np.empty(0, np.int64)
            distances = np.empty(0, np.int64)
            num_read = 0
            while num_read < len(candidates) and (
                len(ids) < k or lower[candidates[num_read]] <= distances[-1]
            ):
                batch = candidates[num_read : num_read + max(k, num_read // 2)]
                ids = np.concatenate([ids, self._ids[batch]])
                distances = np.concatenate([distances, -(self._vectors[batch] @ query)])
                top_k = np.lexsort((ids, distances))[:k]
                ids = ids[top_k]
                distances = distances[top_k]
                num_read = num_read + len(batch)
            self.exact_reads += num_read
            yield ids, -distances

    def _bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield lower and upper bounds on each query's distance to every vector."""
        edges = self._edges.astype(float)
        axes = np.arange(self._cells.shape[1])
        centres = ((edges[1:] + edges[:-1]) / 2)[self._cells, axes]
        radii = ((edges[1:] - edges[:-1]) / 2)[self._cells, axes]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE].astype(float)
            magnitudes = np.abs(batch) @ np.abs(edges).max(axis=0)
            if magnitudes.max() >= 2.0**63:
                raise OverflowError(
                    "Inner products of these vectors don't fit in 64 bits"
                )
            rounding_error = magnitudes[:, None] * (len(axes) + 4) * np.finfo(float).eps
            estimate = -batch @ centres.T
            max_error = np.abs(batch) @ radii.T + rounding_error
            yield from zip(estimate - max_error, estimate + max_error)


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bits: int = 6,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top k inner products: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches rows with its own
    id, and ties go to the smaller id. Rows with a null id, vector or component are dropped. Shorter
    vectors are zero-padded. Duplicate candidates are ranked separately, while queries are
    deduplicated. Other columns are ignored.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("Ask for at least one result, with 1 to 8 bits per component")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).distinct()
    num_shards = get_partition_count(vectors.count(), shard_rows)
    num_blocks = get_partition_count(queries.count(), block_rows)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
        if shard.num_rows and block.num_rows:
            shard_matrix, query_matrix = _to_matrices(shard["vector"], block["vector"])
            index = VectorApproximationFile(
                shard["vec_id"].to_numpy(), shard_matrix, bits
            )
            query_ids = block["vec_id"].to_numpy()
            versions = block["version"].to_numpy()
            for *query_key, top_k in zip(
                query_ids, versions, index.search(query_ids, query_matrix, k)
            ):
                hits.append(np.stack(np.broadcast_arrays(*query_key, *top_k)))
        return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits, axis=1))))

    def hash_partition(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(num_partitions)).cast("int")

    def explode_partitions(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    vectors = _limit_duplicates(vectors, k)
    keyed_vectors = vectors.select(
        "*",
        hash_partition(num_shards).alias("shard"),
        explode_partitions(num_blocks).alias("block"),
    )
    keyed_queries = queries.select(
        "*",
        explode_partitions(num_shards).alias("shard"),
        hash_partition(num_blocks).alias("block"),
    )
    hits = (
        keyed_vectors.groupBy("shard", "block")
        .cogroup(
            keyed_queries.withColumn("version", xxhash64("vector")).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            search_shard, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        )
    )
    rank_window = Window.partitionBy("query_id", "version").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.where(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))


def _limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row. Extras can't reach the top k and would skew a shard."""
    counts = vectors.groupBy("vec_id", "vector").count()
    copies = explode(sequence(lit(1), least("count", lit(k))))
    return counts.withColumn("count", copies).drop("count")


def _to_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    list_arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(row_lengths.max() for row_lengths in lengths)
    for vectors, row_lengths in zip(list_arrays, lengths):
        matrix = np.zeros((len(row_lengths), width), np.int64)
        matrix[np.arange(width) < row_lengths[:, None]] = vectors.flatten().to_numpy()
        yield matrix
