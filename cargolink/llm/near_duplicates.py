"""Near-duplicate detection using MinHash LSH, without materializing all pairs in a bucket.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that match on a band share a bucket, whose minimum node id is its pivot. All nodes in a
   pivot's buckets form its candidate group.
3. Each node is compared with its pivots, first by signature and then by full shingle set. The
   large-star/small-star algorithm computes connected components from the resulting edges. This
   resolves most candidate groups in linear time.
4. Groups that still span multiple components are compared in tiles of bounded size. The largest
   component is not compared with itself, and a tile emits no more edges than it has members. As a
   result, no bucket is capped and no edge that would merge two components is lost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from cargolink.llm.batches import iter_utf8_texts
from cargolink.llm.minhash import MINIMUM_TYPE, MinHash
from cargolink.llm.staging import releasing_shuffles, checkpoint_table
from cargolink.operators.graph import connected_components
from cargolink.operators.joins import salted_join

# Target size of a block (one side of a tile) and fixed overhead per member, both in shingles.
BLOCK_SHINGLES, MEMBER_SHINGLES = 1 << 19, 1 << 12


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the minimum id in the connected component, and rows with that id are kept.
    Text that is null or has no words has no shingles and matches nothing. Each row is evaluated on
    its own text, so duplicate rows get identical results. Rows with a null id are matched normally,
    but the component id is null only if the component has no other id. Other columns are dropped.
    """
    return _find_components(docs, minhash).select(
        "version.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("version.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns."""
    leaders = (
        _find_components(docs, minhash)
        .select(col("leader").alias("version"))
        .distinct()
    )
    keyed_docs = docs.select(_version(), struct("*").alias("document"))
    return (
        keyed_docs.dropDuplicates(["version"])
        .join(leaders, "version")
        .select("document.*")
    )


def _version() -> Column:
    """Build a version key from the document id and text hash. Keys sort by id, nulls last."""
    fields = (
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("version")


def _find_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``version``, ``n_shingles`` and its component's minimum version."""
    sketches = checkpoint_table(_compute_sketches(docs, minhash))
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("version"))
    nodes = checkpoint_table(
        sketches.where(col("n_shingles") > 0)
        .withColumn("place", row_number)
        .where(col("place") == 1)
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "version",
            "signature",
        )
    )
    groups = checkpoint_table(_build_candidate_groups(nodes, minhash))
    profiles = checkpoint_table(_build_candidate_profiles(docs, nodes, groups, minhash))

    with releasing_shuffles(docs.sparkSession):
        pivot_components = connected_components(
            _find_pivot_edges(groups, profiles, minhash)
        )
        members = _find_unresolved_members(
            _with_component(groups, pivot_components), profiles, minhash
        )
        merged_components = connected_components(
            _find_tile_edges(members, profiles, minhash)
        )

    initial_labels = _with_component(nodes.drop("signature"), pivot_components)
    contracted = initial_labels.select(
        "digest", "version", col("component").alias("node")
    )
    final_labels = checkpoint_table(_with_component(contracted, merged_components))
    leaders = final_labels.groupBy("component").agg(F.min("version").alias("leader"))
    digest_leaders = salted_join(final_labels, leaders, "component").select(
        "digest", "leader"
    )
    return salted_join(
        sketches.drop("signature"), digest_leaders, "digest", "left"
    ).select("version", "n_shingles", coalesce("leader", "version").alias("leader"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = salted_join(rows, components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    @arrow_udf("n_shingles bigint, digest binary, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = [
            (
                len(shingles),
                xxh3_128_digest(shingles),
                minhash.signature(shingles).tobytes(),
            )
            for shingles in map(minhash.shingles, iter_utf8_texts(texts))
        ]
        fields = {
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "signature": pa.binary(),
        }
        return pa.array(rows, pa.struct(fields))

    return docs.select(_version(), sketch("text").alias("sketch")).select(
        "version", "sketch.*"
    )


def _build_candidate_groups(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return distinct pairs of each ``pivot`` and every other ``node`` in its LSH buckets."""
    band_bytes = minhash.rows * MINIMUM_TYPE.itemsize
    band = explode(sequence(lit(0), lit(minhash.bands - 1)))
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    members = nodes.withColumn("band", band).select(bucket.alias("bucket"), "node")
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .where(col("size") > 1)
    )
    pairs = salted_join(members, pivots, "bucket").select("pivot", "node")
    return pairs.where(col("pivot") != col("node")).distinct()


def _build_candidate_profiles(
    docs: DataFrame, nodes: DataFrame, groups: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``signature`` and full ``shingles`` set, only for nodes that share a bucket."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                minhash.shingles(text).tobytes()
                for text in iter_utf8_texts(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets, pa.binary())
            )

    candidate_ids = groups.select(
        explode(array("pivot", "node")).alias("node")
    ).distinct()
    candidate_nodes = nodes.join(candidate_ids, "node", "left_semi")
    texts = salted_join(docs.select(_version(), "text"), candidate_nodes, "version")
    deduplicated = texts.select("node", "signature", "text").dropDuplicates(["node"])
    return deduplicated.mapInArrow(
        compute_shingles, "node bigint, signature binary, shingles binary"
    )


def _unpack_shingle_sets(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in packed]


def _find_pivot_edges(
    groups: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return matching pivot-node pairs, prefiltering on signatures before joining shingle sets."""

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = profiles.select("node", column)
        with_node_values = salted_join(
            pairs.select("pivot", "node"), values.toDF("node", "own"), "node"
        )
        return salted_join(with_node_values, values.toDF("pivot", "other"), "pivot")

    def signatures_match_at(index: Column) -> Column:
        width = MINIMUM_TYPE.itemsize
        node_hash, pivot_hash = (
            substring(side, index * width + 1, width) for side in ("own", "other")
        )
        return node_hash == pivot_hash

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(
                minhash.linked, _unpack_shingle_sets(left), _unpack_shingle_sets(right)
            ),
            pa.bool_(),
        )

    indices = sequence(lit(0), lit(minhash.bands * minhash.rows - 1))
    passes_prefilter = (
        size(F.filter(indices, signatures_match_at)) >= minhash.min_agreement
    )
    candidates = join_pair_values(groups, "signature").where(passes_prefilter)
    return (
        join_pair_values(candidates, "shingles")
        .where(is_similar("own", "other"))
        .select("pivot", "node")
    )


def _find_unresolved_members(
    members: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return group members that could still match another component, with their ``weight``.

    A node is pruned if too few of its shingles occur in any other node. This loses no matches, and
    eliminates in linear time the groups of unrelated documents that quote the same passage.
    """

    def filter_unresolved_groups(df: DataFrame) -> DataFrame:
        groups = df.groupBy("pivot").agg(
            (F.min("component") < F.max("component")).alias("split")
        )
        return salted_join(df, groups.where("split"), "pivot", "left_semi")

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = _unpack_shingle_sets(batch["shingles"])
            nodes = np.repeat(batch["node"].to_numpy(), list(map(len, shingle_sets)))
            yield pa.record_batch(
                {"node": nodes, "shingle": np.concatenate(shingle_sets).view(np.int64)}
            )

    members = checkpoint_table(filter_unresolved_groups(members))
    candidates = profiles.join(members.select("node").distinct(), "node").select(
        "node", "shingles"
    )
    unshared_counts = (
        candidates.mapInArrow(explode_shingles, "node bigint, shingle bigint")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    n_shingles = floor(length("shingles") / 8)
    eligible = (
        candidates.join(unshared_counts, "node", "left")
        .where(
            100 * (n_shingles - zeroifnull("unshared"))
            >= minhash.min_percent * n_shingles
        )
        .select("node", (n_shingles + MEMBER_SHINGLES).alias("weight"))
    )
    return checkpoint_table(
        filter_unresolved_groups(members.join(checkpoint_table(eligible), "node"))
    )


def _find_tile_edges(
    members: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the edges between components within each candidate group."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        blocks = tile["block"].to_numpy()
        edges = minhash.spanning_links(
            components,
            minhash.unpack_signatures(tile["signature"].to_pylist()),
            _unpack_shingle_sets(tile["shingles"]),
            left=blocks == tile["left"][0].as_py(),
            right=blocks == tile["right"][0].as_py(),
        )
        src, dst = components[np.array(list(edges), np.intp).reshape(-1, 2)].T
        return pa.table({"one": src, "other": dst})

    tiles = salted_join(_assign_tiles(members), profiles, "node").groupBy(
        "pivot", "left", "right"
    )
    return tiles.applyInArrow(compare_tile, "one bigint, other bigint")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to a ``block`` and replicate it to that block's (``left``, ``right``) tiles.

    The blocks of a group's largest component are numbered last and never paired with each other.
    """
    weights = members.groupBy("pivot", "component").agg(F.sum("weight").alias("weight"))
    layouts = weights.groupBy("pivot").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias("minor"),
        ceil(F.max("weight") / BLOCK_SHINGLES).alias("major"),
    )
    in_largest = col("component") == col("largest")
    n_minor = col("minor")
    n_major = col("major")
    node_hash = xxhash64("node")
    block = when(in_largest, n_minor + pmod(node_hash, n_major)).otherwise(
        pmod(node_hash, n_minor)
    )
    paired_blocks = sequence(
        lit(0), when(in_largest, n_minor).otherwise(n_minor + n_major) - 1
    )
    replicated = salted_join(members, layouts, "pivot").select(
        "pivot",
        "node",
        "component",
        block.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_keys).drop("partner")
