"""Fixity checks for replicated WARC archives using Merkle trees.

Records starting in the same offset range are hashed into a leaf, and consecutive nodes into a
parent. Nodes are indexed by offset rather than record count, so all replicas have the same tree
shape even where corruption hides records. The audit compares roots and descends only into
mismatched subtrees. Each replica is read once, and only hashes are shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    floor,
    isnotnull,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from cargolink.llm.staging import checkpoint_table
from cargolink.llm.warc import hash_records

# A root covers 4 GB, which exceeds the maximum readable file size.
RANGE_BYTES = 1 << 16
FAN_OUT = 16
ROOT_LEVEL = 4

_NODE_KEYS = ["archive", "node"]


def build_merkle_trees(records_df: DataFrame) -> DataFrame:
    """Compute the ``hash`` of every ``node`` at each ``level``, per ``replica`` and ``archive``."""

    def build_level(
        child_df: DataFrame, parent: Column, pos_col: str, hash_col: str
    ) -> DataFrame:
        children = sort_array(collect_set(struct(pos_col, hash_col)))
        entries = transform(
            children, lambda c: concat_ws(":", c[pos_col], F.hex(c[hash_col]))
        )
        # Prefix the position column's name for domain separation between leaves and inner nodes.
        node_hash = unhex(sha2(concat_ws(",", lit(pos_col), entries), 256)).alias(
            "hash"
        )
        return child_df.groupBy("replica", "archive", parent.alias("node")).agg(
            node_hash
        )

    levels = [
        checkpoint_table(build_level(records_df, _leaf_index(), "offset", "sha256"))
    ]
    for _ in range(ROOT_LEVEL):
        levels.append(build_level(levels[-1], _parent_index(), "node", "hash"))
    level_dfs = (df.withColumn("level", lit(level)) for level, df in enumerate(levels))
    return reduce(DataFrame.union, level_dfs)


def audit_replicas(replicas: Mapping[str, DataFrame]) -> DataFrame:
    """Locate corruption across named replicas, each a DataFrame of ``archive`` and ``content``.

    Returns ``archive``, ``replica``, ``finding``, ``offset``, ``length``, ``target_uri`` and
    ``root``. An archive that matches across all replicas gets one ``intact`` row with its root
    hash. Other archives get a row for each offset and replica that differs from the consensus:
    ``unreadable``, ``altered``, ``missing`` or ``extra``. The consensus is the most common version
    at that offset, excluding unreadable ones. Ties prefer a present record over an absent one, then
    the replica listed first. Deleted or inserted bytes also misalign all later records in that
    archive.

    An archive with null or empty content is treated as absent, and a null name as the empty string.
    Duplicate rows count once, and other columns are ignored.
    """
    if len(replicas) < 2:
        raise ValueError("An audit needs at least two replicas")
    hashed_dfs = (
        hash_records(df).withColumn("replica", lit(name))
        for name, df in replicas.items()
    )
    records_df = checkpoint_table(
        reduce(DataFrame.union, hashed_dfs).fillna({"archive": ""})
    )
    trees_df = checkpoint_table(build_merkle_trees(records_df))

    def compare_hashes(nodes_df: DataFrame) -> DataFrame:
        all_match = (count("*") == len(replicas)) & (F.min("hash") == F.max("hash"))
        return nodes_df.groupBy(*_NODE_KEYS).agg(
            all_match.alias("same"), F.min("hash").alias("hash")
        )

    def expand_mismatches(
        diff_df: DataFrame, child_df: DataFrame, parent: Column
    ) -> DataFrame:
        mismatch_df = diff_df.where(~col("same")).select(
            "archive", col("node").alias("parent")
        )
        return child_df.withColumn("parent", parent).join(
            mismatch_df, ["archive", "parent"], "semi"
        )

    roots_df = diff_df = compare_hashes(trees_df.where(col("level") == ROOT_LEVEL))
    for level in reversed(range(ROOT_LEVEL)):
        diff_df = compare_hashes(
            expand_mismatches(
                diff_df, trees_df.where(col("level") == level), _parent_index()
            )
        )
    intact_df = roots_df.where("same").select(
        "archive", lit("intact").alias("finding"), lower(F.hex("hash")).alias("root")
    )
    corrupt_df = _find_discrepancies(
        expand_mismatches(diff_df, records_df, _leaf_index()), list(replicas)
    )
    return corrupt_df.unionByName(intact_df, allowMissingColumns=True)


def _leaf_index() -> Column:
    return floor(col("offset") / RANGE_BYTES)


def _parent_index() -> Column:
    return floor(col("node") / FAN_OUT)


def _find_discrepancies(records_df: DataFrame, replicas: Sequence[str]) -> DataFrame:
    record = struct("sha256", "readable", "length", "target_uri")
    per_replica = array(
        *(F.min(when(col("replica") == name, record)) for name in replicas)
    )
    versions = col("versions")

    def build_rank_key(version: Column, replica_index: Column) -> Column:
        return struct(
            coalesce(version["readable"], lit(True)).alias("possible"),
            size(F.filter(versions, lambda other: other.eqNullSafe(version))).alias(
                "votes"
            ),
            version.isNotNull().alias("present"),
            (-replica_index).alias("precedence"),
            version.alias("version"),
        )

    actual = col("own")
    consensus = col("accepted")
    finding = (
        when(~actual["readable"], "unreadable")
        .when(actual.eqNullSafe(consensus), None)
        .when(actual.isNull(), "missing")
        .when(consensus.isNull(), "extra")
        .otherwise("altered")
    )
    return (
        records_df.groupBy("archive", "offset")
        .agg(per_replica.alias("versions"))
        .withColumn(
            "accepted", array_max(transform(versions, build_rank_key))["version"]
        )
        .select("*", posexplode(versions).alias("order", "own"))
        .select(
            "archive",
            lit(list(replicas))[col("order")].alias("replica"),
            finding.alias("finding"),
            "offset",
            coalesce(actual["length"], consensus["length"]).alias("length"),
            coalesce(consensus["target_uri"], actual["target_uri"]).alias("target_uri"),
        )
        .where(isnotnull("finding"))
    )
