"""Reachability and earliest arrival times in a temporal graph."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, spark_partition_id

from cargolink.operators.joins import salted_join
from cargolink.sources.scratch import stage


def earliest_reach(
    sources: DataFrame,
    contacts: DataFrame,
    by: Sequence[str],
    block_contacts: int = 250_000,
) -> DataFrame:
    """Compute each node's earliest arrival time along time-respecting paths from the sources.

    The contacts are range-partitioned once by time into equal-sized blocks, which may split a
    single timestamp. Each iteration sends the frontier (nodes whose time just improved) to the
    blocks holding their contacts, and traverses only those blocks. A traversal follows whole paths,
    so the iteration count depends on how often a path crosses blocks, not on its length.

    Args:
        sources: Each source ``node`` and its start ``time``; one row per node.
        contacts: Edges from ``node`` to ``other`` at ``time``, usable only if ``node`` has been
            reached by then. Must not contain nulls.
        by: Grouping columns in both DataFrames; each group is an independent graph.
        block_contacts: Approximate maximum number of contacts per task. Does not affect results.

    Returns:
        ``by``, ``node`` and the earliest ``time`` for each reachable node.
    """
    node_keys = [*by, "node"]
    block_keys = [*by, "block"]

    def traverse_block(edges: pa.Table, seeds: pa.Table) -> pa.Table:
        """Return the earliest edge that reaches each node from the seeds within one block."""

        def dense_ranks(*columns: pa.ChunkedArray) -> list[np.ndarray]:
            values = np.concatenate([column.to_numpy() for column in columns])
            split_points = np.cumsum([len(column) for column in columns[:-1]])
            return np.split(np.unique(values, return_inverse=True)[1], split_points)

        edges = edges.sort_by("node")
        src, dst, active = dense_ranks(edges["node"], edges["other"], seeds["node"])
        times, seed_times = dense_ranks(edges["offered"], seeds["time"])
        offsets = src.searchsorted(np.arange(2 * len(src) + 1))
        arrival = np.full(len(offsets), np.iinfo(np.int64).max)
        arrival[active] = seed_times
        parent_edge = np.full(len(arrival), -1)
        while len(active):
            out_degrees = offsets[active + 1] - offsets[active]
            outgoing = np.repeat(
                offsets[active + 1] - out_degrees.cumsum(), out_degrees
            )
            outgoing += np.arange(len(outgoing))
            improving = outgoing[
                (arrival[src[outgoing]] <= times[outgoing])
                & (times[outgoing] < arrival[dst[outgoing]])
            ]
            improving = improving[np.argsort(times[improving])]
            active, earliest = np.unique(dst[improving], return_index=True)
            arrival[active], parent_edge[active] = (
                times[improving[earliest]],
                improving[earliest],
            )
        return edges.take(parent_edge[parent_edge >= 0])

    reached = frontier = stage(sources.select(*node_keys, "time"))
    contacts = stage(contacts.select(*node_keys, "other", col("time").alias("offered")))
    partitioned = contacts.repartitionByRange(
        contacts.count() // block_contacts + 1, *by, "offered", "node", "other"
    )
    blocks = stage(partitioned.withColumn("block", spark_partition_id()))
    last_contacts = stage(
        blocks.groupBy(*block_keys, "node").agg(F.max("offered").alias("last_offer"))
    )
    while True:
        active_nodes = salted_join(last_contacts, frontier, node_keys).where(
            col("time") <= col("last_offer")
        )
        seeds = stage(active_nodes.select(*block_keys, "node", "time"))
        if seeds.isEmpty():
            return reached.drop("improved")
        active_blocks = salted_join(
            blocks, seeds.select(block_keys).distinct(), block_keys, "left_semi"
        )
        traversed_edges = (
            active_blocks.groupBy(block_keys)
            .cogroup(seeds.groupBy(block_keys))
            .applyInArrow(traverse_block, active_blocks.schema)
        )
        candidates = traversed_edges.select(*by, col("other").alias("node"), "offered")
        previous_time = F.min("time")
        earliest = least(previous_time, F.min("offered"))
        reached = stage(
            reached.unionByName(candidates, allowMissingColumns=True)
            .groupBy(node_keys)
            .agg(
                earliest.alias("time"),
                (~earliest.eqNullSafe(previous_time)).alias("improved"),
            )
        )
        frontier = reached.where("improved")
