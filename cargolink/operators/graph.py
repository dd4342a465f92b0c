"""Graph algorithms implemented as iterative joins.

Each iteration is materialised to a scratch table, which truncates lineage and limits recomputation
after an executor failure to part of one iteration. Neighbours are always aggregated rather than
collected into a list, so the edges of a high-degree node are distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from cargolink.operators.joins import salted_join
from cargolink.sources.scratch import stage


def find_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to each node's root, returning ``node``, ``root`` and ``hops``.

    Each node must have at most one row in ``parents``. Pointer jumping resolves a chain of n edges
    in about log2(n) iterations. Root and hops are null if the path enters a cycle.
    """
    paths = stage(
        parents.select(
            "node",
            col("parent").alias("reached"),
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    unresolved_count = None
    while True:
        next_paths = paths.toDF("reached", "next_reached", "next_hops", "next_ended")
        extended = salted_join(
            paths.where(~col("ended")), next_paths, "reached", "left"
        ).select(
            "node",
            coalesce("next_reached", "reached").alias("reached"),
            (col("hops") + zeroifnull("next_hops")).alias("hops"),
            coalesce("next_ended", lit(True)).alias("ended"),
        )
        paths = stage(paths.where("ended").unionByName(extended))
        previous_count = unresolved_count
        unresolved_count = paths.where(~col("ended")).count()
        # Each iteration resolves the path nearest a root, so no progress means the rest have none.
        if unresolved_count in (0, previous_count):
            break
    return paths.select(
        "node",
        when(col("ended"), col("reached")).alias("root"),
        when(col("ended"), col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its minimum reachable node (``component``).

    ``edges`` has two non-null columns of the same type; self-loops are ignored. The large-star and
    small-star steps of Kiveris et al. (2014) alternate until every component is a star around its
    minimum node. This takes a polylogarithmic number of iterations and never grows the edge count.
    """
    src, dst = edges.columns
    graph = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    )
    graph = stage(graph.where(col("node") != col("lower")).distinct())
    while not _is_star_forest(graph):
        graph = stage(_small_star(stage(_large_star(graph))))
    roots = graph.select("lower", "lower").distinct()
    return graph.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower")).toDF("lower", "least")
    joined = salted_join(edges, min_neighbours, "lower", "left")
    return joined.select("node", coalesce("least", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))
    src = when(col("lower") == col("least"), col("node")).otherwise(col("lower"))
    return (
        salted_join(edges, min_neighbours, "node")
        .select(src, "least")
        .toDF("node", "lower")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select("node", lit(1).alias("downward")).union(
        edges.select("lower", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("downward").alias("downward"), count("*").alias("n")
    )
    return degrees.where((col("downward") == 1) & (col("n") > 1)).isEmpty()
