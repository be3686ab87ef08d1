"""Connected components of a graph too large for one machine.

Two join-and-aggregate steps alternate.  Each re-hangs neighbours onto the
smallest neighbour, so every component shrinks to a star around its smallest
node in a number of rounds that grows with the logarithm of its size.  A hub
costs one partial minimum per task, never a collected neighbour list.

Every task of a round leaves files of its own on disk, even without a row, until
the driver collects its garbage.  So a round has as many tasks as its links need,
whatever the number of shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root

#: A task of a round takes about as many links, or fewer if cores would be idle.
_TASK_LINKS = 1 << 18


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``: the smallest node it is linked with.

    ``a`` and ``b`` are of one orderable type.  Edges with a NULL end are
    ignored; an edge from a node to itself keeps that node as a component.
    Each round is checkpointed in the cluster's shared folder.
    """
    shared_root(edges.sparkSession)
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).dropna()
    ends = _checked(ends.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct())  # read twice below
    alone, links = ends.filter("x = y"), ends.filter("x <> y")
    state = _state(links)
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, state[0] // _TASK_LINKS)  # no round adds links
    while state[0]:
        links = _checked(_hang_small(_hang_large(links.coalesce(tasks), tasks), tasks))
        if (new := _state(links)) == state:
            break
        state = new
    found = links.select(F.col("x").alias("node"), F.col("y").alias("component"))
    roots = links.select(F.col("y").alias("node"), F.col("y").alias("component"))
    return found.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _hang_large(links: DataFrame, tasks: int) -> DataFrame:
    """Every larger neighbour of a node moves to that node's smallest neighbour."""
    both = links.union(links.select("y", "x"))
    least = both.groupBy("x").agg(F.least("x", F.min("y")).alias("root"))
    moved = both.filter("y > x").join(least, "x").select(F.col("y").alias("x"), F.col("root").alias("y"))
    return moved.coalesce(tasks).distinct().coalesce(tasks)


def _hang_small(links: DataFrame, tasks: int) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("x").agg(F.min("y").alias("root"))
    moved = links.join(least, "x").filter("y <> root").select(F.col("y").alias("x"), F.col("root").alias("y"))
    return moved.union(least.select("x", "root")).coalesce(tasks).distinct().coalesce(tasks)


def _checked(links: DataFrame) -> DataFrame:
    return links.checkpoint(eager=True)


def _state(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first())
