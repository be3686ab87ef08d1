"""Orders in graphs that the catalog describes: references between tables, and grants that rest on grants.

Every job takes as many rounds of joins as its longest chain has links.  A round's result
is checkpointed in the cluster's shared folder, so neither the plan nor the driver's memory grows with the graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root

TABLE = ["source_id", "schema", "table_name"]
#: Rounds after which the nodes found so far are written as one relation again.
_ROUNDS_KEPT = 10


def first_steps(start: DataFrame, edges: DataFrame, node: Sequence[str], carried: Sequence[str] = ()) -> DataFrame:
    """``start``'s nodes at step 0 and every node that ``edges`` lead to, with the fewest ``steps``.

    ``edges`` has the columns ``node`` and, for the other end, the same with the prefix ``to_``.
    ``carried`` columns of ``start`` follow each path, so one run searches from many origins.  Cycles are harmless.
    """
    shared_root(start.sparkSession)
    key = [*carried, *node]
    found = frontier = start.select(*key).distinct().withColumn("steps", F.lit(0)).checkpoint()
    step = 0
    while frontier.head(1):
        step += 1
        met = frontier.select(*key).join(edges, list(node)).select(*carried, *[F.col(f"to_{c}").alias(c) for c in node])
        frontier = met.distinct().join(found, key, "left_anti").withColumn("steps", F.lit(step)).checkpoint()
        found = found.union(frontier)
        if step % _ROUNDS_KEPT == 0:
            found = found.checkpoint()
    return found


def references(tables: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """``source_id, schema, table_name`` and the same with ``to_``: which of ``tables`` refers to which other."""
    refs = foreign_keys.select(*TABLE, F.col("source_id").alias("to_source_id"), F.col("remote_schema").alias("to_schema"),
                               F.col("remote_table").alias("to_table_name")).distinct()
    refs = refs.filter((F.col("schema") != F.col("to_schema")) | (F.col("table_name") != F.col("to_table_name")))
    known = tables.select(*TABLE).distinct()
    return refs.join(known, TABLE, "left_semi").join(known.toDF(*[f"to_{c}" for c in TABLE]), [f"to_{c}" for c in TABLE], "left_semi")


def load_waves(tables: DataFrame, refs: DataFrame) -> DataFrame:
    """``source_id, schema, table_name, wave``: every table comes after all those it refers to.

    In each round, references to tables that refer to none themselves drop out.  A table's wave is the number of rounds
    that it still refers to some table, plus one.  Those left when nothing drops out lie on a cycle or lead to one; their wave is NULL.
    """
    shared_root(tables.sparkSession)
    refs = refs.checkpoint()
    left, rounds = refs.count(), 0
    waiting = refs.select(*TABLE, F.lit(0).alias("round")).limit(0)
    while left:
        rounds += 1
        blocked = refs.select(*TABLE).distinct()
        waiting = waiting.union(blocked.withColumn("round", F.lit(rounds)))
        if rounds % _ROUNDS_KEPT == 0:
            waiting = waiting.groupBy(*TABLE).agg(F.max("round").alias("round")).checkpoint()
        refs = refs.join(blocked.toDF(*[f"to_{c}" for c in TABLE]), [f"to_{c}" for c in TABLE], "left_semi").checkpoint()
        if (now := refs.count()) == left:
            break
        left = now
    last = waiting.groupBy(*TABLE).agg(F.max("round").alias("round"))
    wave = F.when(F.lit(left > 0) & (F.col("round") == rounds), F.lit(None)).otherwise(F.coalesce("round", F.lit(0)) + 1)
    return tables.select(*TABLE).distinct().join(last, TABLE, "left").select(*TABLE, wave.cast("int").alias("wave"))


def needed_tables(tables: DataFrame, refs: DataFrame) -> DataFrame:
    """``source_id, schema, needed_schema, needed_table, steps``: tables of other schemas that a schema's own tables refer to,
    directly or through other tables, with the fewest references between."""
    refs = refs.checkpoint()
    start = refs.select("source_id", "schema", "table_name", F.col("schema").alias("own")).distinct()
    found = first_steps(start, refs, TABLE, ["own"])
    return found.filter(F.col("own") != F.col("schema")).select(
        "source_id", F.col("own").alias("schema"), F.col("schema").alias("needed_schema"), F.col("table_name").alias("needed_table"), "steps")


def regrant_order(grants: DataFrame) -> DataFrame:
    """``grants`` with the earliest ``step`` at which each can be repeated, NULL if never.

    A table's owner can grant at step 1; others one step after they were granted the privilege with the right to pass it on.
    """
    right = ["source_id", "schema", "table_name", "privilege", "user"]
    own = F.col("schema")
    start = grants.select(*right[:-1], own.alias("user"))
    passed = grants.filter("grantable").select(
        *right[:-1], F.col("grantor").alias("user"), *[F.col(c).alias(f"to_{c}") for c in right[:-1]], F.col("grantee").alias("to_user")).distinct()
    steps = first_steps(start, passed, right).withColumnRenamed("user", "grantor")
    return grants.join(steps, [*right[:-1], "grantor"], "left").select(*grants.columns, (F.col("steps") + 1).cast("int").alias("step"))
