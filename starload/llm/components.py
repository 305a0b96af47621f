"""Connected components of a large set of links.

Links are rewritten until every component is a star around its smallest node:
in turn, each node points its larger neighbours, then its smaller ones, at the
smallest node that it knows. A step is one aggregation and one join between
stored tables, so adaptive execution can split a node with very many links, and
the number of steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starload.llm.common import WorkTables


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long).

    ``component`` is the smallest node that can be reached. Null ends, loops
    and repeated links change nothing; no links give an empty table.
    """
    work = WorkTables(links.sparkSession, "components")
    a, b = links.columns[:2]
    edges = work.keep(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                      .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
                      .distinct(), "links-0")
    step, before = 0, _state(edges)
    while before[0]:
        for larger in (True, False):
            step += 1
            edges = _point_at_smallest(work, edges, larger, step)
            work.drop(f"links-{step - 1}", f"smallest-{step}")
        after = _state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select(F.col("low"), F.col("low")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A count and a checksum: equal ones mean that a step changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(
        F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _point_at_smallest(work: WorkTables, edges: DataFrame, larger: bool, step: int) -> DataFrame:
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("neighbour"))
    if larger:
        ends = ends.union(edges.select(F.col("low"), F.col("high")))
    smallest = work.keep(ends.groupBy(F.col("node").alias("centre")).agg(
        F.least(F.min("neighbour"), F.col("centre")).alias("smallest")), f"smallest-{step}")
    joined = ends.join(smallest, F.col("node") == F.col("centre"))
    if larger:
        moved = joined.where("neighbour > node").select(
            F.col("neighbour").alias("high"), F.col("smallest").alias("low"))
    else:
        moved = joined.select(F.col("neighbour").alias("high"), F.col("smallest").alias("low")) \
            .union(smallest.select(F.col("centre"), F.col("smallest")))
    return work.keep(moved.where("high <> low").distinct(), f"links-{step}")
