"""Connected components of a link table, in few rounds however long its chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.operators.keys import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns node, component.

    ``links`` has columns a and b of any type that can be ordered, in any direction
    and with repeats. Each round hangs a node's larger neighbours, then the node
    itself, on its smallest neighbour, which shortens every chain by a constant factor.
    Rounds are written to the shared folder. Only minima are taken per node, so a node
    with very many links is combined before the shuffle.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b")
        .distinct()
    )
    while _tangled(edges):
        larger = _hang(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "b > a")
        edges = materialize(_hang(larger, "true").distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _tangled(edges: DataFrame) -> bool:
    """Whether a node hangs on several others, or on one that itself hangs on another."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1 and up > 0").count() > 0


def _hang(edges: DataFrame, which: str) -> DataFrame:
    """Each chosen neighbour b of a, and a itself, linked to a's smallest neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return moved.unionByName(own).where("a <> b")
