"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspace.operators.sequence import materialize


def _pull_to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link each node's neighbours ``b`` to the smallest node near it, where ``keep`` holds."""
    least = edges.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
    moved = edges.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, as (``node``, ``component``).

    ``edges`` has two columns of one orderable type, in any direction and with
    repeats; a component is named after its smallest node.  The edges are
    rewired towards smaller neighbours, alternately from the larger and the
    smaller side, until each component is a star around its smallest node.
    That takes a number of passes that grows with the logarithm of the
    longest chain.  No node's neighbours are ever gathered in one place.
    """
    a, b = edges.columns
    # The edges may be costly to find, and each pass reads them several times.
    now = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest one; a chain shortens by half.
        large = _pull_to_smallest(both, "b > a").distinct()
        # Smaller neighbours and the node itself move to the smallest one.
        smaller = _pull_to_smallest(large, "b <> m")
        own = large.groupBy("a").agg(F.min("b").alias("b"))
        now = materialize(smaller.union(own).distinct())
        state = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        before = state
