"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.sources.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node and component.

    links has a and b.  Every round points each node at its smallest neighbour and carries the links over to
    those; components shrink to their smallest node in about as many rounds as their
    diameter has binary digits.  Nodes without links do not appear.
    """
    links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    reached = None
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "component-step")
        if reached is None:
            reached = step.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = reached.join(step, reached.component == step.a, "left")
            reached = materialize(moved.select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = links.join(step, "a").select(F.col("to").alias("x"), "b").join(step.withColumnRenamed("a", "b"), "b")
        ends = ends.where("x != to").select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).distinct()
        links = materialize(ends, "links")
    if reached is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return reached
