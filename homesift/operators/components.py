"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.sources.tables import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, component): the least node that can be reached from each end of a link (one, other).

    Every round takes the least component among a node's neighbours, then the component of that
    component, which halves the way left to go.
    """
    both = materialize(links.select("one", "other").union(links.select("other", "one")))
    parts = materialize(both.groupBy(F.col("one").alias("node")).agg(F.least(F.min("one"), F.min("other")).alias("component")))
    while True:
        near = both.join(parts.withColumnRenamed("node", "other"), "other").groupBy(F.col("one").alias("node")).agg(
            F.min("component").alias("near"))
        closer = parts.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("next"))
        jump = parts.select(F.col("node").alias("next"), F.col("component").alias("far"))
        moved = materialize(closer.join(jump, "next").select("node", "old", F.least("next", "far").alias("component")))
        parts = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return parts
