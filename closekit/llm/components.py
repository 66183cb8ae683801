"""Connected components of a graph that Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (columns a, b) is connected to: node, component.

    Each round points every node to its smallest neighbour, follows that pointer
    once more, and contracts the links. At least half of the nodes of every
    component disappear, so the rounds grow with the logarithm of its size.
    """
    links = staged(links.where(F.col("a") != F.col("b")).distinct(), "links")
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = labels.withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("from")).agg(F.least("a", F.min("b")).alias("to"))
        smallest = staged(smallest, "pointers")
        on = smallest.select(F.col("from").alias("to"), F.col("to").alias("further"))
        to = staged(smallest.join(on, "to").select("from", F.col("further").alias("to")), "pointers")
        labels = staged(
            labels.join(to, labels.component == to["from"], "left").select("node", F.coalesce("to", "component").alias("component")),
            "labels",
        )
        ends = [to.select(F.col("from").alias(end), F.col("to").alias(f"new_{end}")) for end in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = staged(moved.where(F.col("a") != F.col("b")).distinct(), "links")
    return labels
