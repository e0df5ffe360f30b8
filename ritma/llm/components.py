"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritma.session import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every linked id.

    ``links`` has long columns ``a`` and ``b``.  In each pass every id moves to
    its smallest neighbour and links between ids that meet disappear, so at
    least half of the ids left go each time, however long the chains are.
    """
    links = freeze(links.where("a <> b").select("a", "b").distinct())
    found = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        step = freeze(step.withColumnRenamed("a", "id"))
        if found is None:
            found = step.withColumnRenamed("to", "component")
        else:
            found = freeze(
                found.join(step.withColumnRenamed("id", "component"), "component", "left").select(
                    "id", F.coalesce("to", "component").alias("component")
                )
            )
        first = step.select(F.col("id").alias("a"), F.col("to").alias("new_a"))
        second = step.select(F.col("id").alias("b"), F.col("to").alias("new_b"))
        links = freeze(
            links.join(first, "a")
            .join(second, "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found
