"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.storage import written


def _to_smallest(arcs: DataFrame) -> DataFrame:
    """For arcs (node, other) in both directions: node, other and the node's least neighbour."""
    least = arcs.groupBy("node").agg(F.min("other").alias("least"))
    return arcs.join(least.withColumn("least", F.least("node", "least")), "node")


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: node, component (its smallest node).

    edges has two columns of the same integer type, in any direction and with repeats; nulls
    are ignored.  Each round first ties every node's larger neighbours to its smallest
    neighbour, then every node and its smaller neighbours to the smallest, until all
    components are stars.  The number of rounds grows with the logarithm of the number of
    nodes, and no node's neighbours are gathered in one place.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    links = written(links.where("node > other").distinct(), "edges")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _to_smallest(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        small = _to_smallest(large)
        small = small.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            small.select("node", F.col("least").alias("other"))
        )
        links = written(small.where("node > other").distinct(), "edges")
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if now == state:
            break
        state = now
    stars = links.select("node", F.col("other").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
