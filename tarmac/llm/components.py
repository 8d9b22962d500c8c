"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("u", "v").union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    lower = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return lower.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of longs); component is the smallest node.

    Alternates the large-star and small-star steps until every node hangs on
    its component's smallest node. Both steps replace a node's neighbours by a
    minimum that is aggregated before the shuffle, so a node with very many
    links is never gathered in one place. Edges with a null end and loops are ignored.
    """
    a, b = edges.columns[:2]
    current = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                     .where(F.col(a) != F.col(b)).distinct(), "edges")
    state = None
    while True:
        new = current.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if new == state:
            break
        state = new
        current = stored(_small_star(_large_star(current)), "edges")
    roots = current.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
