"""Connected components of a graph too large for one machine.

Alternating large-star and small-star steps hang every node onto the smallest
node of its component. Each step is two joins on node ids, and a node with
very many links costs one partial minimum per task. A count of each node's
links tells when only stars are left, which is far cheaper than a step that
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repricer.llm.staging import staged


def only_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour (``v``) or only larger ones."""
    above = edges.select(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    below = edges.select(F.col("v").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    ends = above.unionByName(below).groupBy("node").agg((F.sum("smaller") + F.max("larger")).alias("roles"))
    return (ends.agg(F.max("roles")).first()[0] or 0) <= 1


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but the smallest ones.

    ``links`` has two long columns, a and b, in any order, with repeats allowed.
    The result can stand for its links when more are added later.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(),
        "components",
    )
    while not only_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        others = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(others.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
