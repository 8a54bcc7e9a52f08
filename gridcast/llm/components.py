"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.common import only_result, stored


def _least(edges: DataFrame, label: str) -> DataFrame:
    """The smallest neighbour of each node `u`, the node itself included."""
    return stored(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), label)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_least(both, "large-star"), "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _least(down, "small-star")
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    own = least.select("u", F.col("least").alias("v"))
    return moved.unionByName(own).where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    `edges` has columns u and v of one integer type.  Self-links and nulls are ignored, repeated
    and reversed links are harmless.  Nodes without a link are not in the result.  Both steps keep
    the components; they end when every node is linked to the smallest one alone.  Each step is a
    grouped minimum, which is combined before the shuffle, and a join against the stored minima,
    whose large keys adaptive execution can split.
    """
    edges = stored(edges.where("u != v").select("u", "v").distinct(), "links")
    state = None
    while True:
        edges = only_result(lambda links: _small_star(_large_star(links)), edges, label="stars")
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if new == state:
            break
        state = new
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.unionByName(centres)
