"""Connected components of a large graph by alternating large-star and small-star rounds.

Each round hangs every node's neighbours under the smallest node known to them. Groups of any shape, long chains
included, collapse to stars within about log(n) rounds. A node's neighbours are never gathered: minima are aggregated
before the shuffle, and joins on a node with very many edges are split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import save


def _hang(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with v replaced by the smallest v of u; u itself keeps an edge to it."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links in the first two columns; ``root`` is the group's smallest node.

    Repeated links and links of a node to itself do no harm; a node without a link to another has no row, and links
    with a null end are left out.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    now = save(edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = found
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        now = save(_hang(large), "links")
