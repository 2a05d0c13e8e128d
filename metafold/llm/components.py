"""Connected components of a table of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metafold.llm.storage import stored


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    The large star moves the neighbours above a node, the small star those below it and the node.
    ``links`` has a > b; so has the result.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    joined = both.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two columns of ids; directions, repeats and links of a node to itself do not
    matter. Nodes that are their component's smallest, or have no link, are not listed.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        links = stored(_stars(_stars(links, large=True), large=False), "stars")
        # Stars are settled when a round leaves the same links.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
