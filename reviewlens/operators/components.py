"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component): every linked node with the smallest node it is connected to.

    ``links`` has the columns src and dst; direction, repeats and loops do not
    matter. Nodes without a link to another node are left out.

    Every round first moves each link from its smaller end to the smallest
    neighbour of that end, then links all smaller neighbours of a node to the
    smallest of them. Chains shorten by a factor each round, so the number of
    rounds grows with the logarithm of the longest chain, and no step gathers
    the neighbours of a node in one place.
    """
    current = materialize(
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
        .distinct(), name)
    before = _fingerprint(current)
    while True:
        smallest = (current.select(F.col("component").alias("_end"), F.col("component").alias("_near"))
                    .unionByName(current.select(F.col("node").alias("_end"), F.col("component").alias("_near")))
                    .groupBy("_end").agg(F.min("_near").alias("_smallest")))
        moved = (current.join(smallest, F.col("component") == F.col("_end"))
                 .select("node", F.col("_smallest").alias("component")).distinct())
        lowest = moved.groupBy("node").agg(F.min("component").alias("_lowest"))
        pairs = moved.join(lowest, "node")
        current = materialize(
            pairs.select("node", F.col("_lowest").alias("component"))
            .unionByName(pairs.where(F.col("component") != F.col("_lowest"))
                         .select(F.col("component").alias("node"), F.col("_lowest").alias("component")))
            .distinct(), name)
        after = _fingerprint(current)
        if after == before:
            return current
        before = after
