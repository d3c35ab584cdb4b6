"""Connected components of an edge list, by alternating large-star and small-star steps.

Every step links a node's neighbours to the smallest of them, so paths shrink
by about half each round and long chains need few rounds. Rounds go on until
the links stay the same. The links never outnumber the given ones, and
they are checkpointed every round so the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``dst`` of every ``src`` to the smallest node among them all."""
    least = pairs.groupBy("src").agg(F.min("dst").alias("near"))
    # Stored, so that Spark can split the join at a node with very many neighbours.
    least = least.select("src", F.least("src", "near").alias("least")).checkpoint()
    linked = pairs.join(least, "src")
    if larger_only:
        return linked.where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return (
        linked.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .unionByName(least.select("src", F.col("least").alias("dst")))
        .where("src <> dst")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    ``edges``: (src, dst) undirected links. Links with a null end or from a
    node to itself are ignored, so nodes without other links are absent.
    """
    links = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    links, before = links.distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        links = _star(_star(both, larger_only=True).distinct(), larger_only=False).distinct().checkpoint()
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
