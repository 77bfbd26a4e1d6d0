"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; the direction, repeats and
    self-links don't matter, and links with a NULL end are ignored. Nodes are re-linked to the
    smallest node near them until each component is a star. Every step is a grouped minimum and
    a join, so a node with very many links is combined before the shuffle.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = cut_lineage(edges.where("a is not null and b is not null and u > v").distinct())
    while not _only_stars(edges):
        edges = cut_lineage(_link_to_smallest(_link_larger_to_smallest(edges)))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node has either one link to a smaller node or only links to larger ones."""
    ends = edges.select(F.explode(F.map_from_arrays(F.array("u", "v"), F.array(F.lit(1), F.lit(0)))))
    nodes = ends.groupBy("key").agg(F.sum("value").alias("up"), F.count(F.lit(1)).alias("n"))
    return nodes.where("up > 1 or (up = 1 and n > 1)").isEmpty()


def _link_larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.where("v > u").join(smallest, "u")
    return larger.select(F.col("v").alias("u"), F.col("m").alias("v"))


def _link_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").where("v > m")
    moved = others.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()
