"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.session import cut_lineage


def _to_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them.

    ``upwards``: each node's larger neighbours move to its smallest one;
    else its smaller neighbours and the node itself do.  Neither step
    connects or separates anything, and both shorten chains.
    """
    both = links.union(links.select("b", "a").toDF("a", "b"))
    sides = both if upwards else both.where("b < a")
    smallest = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = sides.join(smallest, "a").select(F.col("b"), "least", "a")
    if upwards:
        moved = moved.where("b > a").select("b", "least")
    else:
        moved = moved.select("b", "least").union(smallest.select("a", "least"))
    return moved.toDF("a", "b").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two columns of one type, the nodes of each link.  Returns
    ``node, component``, where the component is its smallest node.  Links
    with null and links of a node to itself say nothing.  A node with very
    many links only ever meets them in aggregations and in joins that Spark
    can split.
    """
    links = links.toDF("a", "b").where("a != b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = cut_lineage(_to_smallest(_to_smallest(links, upwards=True), upwards=False))
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
