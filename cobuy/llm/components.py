"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.frames import saved


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``edges`` (``a``, ``b``).

    Each round a node takes the smallest root among its neighbours and itself,
    then its root's root, which doubles how far a root travels. Every round is
    saved, so no plan grows and a lost executor costs one task. Both sides of
    each join are read from files; adaptive execution can therefore split the
    rows of a node with very many edges.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct()
    links = saved(both, "links")
    roots = saved(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    while True:
        offered = links.join(roots, links.b == roots.node).select(F.col("a").alias("node"), "root")
        taken = saved(offered.union(roots).groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("most")), "taken")
        # Once no neighbours differ, every component has one root.
        if taken.filter("root <> most").isEmpty():
            return roots
        above = taken.select(F.col("node").alias("via"), F.col("root").alias("higher"))
        roots = saved(taken.join(above, taken.root == above.via).select("node", F.col("higher").alias("root")), "roots")
