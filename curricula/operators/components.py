"""Connected components of a graph whose edges are rows.

Every node points at a parent with a smaller or equal name.  Each pass hooks
parents onto smaller grandparents across the edges and halves the depth of the
trees, so the number of passes grows with the logarithm of the longest path.
Nodes and edges stay distributed; the caller's process sees one checksum a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.sources.sinks import stored


def _checksum(parents: DataFrame) -> object:
    total = F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))
    return parents.agg(total.alias("total")).first()["total"]


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) to (node, component): the smallest node that each one reaches.

    Edges may repeat or run both ways; without edges the result is empty.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("a", "b")
    parents = stored(both.groupBy(F.col("a").alias("node"))
                     .agg(F.min("b").alias("b"))
                     .select("node", F.least("node", "b").alias("parent")), "components")
    before, now = None, _checksum(parents)
    while before != now:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        tops = parents.join(up, "parent")
        across = (both.join(tops.select(F.col("node").alias("b"), F.col("top")), "b")
                  .join(parents.withColumnRenamed("node", "a"), "a"))
        offers = (tops.select("node", "top")
                  .union(across.select("a", "top"))
                  .union(across.select("parent", "top")))
        parents = stored(offers.groupBy("node").agg(F.min("top").alias("parent")), "components")
        before, now = now, _checksum(parents)
    return parents.withColumnRenamed("parent", "component")
