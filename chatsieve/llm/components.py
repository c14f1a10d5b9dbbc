"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node; ``root`` is the component's
    smallest node.

    ``links`` has two columns of one orderable type without nulls.  The method
    alternates large-star and small-star steps: each joins a node's links to
    its smallest neighbour until every component is a star.  A step is a
    combined aggregate and a join that adaptive execution can split, so a node
    with very many links needs no task of its own.
    """
    a, b = links.columns
    stars = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .where("node <> root").distinct())
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if now == state or not now[0]:
            return stars.unionByName(
                stars.select(F.col("root").alias("node"), "root").distinct())
        state = now
        both = stars.union(stars.select("root", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        large = (both.join(lowest, "node").where("near > node")
                 .select(F.col("near").alias("node"), F.least("low", "node").alias("near")).distinct())
        lowest = large.groupBy("node").agg(F.min("near").alias("root"))
        small = large.join(lowest, "node").select(F.col("near").alias("node"), "root").union(lowest)
        stars = saved(small.where("node <> root").distinct())
