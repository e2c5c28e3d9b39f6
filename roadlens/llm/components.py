"""Connected components of a link table by alternating star operations.

Each round links every node's neighbours to the smallest of them, first the
larger neighbours and then the smaller ones, until every component is a star
around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import written


def _done(links: DataFrame) -> bool:
    """Whether every node has one root that is no node itself."""
    roles = links.select("node", F.lit(1).alias("has")).union(links.select("root", F.lit(0)))
    return (roles.groupBy("node").agg(F.sum("has").alias("roots"), F.min("has").alias("role"))
            .filter("roots > 1 or (roots = 1 and role = 0)").isEmpty())


def stars(links: DataFrame, job: str = "components") -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node but the roots.

    ``links`` has columns ``node`` and ``root``, in any direction; links of a node
    to itself are ignored.
    """
    current = written(links.select(F.greatest("node", "root").alias("node"),
                                   F.least("node", "root").alias("root"))
                      .filter("node != root").distinct(), job)
    while not _done(current):
        both = current.union(current.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = (both.join(least, "node").filter("other > node")
                 .select(F.col("other").alias("node"), "root").distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        current = written(small.select("node", F.col("least").alias("root"))
                          .union(small.filter("root != least").select("root", "least")).distinct(), job)
    return current
