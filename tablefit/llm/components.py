"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach (``component``), for the nodes of ``links`` (a, b).

    Each round hangs every node's neighbours below the smallest of them, until
    all components are stars. That takes about as many rounds as the logarithm
    of the longest chain. Nodes that are the smallest of theirs are left out.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        around = edges.union(edges.select("v", "u"))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        up = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        rest = up.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = rest.union(lowest).distinct()
