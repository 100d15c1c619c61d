"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import checkpointed

EDGES = 200_000  # read by one task


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of edges ``a``, ``b`` (numbers).

    Each round hangs every node's larger neighbours, then its smaller ones,
    below the smallest node it knows (the large-star and small-star steps of
    Kiveris et al., 2014), until only stars are left. That takes few rounds
    even for long chains, and no node's neighbours are ever gathered in one row.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = checkpointed(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = edges.coalesce(state[0] // EDGES + 1).select(F.inline(F.array(F.struct("a", "b"), turned)))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        hung = small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(hung.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
