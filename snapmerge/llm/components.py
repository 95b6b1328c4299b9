"""Connected components of a large graph by repeated joins, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmerge.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) of every node in ``links`` (columns ``a``, ``b``).

    Alternates two steps until only stars are left: every node links its larger neighbours to the smallest one
    it knows, then its smaller ones. Components become stars around their smallest node in a number of
    rounds that grows with the logarithm of their size. Each round is checkpointed. Roots are left out, as
    are links from a node to itself.
    """
    checkpoint_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct().checkpoint()
    while not _only_stars(stars):
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("to"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("to").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("to"))
        moved = larger.join(least, "node").where("root <> to").select(F.col("root").alias("node"), F.col("to").alias("root"))
        stars = moved.union(least.select("node", F.col("to").alias("root"))).distinct().checkpoint()
    return stars


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one root, and no root has one itself."""
    uses = links.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).union(links.select("root", F.lit(0), F.lit(1)))
    return uses.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 1 or out = 1 and into = 1").isEmpty()
