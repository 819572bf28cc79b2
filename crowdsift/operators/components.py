"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdsift.session import stored


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node in ``links`` (a, b).

    Nodes may be of any type that can be ordered. Alternates two steps until nothing changes: every node
    points its larger neighbours to its smallest one, then its smaller neighbours. Each step keeps
    components together and makes them flatter, so the number of rounds grows with the logarithm of the
    longest path, and no node's neighbours are ever gathered in one place.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), name)
    before = None
    while True:
        # Larger neighbours (and the node's own link) move to the smallest node around.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        # Smaller neighbours, and the node itself, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), name)
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
