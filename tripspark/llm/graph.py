"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (`root`) for every `node` in the edges (`a`, `b`) that is not a root.

    Every round points each node's larger neighbours, then its smaller ones, at the smallest
    node it knows, until nothing changes. The number of rounds grows with the logarithm of the
    longest path, and the number of edges never grows.
    """
    checkpoint_dir(edges.sparkSession)

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        root = outward.groupBy("a").agg(F.min("b").alias("least"))
        joined = outward.join(root, "a")
        inward = joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("_e"))
        links = inward.select("_e.*").where("a <> b").distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
