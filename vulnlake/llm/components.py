"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    ``component`` is the smallest node that can be reached.  Each pass hangs the
    neighbours of every node under the smallest one it sees, first the larger
    neighbours, then the smaller ones, until only stars are left.  The number of
    passes grows with the logarithm of the longest chain; no group is ever
    gathered in one task, since minima are pre-aggregated and the links are
    joined to them.  Links from a node to itself and links with a null end are
    ignored, so a node without other links is not in the result.
    """
    stars = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    mark = _signature(stars)
    while mark[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        stars = stored(
            smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, mark = mark, _signature(stars)
        if mark == before:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _signature(links: DataFrame) -> tuple[int, int]:
    """Row count and order-free checksum, to see whether a pass changed anything."""
    return tuple(links.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first())
