"""Connected components of a large link table, as Spark joins and aggregates.

Alternates two steps until nothing changes: every node hands its larger
neighbours the smallest id it knows, then every node hands its smaller
neighbours theirs. Links turn into stars around each component's smallest
id in about log(n) rounds. Neighbour lists are never gathered: a node's
minimum is a combined aggregate and goes back to its links through a join,
so a hub with a large share of all links spans many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import stored


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a link table that doesn't depend on row order."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(id, component)`` for every id in ``links`` (two id columns ``a`` and ``b``).

    ``component`` is the smallest id reachable. Repeated, reversed and self
    links are allowed; a link with a null end is ignored. No links give an
    empty result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.filter("a > b").distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = up.filter("a > b").distinct()
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
        links = stored(down.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "links")
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
