"""Connected components of links, by rounds of contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link to another one.

    ``links`` has the columns a and b, numbers or strings. In each round every node joins its
    first neighbour, if that precedes it, and links are redrawn between the nodes
    that others joined. Every other round orders nodes by a fresh hash, so the
    number of rounds grows with the logarithm of the longest chain. Each round
    starts from stored tables and none of them is read by the driver.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        rank = lambda node: F.xxhash64(node, F.lit(len(moves))) if len(moves) % 2 else F.col(node)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("m"))
        move = stored(first.select(F.col("a").alias("node"), F.when(
            F.struct(F.col("m.rank"), F.col("m.b")) < F.struct(rank("a"), F.col("a")), F.col("m.b"))
            .otherwise(F.col("a")).alias("component")), "joined-nodes")
        moves.append(move)
        new = lambda side: move.select(F.col("node").alias(side), F.col("component").alias(f"new_{side}"))
        links = stored(links.join(new("a"), "a").join(new("b"), "b").where("new_a <> new_b")
                       .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0]
    for move in moves[1:]:
        then = move.select(F.col("node").alias("component"), F.col("component").alias("next"))
        found = found.join(then, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return found
