"""Walk parent links to the start of each chain by pointer jumping.

Each round doubles the distance every node has looked up the chain, so
``ceil(log2(n)) + 1`` rounds of one self-join settle any chain of ``n`` nodes.
Nodes with more than one parent, nodes whose walk passes through such a node,
and nodes on a cycle never settle and get nulls.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.storage import new_table_path


def chain_starts(links: DataFrame, node: str, next_node: str) -> DataFrame:
    """For each ``node``: ``ChainStart`` and ``Position`` (1 at the start).

    ``links`` has one row per node; ``next_node`` is the node it points to, or
    null. Pointers to unknown nodes count as no pointer.
    """
    nodes = links.select(F.col(node).alias("Node")).distinct()
    edges = (
        links.select(F.col(node).alias("Parent"), F.col(next_node).alias("Node"))
        .where(F.col("Node").isNotNull())
        .join(nodes, "Node", "left_semi")
    )
    parents = edges.groupBy("Node").agg(
        F.count(F.lit(1)).alias("Parents"), F.min("Parent").alias("Parent")
    )
    state = nodes.join(parents, "Node", "left").select(
        "Node",
        # Where the walk has got to, the steps taken, and whether it is final.
        F.when(F.col("Parents").isNull(), F.col("Node")).when(F.col("Parents") == 1, F.col("Parent")).alias("To"),
        F.when(F.col("Parents").isNull(), 0).otherwise(1).alias("Steps"),
        F.col("Parents").isNull().alias("Done"),
        F.coalesce(F.col("Parents") > 1, F.lit(False)).alias("Bad"),
    )
    rounds = math.ceil(math.log2(max(2, nodes.count()))) + 1
    for _ in range(rounds):
        look = state.select(
            F.col("Node").alias("LNode"),
            F.col("To").alias("LTo"),
            F.col("Steps").alias("LSteps"),
            F.col("Done").alias("LDone"),
            F.col("Bad").alias("LBad"),
        )
        # Settled nodes keep their state; the rest adopt the state of where they got to.
        state = state.join(look, F.col("To") == F.col("LNode"), "left").select(
            "Node",
            F.when(F.col("Done"), F.col("To")).otherwise(F.col("LTo")).alias("To"),
            F.when(F.col("Done"), F.col("Steps")).otherwise(F.col("Steps") + F.col("LSteps")).alias("Steps"),
            F.when(F.col("Done"), F.lit(True)).otherwise(F.coalesce("LDone", F.lit(False))).alias("Done"),
            (F.col("Bad") | F.coalesce(F.when(~F.col("Done"), F.col("LBad")), F.lit(False))
             | F.col("To").isNull()).alias("Bad"),
        )
        # Each round reads the previous state twice; a stored table keeps the plan
        # from doubling round after round.
        path = new_table_path(state.sparkSession, "chain-walk")
        state.write.parquet(path)
        state = state.sparkSession.read.schema(state.schema).parquet(path)
    ok = F.col("Done") & ~F.col("Bad")
    return state.select(
        F.col("Node").alias(node),
        F.when(ok, F.col("To")).alias("ChainStart"),
        F.when(ok, F.col("Steps") + 1).cast("int").alias("Position"),
    )
