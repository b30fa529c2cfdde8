"""Exact stratified sampling without replacement by one ranked window.

Every row gets a pseudo-random priority from a hash of its content and a seed; a
stratum's sample is its ``k`` rows of lowest priority, which is a uniform sample
without replacement. Because only ranks up to ``k`` are kept, Spark ranks within
each task first and moves at most ``k`` rows per task and stratum, so a stratum
that holds a third of all rows is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, k: int, seed: int, identity: list[str]) -> DataFrame:
    """``min(k, n_s)`` rows of each stratum ``s``; ``identity`` columns must tell rows apart."""
    priority = F.xxhash64(F.lit(seed), *identity)
    lowest = Window.partitionBy(stratum).orderBy("_priority", *identity)
    return (
        df.withColumn("_priority", priority)
        .withColumn("_rank", F.row_number().over(lowest))
        .where(F.col("_rank") <= k)
        .drop("_priority", "_rank")
    )
