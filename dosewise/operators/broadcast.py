"""Broadcast a side of a join only after its size has been checked.

Rule tables (the schedule, the code lookup and what is derived from them) are
small in practice but arrive as data, so their size is not known in advance.
:func:`bounded_broadcast` counts the rows once and marks the DataFrame for
broadcast only under a row limit; above it the plain DataFrame is returned and
Spark plans a shuffled join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default ceiling on rows shipped to every executor. Rule tables hold a few
# hundred rows; a million short rows is still a few tens of megabytes.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
# Ceiling on the bytes of the tables that a broadcast side is made from.
MAX_INPUT_BYTES = 256 << 20


def _input_bytes(df: DataFrame) -> int:
    """Size of the files and rows that ``df`` is made from, as Spark's planner sees it now."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def _cached_count(df: DataFrame, limit: int) -> int:
    """Row count up to ``limit + 1``, remembered per session for the same plan over
    files of the same size, so repeated jobs over one rule table count it once."""
    spark = df.sparkSession
    cache = getattr(spark, "_dosewise_row_counts", None)
    if cache is None:
        cache = {}
        spark._dosewise_row_counts = cache
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), _input_bytes(df), limit)
    if key not in cache:
        cache[key] = df.limit(limit + 1).count()
    return cache[key]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it is small in bytes and rows, else ``df`` unchanged.

    The count stops reading once it passes the limit, so a large input costs one
    bounded scan, not a full one.
    """
    if _input_bytes(df) <= MAX_INPUT_BYTES and _cached_count(df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df
