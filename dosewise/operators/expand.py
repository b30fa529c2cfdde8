"""Turn counted rows back into one row per counted item, spread over tasks.

Plans carry repeated events as one row with a count. Outputs that must list
every repeat expand those counts at the end. A single count may be huge (a test
record with hundreds of thousands of identical events), so every count is first
cut into chunks of at most ``chunk_rows``, the chunks are hash-partitioned, and
only then turned into rows. What moves is the folded rows, never the repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 10_000


def _partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def expand_counts(
    df: DataFrame,
    count_col: str,
    copy_col: str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """One output row per unit of ``count_col``; the count column is dropped.

    Rows with a count of zero or null vanish. With ``copy_col`` each output row
    carries its position 0..count-1 within its input row, which gives a sort a
    tiebreak that can split even a single hot group across range partitions.
    """
    n, chunk = F.col(count_col).cast("long"), F.lit(chunk_rows).cast("long")
    # Counts of zero leave an empty list of chunks.
    starts = F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1, chunk))
    out = (
        df.withColumn("_start", F.explode(starts))
        # An explicit partition count keeps adaptive execution from coalescing
        # the (byte-wise tiny) chunk rows back into one partition.
        .repartition(_partitions(df.sparkSession), F.xxhash64("_start", *[F.col(c) for c in df.columns]))
        .withColumn("_copy", F.explode(F.sequence("_start", F.least(F.col("_start") + chunk, n) - 1)))
        .drop("_start", count_col)
    )
    return out.withColumnRenamed("_copy", copy_col) if copy_col else out.drop("_copy")
