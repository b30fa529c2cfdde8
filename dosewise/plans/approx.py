"""One-pass approximate summaries for very large logs, built on Spark's sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.plans.course import course_event_counts
from dosewise.plans.events import is_correct_administration
from dosewise.sources.tables import Sources, active

DISTINCT_RSD = 0.01
# Heavy hitters: codes above 1% of rows must appear, codes under 0.5% must not.
HEAVY_SHARE, LIGHT_SHARE = 0.01, 0.005
TRACKED_ITEMS = 20_000


def approx_distinct_vaccinated_patients(sources: Sources, as_of, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per course and year of dose."""
    ev = course_event_counts(sources, as_of).where(
        is_correct_administration() & F.col("EventDate").isNotNull()
    )
    return ev.groupBy("VaccineName", F.year("EventDate").alias("Year")).agg(
        F.approx_count_distinct("LDSBusinessId", rsd).alias("Patients")
    )


def approx_top_codes(observations: DataFrame, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Codes holding more than about 0.75% of active rows, from a frequent-items sketch.

    The sketch's count error is a small fraction of ``N / tracked``, far inside
    the gap between the 0.5% and 1% bounds, so the cut at their midpoint keeps
    every code above 1% and none under 0.5%.
    """
    obs = active(observations).where(F.col("CoreConceptId").isNotNull())
    k = int(1 / LIGHT_SHARE)
    sk = obs.agg(
        F.count(F.lit(1)).alias("N"),
        F.expr(f"approx_top_k(CoreConceptId, {k}, {int(tracked)})").alias("Top"),
    )
    cut = (HEAVY_SHARE + LIGHT_SHARE) / 2
    return (
        sk.select("N", F.explode("Top").alias("t"))
        .where(F.col("t.count") > F.col("N") * F.lit(cut))
        .select(F.col("t.item").alias("CoreConceptId"), F.col("t.count").cast("long").alias("EstRows"))
    )
