"""Patients registered under several ids, found by the clinical events that the ids share.

Comparing all patients with each other is out of the question, and so is comparing
all who share one event: on a busy day thousands get the same vaccine. But two
linked ids share at least two events, and among them some of each id's rarest ones.
So each id posts pairs of its rare events, and only ids that meet in a pair are
compared. Few strangers share two rare events, however many patients there are, and
most of those who do are told apart by a sketch of their events.

Ids travel as numbers and events as hashes until then. Two events with one hash can
only make more ids meet; links are decided by the events themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.operators.components import connected_components
from dosewise.sources.tables import active
from dosewise.storage import stored

DEFAULT_MIN_OVERLAP = 0.3
LEAST_SHARED = 2
# Ids with more events than this would post too many pairs. They post single events,
# and meet only ids of a like number of events.
MOST_PAIRED = 48


def _event_sets(patients: DataFrame, observations: DataFrame) -> DataFrame:
    """Each active patient's distinct dated events, in one sorted list.

    Events are gathered per id at once, so they are shuffled a single time.
    """
    ids = active(patients).select("LDSBusinessId").distinct()
    event = F.concat_ws(" ", "ClinicalEffectiveDate", "CoreConceptId")
    return (active(observations).where("ClinicalEffectiveDate IS NOT NULL").groupBy("LDSBusinessId")
            .agg(F.array_sort(F.collect_set(event)).alias("Events")).join(ids, "LDSBusinessId", "left_semi"))


def patient_events(patients: DataFrame, observations: DataFrame) -> DataFrame:
    """Each active patient's distinct dated events, written as date and code."""
    return _event_sets(patients, observations).select("LDSBusinessId", F.explode("Events").alias("Event"))


def _least_shared(size: Column, min_overlap: float) -> Column:
    """Fewest events that an id with ``size`` events shares with any id it is linked to."""
    return F.greatest(F.lit(LEAST_SHARED), F.ceil(size * min_overlap - 1e-9))


def _sketch(events: str) -> Column:
    """64 bits, of which each event sets one."""
    bit = lambda e: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(e), F.lit(64)).cast("int"))
    return F.aggregate(events, F.lit(0).cast("long"), lambda bits, e: bits.bitwiseOR(bit(e)))


def _can_be_linked(pairs: DataFrame, histories: DataFrame, min_overlap: float) -> DataFrame:
    """Those of ``pairs`` whose sketches leave room for a link.

    Each bit that only one of two ids has stands for an event that the other lacks.
    """
    side = lambda s: histories.select(F.col("Number").alias(s), F.size("Events").alias(f"Size_{s}"), F.col("Sketch").alias(f"Sketch_{s}"))
    most = lambda s, o: F.col(f"Size_{s}") - F.bit_count(F.col(f"Sketch_{s}").bitwiseAND(F.bitwise_not(f"Sketch_{o}")))
    shared = F.least(most("a", "b"), most("b", "a"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((shared >= LEAST_SHARED) & (shared >= (F.col("Size_a") + F.col("Size_b") - shared) * min_overlap - 1e-9))
            .select("a", "b"))


def _meeting(histories: DataFrame, min_overlap: float) -> DataFrame:
    """Pairs (a, b) of numbered ids that can be linked: all that are, and few others.

    Ordered from rare to common, the first two events that linked ids share have the
    rest of what they must share behind them, which bounds their place in either list.
    """
    size = F.size("Events")
    posted = (histories.select(F.col("Number").alias("Id"), size.alias("Size"), F.explode("Events").alias("Event"))
              .withColumn("Event", F.xxhash64("Event")))
    holders = posted.groupBy("Event").agg(F.count(F.lit(1)).alias("Holders")).where("Holders > 1")
    mine = Window.partitionBy("Id")
    at, shared = F.col("At"), F.col("Shared")
    rare = (posted.join(holders, "Event")
            .withColumns({"At": F.row_number().over(mine.orderBy("Holders", "Event")), "Shared": F.count(F.lit(1)).over(mine)})
            .withColumn("Spare", shared - _least_shared(F.col("Size"), min_overlap)))
    small = (rare.where((F.col("Size") <= MOST_PAIRED) & (at <= F.col("Spare") + 2)).groupBy("Id")
             .agg(F.array_sort(F.collect_list(F.struct("At", "Event"))).alias("Rare")))
    pairs = F.flatten(F.transform("Rare", lambda x, i: F.transform(
        F.slice("Rare", i + 2, F.size("Rare")), lambda y: F.xxhash64(x["Event"], y["Event"]))))
    small = small.select("Id", F.explode(pairs).alias("Key"))
    side = lambda df, s: df.select(F.col("Id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in df.columns if c not in ("Id", "Key")], "Key")
    found = side(small, "a").join(side(small, "b"), "Key").where("a < b").select("a", "b")

    large = rare.where((F.col("Size") > MOST_PAIRED * min_overlap) & (at <= F.col("Spare") + 1)).select("Id", "Size", F.col("Event").alias("Key"))
    less, more = F.least("Size_a", "Size_b"), F.greatest("Size_a", "Size_b")
    found_large = (side(large.where(F.col("Size") > MOST_PAIRED), "a").join(side(large, "b"), "Key")
                   .where((F.col("a") != F.col("b")) & (less >= more * min_overlap - 1e-9))
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return found.unionByName(found_large).distinct()


def duplicate_patient_links(patients: DataFrame, observations: DataFrame, min_overlap: float = DEFAULT_MIN_OVERLAP) -> DataFrame:
    """Groups of ids that seem to be one patient, with each id's greatest overlap with another.

    Two ids are linked if they share at least two events and at least ``min_overlap`` of
    the events that either has. Ids with exactly the same events are folded into one
    before any are compared.
    """
    events = stored(_event_sets(patients, observations).where(F.size("Events") >= LEAST_SHARED), "patient-events")
    histories = stored(
        events.groupBy("Events").agg(F.min("LDSBusinessId").alias("Id"), F.count(F.lit(1)).alias("Ids"))
        .withColumns({"Number": F.monotonically_increasing_id(), "Sketch": _sketch("Events")}), "histories")

    side = lambda s: histories.select(F.col("Number").alias(s), F.col("Events").alias(f"Events_{s}"))
    shared = F.size(F.array_intersect("Events_a", "Events_b"))
    overlap = F.col("Shared") / (F.size("Events_a") + F.size("Events_b") - F.col("Shared"))
    pairs = _can_be_linked(_meeting(histories, min_overlap), histories, min_overlap)
    links = stored(
        pairs.join(side("a"), "a").join(side("b"), "b").withColumn("Shared", shared)
        .select("a", "b", "Shared", overlap.alias("Overlap")).where((F.col("Shared") >= LEAST_SHARED) & (F.col("Overlap") >= min_overlap)),
        "patient-links")
    best = (links.select("Overlap", F.explode(F.array("a", "b")).alias("Number")).groupBy("Number").agg(F.max("Overlap").alias("BestOverlap")))
    groups = connected_components(links).select(F.col("node").alias("Number"), F.col("component").alias("Group"))
    # Ids find their history by its digest, which is shorter than the history.
    digest = F.unhex(F.sha2(F.to_json("Events"), 256)).alias("Digest")
    linked = (
        histories.select("Number", "Id", "Ids", digest)
        .join(best, "Number", "left").join(groups, "Number", "left").where("Ids > 1 OR BestOverlap IS NOT NULL")
        .select("Digest", "Ids", "Id", F.coalesce("Group", "Number").alias("Group"),
                F.when(F.col("Ids") > 1, F.lit(1.0)).otherwise(F.col("BestOverlap")).alias("BestOverlap"))
    )
    sizes = linked.groupBy("Group").agg(F.min("Id").alias("GroupId"), F.sum("Ids").alias("GroupSize"))
    return (events.select("LDSBusinessId", digest).join(linked.select("Digest", "Group", "BestOverlap"), "Digest").join(sizes, "Group")
            .select("LDSBusinessId", "GroupId", "GroupSize", "BestOverlap"))
