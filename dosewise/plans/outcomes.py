"""What happens around doses: how soon children get them, and which records follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import as_date, date_lit
from dosewise.functions.text import spelling_key
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.plans.codes import incompatible_tokens
from dosewise.plans.cohort import cohort_counts
from dosewise.plans.course import COURSE_KEY, classified_course_events
from dosewise.plans.events import is_correct_administration
from dosewise.plans.practices import last_registered_day
from dosewise.sources.schemas import ROLE_COLUMNS
from dosewise.sources.tables import Sources, active

# Records are counted this long after a dose, and for as long again for comparison.
FOLLOWED_DAYS = 42


def time_to_dose_curve(sources: Sources, registrations: DataFrame, as_of) -> DataFrame:
    """Share of children without a first dose of each course by age, while they are followed.

    A child is followed from birth to ``as_of``, or to the end of their last
    registration. Everyone leaves a course's risk set once: at the first dose, or when
    no longer followed. So it is enough to count leavers by age, and children without
    a dose need not be paired with the courses: their number is that of all children
    less those with a dose.
    """
    as_of = as_date(as_of)
    last = F.coalesce(F.least(date_lit(as_of), "LastDay"), date_lit(as_of))
    children = (
        cohort_counts(sources.patients, as_of).groupBy("LDSBusinessId").agg(F.max("DateOfBirth").alias("Born"))
        .join(last_registered_day(registrations), "LDSBusinessId", "left")
        .select("LDSBusinessId", "Born", F.datediff(last, "Born").alias("Followed")).where("Followed >= 0")
    )
    age = F.datediff("EventDate", "Born")
    first = (
        classified_course_events(sources, as_of).where(is_correct_administration()).select(*COURSE_KEY, "EventDate")
        .join(children, "LDSBusinessId").where((age >= 0) & (age <= F.col("Followed")))
        .groupBy(*COURSE_KEY).agg(F.min(age).alias("AgeDays"), F.first("Followed").alias("Followed"))
    )
    # Per course and age: first doses, and how many leave the risk set more than among all children.
    none = F.lit(0).cast("long")
    dosed = first.select("VaccineName", F.inline(F.array(
        F.struct(F.col("AgeDays"), F.lit(1).alias("First"), F.lit(1).alias("Leaving")),
        F.struct(F.col("Followed").alias("AgeDays"), F.lit(0).alias("First"), F.lit(-1).alias("Leaving")))))
    dosed = dosed.groupBy("VaccineName", "AgeDays").agg(F.sum("First").alias("First"), F.sum("Leaving").alias("Leaving"))
    leaving = children.groupBy(F.col("Followed").alias("AgeDays")).agg(F.count(F.lit(1)).alias("Leaving"))
    everyone = bounded_broadcast(sources.schedule.select("VaccineName").distinct()).join(  # one row per course and age
        leaving.groupBy().agg(F.collect_list(F.struct("AgeDays", "Leaving")).alias("Leavers"))).select(
        "VaccineName", F.inline("Leavers")).select("VaccineName", "AgeDays", none.alias("First"), "Leaving")
    before = Window.partitionBy("VaccineName").orderBy(F.desc("AgeDays"))
    so_far = Window.partitionBy("VaccineName").orderBy("AgeDays")
    return (
        dosed.unionByName(everyone).groupBy("VaccineName", "AgeDays")
        .agg(F.sum("First").alias("FirstDoses"), F.sum("Leaving").alias("Leaving"))
        .withColumn("AtRisk", F.sum("Leaving").over(before))
        .where("FirstDoses > 0")
        .select("VaccineName", "AgeDays", "AtRisk", "FirstDoses",
                F.product(1 - F.col("FirstDoses") / F.col("AtRisk")).over(so_far).alias("ShareWithout"))
    )


def post_dose_signals(sources: Sources, as_of) -> DataFrame:
    """Patients with each clinical code in the six weeks after a dose, and in the six weeks after those.

    A patient's doses of a course that lie at most six weeks apart are merged into one
    span, since the days after them then follow each other without a gap. Each record
    is held against these few spans, not against every dose.
    """
    as_of, days = as_date(as_of), FOLLOWED_DAYS
    doses = (classified_course_events(sources, as_of)
             .where(is_correct_administration() & (F.col("EventDate") <= F.date_sub(date_lit(as_of), 2 * days)))
             .select(*COURSE_KEY, "EventDate").distinct())
    by_date = Window.partitionBy(*COURSE_KEY).orderBy("EventDate")
    opens = F.datediff("EventDate", F.lag("EventDate").over(by_date)) > days
    spans = (doses.withColumn("Opens", F.coalesce(opens, F.lit(True)).cast("int"))
             .withColumn("Span", F.sum("Opens").over(by_date))
             .groupBy(*COURSE_KEY, "Span").agg(F.min("EventDate").alias("First"), F.max("EventDate").alias("Last")))

    listed = F.concat(F.array(*ROLE_COLUMNS), incompatible_tokens())
    vaccine_codes = bounded_broadcast(
        sources.schedule.select(F.explode(listed).alias("Code")).select(spelling_key("Code").alias("CodeKey")).distinct())
    records = (active(sources.observations).where("ClinicalEffectiveDate IS NOT NULL")
               .select("LDSBusinessId", "CoreConceptId", "ClinicalEffectiveDate").distinct()
               .withColumn("CodeKey", spelling_key("CoreConceptId")).join(vaccine_codes, "CodeKey", "left_anti"))
    day = F.col("ClinicalEffectiveDate")
    return (
        records.join(spans, "LDSBusinessId").where((day > F.col("First")) & (day <= F.date_add("Last", 2 * days)))
        .groupBy("VaccineName", "CoreConceptId", "LDSBusinessId")
        .agg(F.max((day <= F.date_add("Last", days)).cast("long")).alias("After"),
             F.max((day > F.date_add("First", days)).cast("long")).alias("Later"))
        .groupBy("VaccineName", "CoreConceptId").agg(F.sum("After").alias("After"), F.sum("Later").alias("Later"))
        .withColumn("Ratio", F.when(F.col("Later") > 0, F.col("After") / F.col("Later")))
    )
