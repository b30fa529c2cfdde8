"""Coverage: how many reached patients got each dose or completed each course.

Distinct patient counts are taken in two steps, first one row per patient and
key, then a count per key, so each step is an ordinary partially aggregated
shuffle rather than a distinct aggregate over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.dates import as_date
from dosewise.functions.labels import STATUS_COMPLETED, STATUS_CONTRAINDICATED, STATUS_DECLINED
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.plans.cohort import cohort_counts
from dosewise.plans.course import COURSE_KEY, course_event_counts, course_statuses, courses
from dosewise.plans.eligibility import eligibility_counts
from dosewise.plans.events import event_counts, is_correct_administration
from dosewise.sources.tables import Sources

MILESTONES = (365, 730, 1825)


def share(num: str, den: str) -> F.Column:
    """``num / den`` as a double, null when the denominator is zero."""
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def coverage_by_dose(sources: Sources, as_of) -> DataFrame:
    events = event_counts(sources, as_of)
    vaccinated = (
        events.where(is_correct_administration())
        .select("LDSBusinessId", "VaccineID")
        .distinct()
        .withColumn("Vaccinated", F.lit(1))
    )
    grid = (
        eligibility_counts(sources, as_of, events)
        .select("LDSBusinessId", "VaccineID", "VaccineName", "DoseNumber")
        .distinct()
    )
    return (
        grid.join(vaccinated, ["LDSBusinessId", "VaccineID"], "left")
        .groupBy("VaccineID", "VaccineName", "DoseNumber")
        .agg(
            F.count(F.lit(1)).alias("Reached"),
            F.count("Vaccinated").alias("Vaccinated"),
        )
        .withColumn("Coverage", share("Vaccinated", "Reached"))
    )


def _course_patient_status(report: DataFrame) -> DataFrame:
    """One row per patient and course with flags for the statuses counted below."""
    st = F.col("VaccinationStatus")
    return report.groupBy(*COURSE_KEY).agg(
        F.max(st == STATUS_COMPLETED).alias("IsCompleted"),
        F.max(st == STATUS_DECLINED).alias("IsDeclined"),
        F.max(st == STATUS_CONTRAINDICATED).alias("IsContraindicated"),
    )


def _count_true(c: str) -> F.Column:
    return F.count(F.when(F.col(c), F.lit(1)))


def coverage_by_course(sources: Sources, as_of) -> DataFrame:
    per = _course_patient_status(course_statuses(sources, as_of))
    return (
        per.groupBy("VaccineName")
        .agg(F.count(F.lit(1)).alias("Reached"), _count_true("IsCompleted").alias("Completed"))
        .withColumn("Coverage", share("Completed", "Reached"))
    )


def decline_contra_rates(sources: Sources, as_of) -> DataFrame:
    per = _course_patient_status(course_statuses(sources, as_of))
    return (
        per.groupBy("VaccineName")
        .agg(
            F.count(F.lit(1)).alias("Reached"),
            _count_true("IsDeclined").alias("Declined"),
            _count_true("IsContraindicated").alias("Contraindicated"),
        )
        .withColumn("DeclineRate", share("Declined", "Reached"))
        .withColumn("ContraRate", share("Contraindicated", "Reached"))
    )


def coverage_by_birth_year(sources: Sources, as_of) -> DataFrame:
    per = _course_patient_status(course_statuses(sources, as_of))
    years = (
        cohort_counts(sources.patients, as_of)
        .select("LDSBusinessId", F.year("DateOfBirth").alias("BirthYear"))
        .distinct()
    )
    return (
        per.join(years, "LDSBusinessId")
        .groupBy("BirthYear", "VaccineName")
        .agg(F.count(F.lit(1)).alias("Reached"), _count_true("IsCompleted").alias("Completed"))
        .withColumn("Coverage", share("Completed", "Reached"))
    )


def coverage_at_age_milestones(sources: Sources, as_of, milestones=MILESTONES) -> DataFrame:
    """Share of patients old enough for a milestone who completed each course by it."""
    as_of = as_date(as_of)
    spark = sources.patients.sparkSession
    ms = F.broadcast(spark.createDataFrame([(int(m),) for m in milestones], "MilestoneDays int"))
    crs = bounded_broadcast(courses(sources.schedule).select("VaccineName", "CourseDoses", "CourseFromDays"))
    frame = ms.join(crs, crs["CourseFromDays"] < ms["MilestoneDays"])
    # Milestones are a handful of constants: each row fans out through a literal
    # array instead of a join, so no nested-loop join touches the event log.
    each_milestone = F.explode(F.array(*[F.lit(int(m)) for m in milestones])).alias("MilestoneDays")
    eligible = (
        cohort_counts(sources.patients, as_of)
        .select("LDSBusinessId", "AgeInDays", each_milestone)
        .where(F.col("AgeInDays") >= F.col("MilestoneDays"))
        .select("LDSBusinessId", "MilestoneDays")
        .distinct()
    )
    ev = course_event_counts(sources, as_of).where(
        is_correct_administration() & F.col("EventDate").isNotNull()
    )
    done = (
        ev.select("LDSBusinessId", "VaccineName", "CourseDoses", "DateOfBirth", "EventDate", "Events",
                  each_milestone)
        .where(F.col("EventDate") <= F.date_add("DateOfBirth", F.col("MilestoneDays")))
        .groupBy("LDSBusinessId", "VaccineName", "MilestoneDays", "CourseDoses")
        .agg(F.sum("Events").alias("Doses"))
        .where(F.col("Doses") >= F.col("CourseDoses"))
        .select("LDSBusinessId", "VaccineName", "MilestoneDays")
    )
    completed = (
        done.join(eligible, ["LDSBusinessId", "MilestoneDays"])
        .groupBy("MilestoneDays", "VaccineName")
        .agg(F.count(F.lit(1)).alias("Completed"))
    )
    n_eligible = eligible.groupBy("MilestoneDays").agg(F.count(F.lit(1)).alias("Eligible"))
    return (
        frame.join(n_eligible, "MilestoneDays", "left")
        .join(completed, ["MilestoneDays", "VaccineName"], "left")
        .select(
            "MilestoneDays",
            "VaccineName",
            F.coalesce("Eligible", F.lit(0)).cast("long").alias("Eligible"),
            F.coalesce("Completed", F.lit(0)).cast("long").alias("Completed"),
        )
        .withColumn("Coverage", share("Completed", "Eligible"))
    )
