"""Call lists: doses due now, coming up, overdue, and current lockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.dates import add_days, as_date, date_lit
from dosewise.functions.labels import CONTRAINDICATED, DECLINED
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.plans.cohort import cohort_counts
from dosewise.plans.course import classified_course_events
from dosewise.plans.eligibility import eligibility_counts, eligibility_grid
from dosewise.plans.events import event_counts, is_correct_administration, is_incorrect
from dosewise.plans.status import KEY
from dosewise.operators.expand import expand_counts
from dosewise.sources.tables import Sources

DEFAULT_HORIZON_DAYS = 28


def acted_on_keys(events: DataFrame) -> DataFrame:
    """(patient, dose row) keys with a correct dose, decline, contraindication or wrong product."""
    acted = (
        is_correct_administration()
        | F.col("EventType").isin("Declined", "Contraindicated")
        | is_incorrect()
    )
    return events.where(acted).select(*KEY).distinct()


def due_now_list(sources: Sources, as_of) -> DataFrame:
    as_of = as_date(as_of)
    events = event_counts(sources, as_of)
    # A lockout comes from a wrong product, which is acted on: the bare grid is enough.
    grid = eligibility_grid(cohort_counts(sources.patients, as_of), sources.schedule).where(
        F.col("AgeInDays") <= F.col("MaximumAgeDays")
    )
    open_doses = grid.join(acted_on_keys(events), list(KEY), "left_anti")
    days_left = (F.col("MaximumAgeDays") - F.col("AgeInDays")).cast("int")
    return (
        open_doses.groupBy(*KEY, "VaccineName", "DoseNumber")
        .agg(F.min(F.struct(F.col("EligibleFromDate"), days_left.alias("DaysLeft"))).alias("m"))
        .select(*KEY, "VaccineName", "DoseNumber", "m.EligibleFromDate", "m.DaysLeft")
    )


def patient_due_summary(sources: Sources, as_of) -> DataFrame:
    return due_now_list(sources, as_of).groupBy("LDSBusinessId").agg(
        F.count(F.lit(1)).alias("DueDoses"),
        F.array_sort(F.collect_set("VaccineName")).alias("DueVaccines"),
    )


def upcoming_due(sources: Sources, as_of, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Doses whose window opens after ``as_of`` and within ``horizon_days``."""
    as_of = as_date(as_of)
    sched = bounded_broadcast(
        sources.schedule.select("VaccineID", "VaccineName", "DoseNumber", "EligibleAgeFromDays")
    )
    cohort = cohort_counts(sources.patients, as_of)
    lead = F.col("EligibleAgeFromDays") - F.col("AgeInDays")
    rows = cohort.join(sched, (lead > 0) & (lead <= horizon_days)).select(
        "LDSBusinessId",
        "VaccineID",
        "VaccineName",
        "DoseNumber",
        add_days("DateOfBirth", "EligibleAgeFromDays").alias("DueDate"),
        "CohortRows",
    )
    return expand_counts(rows, "CohortRows")


def overdue_doses(sources: Sources, as_of) -> DataFrame:
    as_of = as_date(as_of)
    events = event_counts(sources, as_of)
    grid = eligibility_grid(cohort_counts(sources.patients, as_of), sources.schedule).where(
        F.col("AgeInDays") > F.col("MaximumAgeDays")
    )
    return (
        grid.join(acted_on_keys(events), list(KEY), "left_anti")
        .groupBy(*KEY, "VaccineName")
        .agg(F.max(add_days("DateOfBirth", "MaximumAgeDays")).alias("WindowClosed"))
    )


def current_lockouts(sources: Sources, as_of) -> DataFrame:
    as_of = as_date(as_of)
    grid = eligibility_counts(sources, as_of).where(F.col("EligibleAgainDate") > date_lit(as_of))
    return grid.select(
        *KEY,
        "VaccineName",
        "EligibleAgainDate",
        F.datediff("EligibleAgainDate", date_lit(as_of)).alias("DaysRemaining"),
    ).distinct()


def lockout_reopenings(sources: Sources, as_of) -> DataFrame:
    """Doses that can be given again, now or later, after a wrong product and before their window closes."""
    as_of = as_date(as_of)
    locked = event_counts(sources, as_of).groupBy(*KEY).agg(
        F.max(F.when(is_incorrect(), F.col("EligibleAgainDate"))).alias("EligibleAgainDate"),
        F.max(F.when(is_correct_administration(), F.col("EventDate"))).alias("LastDose"),
        F.max(F.col("EventType").isin(DECLINED, CONTRAINDICATED)).alias("Refused"),
    ).where("EligibleAgainDate IS NOT NULL AND NOT Refused AND (LastDose IS NULL OR LastDose < EligibleAgainDate)")
    closes = F.max(add_days("DateOfBirth", "MaximumAgeDays"))
    return (
        eligibility_grid(cohort_counts(sources.patients, as_of), sources.schedule)
        .groupBy(*KEY, "VaccineName", "DoseNumber").agg(closes.alias("WindowCloses"))
        .where(F.col("WindowCloses") >= date_lit(as_of))
        .join(locked, list(KEY)).where("EligibleAgainDate <= WindowCloses")
        .select(*KEY, "VaccineName", "DoseNumber", "EligibleAgainDate", "WindowCloses",
                F.datediff("WindowCloses", F.greatest(date_lit(as_of), "EligibleAgainDate")).alias("DaysLeft"))
    )


def outbreak_susceptible_patients(sources: Sources, as_of, disease: str) -> DataFrame:
    """Patients with fewer doses against ``disease`` than their age calls for, whichever vaccine they come from."""
    as_of = as_date(as_of)
    protecting = sources.schedule.where(F.contains(F.lower("DiseasesProtectedAgainst"), F.lit(disease.lower())))
    ages = bounded_broadcast(protecting.select("EligibleAgeFromDays"))
    people = cohort_counts(sources.patients, as_of).groupBy("LDSBusinessId").agg(F.max("AgeInDays").alias("Age"))
    expected = people.join(ages, F.col("Age") >= F.col("EligibleAgeFromDays")).groupBy("LDSBusinessId").agg(
        F.count(F.lit(1)).alias("ExpectedDoses"))
    courses = bounded_broadcast(protecting.select("VaccineName").distinct())
    counted = is_correct_administration() & (F.col("EventDate") <= date_lit(as_of))
    given = (
        classified_course_events(sources, as_of).join(courses, "VaccineName", "left_semi")
        .groupBy("LDSBusinessId", "VaccineName", "EventDate")
        .agg(F.max(F.coalesce(counted, F.lit(False))).alias("Counted"), F.max(F.col("EventType") == CONTRAINDICATED).alias("Barred"))
        .groupBy("LDSBusinessId")
        .agg(F.count_if("Counted").alias("Given"), F.max(F.when(F.col("Counted"), F.col("EventDate"))).alias("LastDoseDate"),
             F.max("Barred").alias("Barred"))
    )
    return (
        expected.join(given, "LDSBusinessId", "left")
        .select("LDSBusinessId", "ExpectedDoses", F.coalesce("Given", F.lit(0)).alias("GivenDoses"), "LastDoseDate",
                F.coalesce("Barred", F.lit(False)).alias("Contraindicated"))
        .where("GivenDoses < ExpectedDoses")
    )
