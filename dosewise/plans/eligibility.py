"""Eligibility: which schedule doses each cohort patient has reached, and whether a
dose can be given on the evaluation date.

The grid pairs each cohort row with every dose row whose starting age it has
reached. The schedule is a rule table of a few dozen rows, broadcast after a
size check, so the grid is a map-side join with no shuffle of the cohort. The
only shuffle is the join to the per-(patient, dose) lockout summary, on the
patient key both sides already share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.dates import add_days, as_date, date_lit
from dosewise.functions.labels import yes_no
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.operators.expand import expand_counts
from dosewise.plans.cohort import cohort_counts
from dosewise.plans.events import event_counts, is_incorrect
from dosewise.sources.tables import Sources

ELIGIBILITY_COLUMNS = [
    "LDSBusinessId",
    "VaccineID",
    "VaccineName",
    "DoseNumber",
    "EligibleFromDate",
    "EligibleToDate",
    "MaximumAgeDays",
    "CurrentlyEligible",
    "EligibleAgainDate",
]


def eligibility_grid(cohort: DataFrame, schedule: DataFrame) -> DataFrame:
    """Cohort rows (with ``CohortRows``) paired with each dose row reached by age."""
    sched = bounded_broadcast(
        schedule.select(
            "VaccineID",
            "VaccineName",
            "DoseNumber",
            "EligibleAgeFromDays",
            "EligibleAgeToDays",
            "MaximumAgeDays",
        )
    )
    return cohort.join(sched, cohort["AgeInDays"] >= sched["EligibleAgeFromDays"]).select(
        "LDSBusinessId",
        "DateOfBirth",
        "AgeInDays",
        "CohortRows",
        "VaccineID",
        "VaccineName",
        "DoseNumber",
        "EligibleAgeFromDays",
        "MaximumAgeDays",
        add_days("DateOfBirth", "EligibleAgeFromDays").alias("EligibleFromDate"),
        add_days("DateOfBirth", "EligibleAgeToDays").alias("EligibleToDate"),
    )


def lockout_history(events: DataFrame, keys=("LDSBusinessId", "VaccineID")) -> DataFrame:
    """Per key with a wrong product: its last date and the latest lockout end."""
    return (
        events.where(is_incorrect())
        .groupBy(*keys)
        .agg(
            F.max("EventDate").alias("LastIncorrectVaccineDate"),
            F.max("EligibleAgainDate").alias("EligibleAgainDate"),
        )
    )


def currently_eligible(as_of) -> F.Column:
    """``No`` while locked out; else ``Yes`` inside the age window; else ``No``."""
    locked = F.col("EligibleAgainDate").isNotNull() & (date_lit(as_of) < F.col("EligibleAgainDate"))
    return F.when(locked, F.lit("No")).otherwise(
        yes_no(F.col("AgeInDays") <= F.col("MaximumAgeDays"))
    )


def eligibility_counts(sources: Sources, as_of, events: DataFrame | None = None) -> DataFrame:
    """The eligibility grid with lockouts, repeated cohort rows folded into ``CohortRows``."""
    as_of = as_date(as_of)
    events = event_counts(sources, as_of) if events is None else events
    grid = eligibility_grid(cohort_counts(sources.patients, as_of), sources.schedule)
    locks = lockout_history(events).select("LDSBusinessId", "VaccineID", "EligibleAgainDate")
    return grid.join(locks, ["LDSBusinessId", "VaccineID"], "left").withColumn(
        "CurrentlyEligible", currently_eligible(as_of)
    )


def eligible_vaccinations(sources: Sources, as_of) -> DataFrame:
    """One row per cohort row and dose row reached, with window, lockout and eligibility."""
    return expand_counts(
        eligibility_counts(sources, as_of).select(*ELIGIBILITY_COLUMNS, "CohortRows"), "CohortRows"
    )
