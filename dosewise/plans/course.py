"""Course-level events, eligibility and status.

A course is the set of schedule rows sharing a ``VaccineName``. Its id is the
lowest ``VaccineID`` of its rows, and its doses are ordered by
``EligibleAgeFromDays`` then ``VaccineID``. Unlike the dose-row log, the course
log has one event per observation and course, admits wrong products given
within the course's age range as incorrect administrations, and numbers the
correct administrations of a patient in date order.

Numbering is a running sum over a window per patient and course. It runs over
rows already folded by (date, code, birth date), so the window holds at most
one row per calendar day and code however many repeats a patient has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import add_months_clamped, age_in_days, as_date
from dosewise.functions.labels import (
    ADMINISTRATION,
    CONTRAINDICATED,
    DECLINED,
    yes_no,
)
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.operators.expand import expand_counts
from dosewise.plans.codes import incompatible_tokens, lookup_counts
from dosewise.plans.cohort import MAX_AGE_DAYS, cohort_counts
from dosewise.plans.eligibility import (
    ELIGIBILITY_COLUMNS,
    currently_eligible,
    eligibility_grid,
    lockout_history,
)
from dosewise.plans.events import EVENT_COLUMNS, cohort_observation_counts
from dosewise.plans.status import dose_summaries, ordered_report, report_fields
from dosewise.sources.tables import Sources

COURSE_KEY = ("LDSBusinessId", "VaccineName")


def courses(schedule: DataFrame) -> DataFrame:
    """One row per course: id, dose count, age bounds and its doses in order."""
    return schedule.groupBy("VaccineName").agg(
        F.min("VaccineID").alias("CourseID"),
        F.count(F.lit(1)).alias("CourseDoses"),
        F.min("EligibleAgeFromDays").alias("CourseFromDays"),
        F.max("MaximumAgeDays").alias("CourseMaxAgeDays"),
        F.array_sort(
            F.collect_list(
                F.struct("EligibleAgeFromDays", "VaccineID", "DoseNumber", "MaximumAgeDays")
            )
        ).alias("Doses"),
    )


def course_code_map(schedule: DataFrame, codes: DataFrame) -> DataFrame:
    """Per course and lookup code: whether the code is a wrong product of the course
    (with the lockout of the lowest-id row listing it) and the role it plays, if any."""
    tokens = (
        schedule.select(
            "VaccineName",
            F.explode(incompatible_tokens()).alias("Code"),
            F.struct(
                "VaccineID",
                F.coalesce("IneligibilityPeriodMonths", F.lit(0)).alias("Months"),
                "IncompatibleExplanation",
            ).alias("Listing"),
        )
        .groupBy("VaccineName", "Code")
        .agg(F.min("Listing").alias("Listing"))
    )
    roles = (
        schedule.select(
            "VaccineName",
            F.expr(
                "stack(4, AdministeredClusterID, 1, DrugClusterID, 1, "
                "ContraindicatedClusterID, 2, DeclinedClusterID, 3) AS (Code, RoleRank)"
            ),
        )
        .where(F.col("Code").isNotNull())
        .groupBy("VaccineName", "Code")
        .agg(F.min("RoleRank").alias("RoleRank"))
    )
    role_type = (
        F.when(F.col("RoleRank") == 1, F.lit(ADMINISTRATION))
        .when(F.col("RoleRank") == 2, F.lit(CONTRAINDICATED))
        .when(F.col("RoleRank") == 3, F.lit(DECLINED))
    )
    return (
        tokens.join(roles, ["VaccineName", "Code"], "full")
        .join(lookup_counts(codes), F.col("Code") == F.col("ClusterID"))
        .join(courses(schedule), "VaccineName")
        .select(
            "Code",
            "VaccineName",
            "CourseID",
            "CourseDoses",
            "CourseMaxAgeDays",
            "Doses",
            F.col("Listing").isNotNull().alias("IsToken"),
            F.col("Listing.Months").alias("LockoutMonths"),
            F.col("Listing.IncompatibleExplanation").alias("Explanation"),
            role_type.alias("RoleType"),
            "LookupRows",
        )
    )


def classified_course_events(
    sources: Sources, as_of, max_age_days: int = MAX_AGE_DAYS, extra_keys: dict | None = None
) -> DataFrame:
    """Course events before numbering: one row per (patient, birth date, code, date,
    course, any ``extra_keys``) with its repeat count in ``Events``."""
    cmap = bounded_broadcast(course_code_map(sources.schedule, sources.codes))
    obs = cohort_observation_counts(
        sources, as_of, cmap.select("Code").distinct(), max_age_days, extra_keys
    )
    ev = obs.join(cmap, obs["CoreConceptId"] == cmap["Code"])
    age = age_in_days("DateOfBirth", "EventDate")
    wrong = F.col("IsToken") & F.col("EventDate").isNotNull() & (age <= F.col("CourseMaxAgeDays"))
    return (
        ev.withColumn("Wrong", F.coalesce(wrong, F.lit(False)))
        .where(F.col("Wrong") | F.col("RoleType").isNotNull())
        .select(
            "LDSBusinessId",
            "DateOfBirth",
            "AgeInDays",
            F.col("CourseID").alias("VaccineID"),
            "VaccineName",
            "CourseDoses",
            "Doses",
            F.when(F.col("Wrong"), F.lit(ADMINISTRATION)).otherwise(F.col("RoleType")).alias("EventType"),
            "EventDate",
            yes_no(F.col("Wrong")).alias("IncorrectVaccine"),
            F.when(F.col("Wrong"), add_months_clamped("EventDate", F.col("LockoutMonths"))).alias(
                "EligibleAgainDate"
            ),
            F.when(F.col("Wrong"), F.col("Explanation")).alias("IncompleteReason"),
            F.col("Code").alias("CodeUsed"),
            *(extra_keys or {}).keys(),
            (F.col("Rows") * F.col("LookupRows")).alias("Events"),
        )
    )


def _correct() -> F.Column:
    return (F.col("EventType") == ADMINISTRATION) & (F.col("IncorrectVaccine") == "No")


def number_administrations(events: DataFrame) -> DataFrame:
    """Events with ``Before``, the number of earlier correct administrations of the same
    patient and course, and ``PrevDate``, the date of the last of them.

    Order: date (undated last), then code, then birth date of the cohort row.
    """
    earlier = (
        Window.partitionBy(*COURSE_KEY)
        .orderBy(F.col("EventDate").asc_nulls_last(), "CodeUsed", "DateOfBirth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return events.withColumns({
        "Before": F.coalesce(F.sum(F.when(_correct(), F.col("Events"))).over(earlier), F.lit(0)),
        "PrevDate": F.max(F.when(_correct(), F.col("EventDate"))).over(earlier),
    })


def sequence_doses(events: DataFrame, schedule: DataFrame) -> DataFrame:
    """Gives each event its dose label and out-of-schedule flag.

    The nth correct administration of a patient and course, by date (undated
    last) then code, takes the nth dose; extras take the last dose; all other
    events take the first. A folded row of ``n`` repeats that starts after ``s``
    earlier administrations covers ranks ``s+1 .. s+n`` and splits into at most
    one row per dose.
    """
    k, s, n = F.col("CourseDoses"), F.col("Before"), F.col("Events")
    per_dose = F.transform(
        F.sequence(F.lit(1), k.cast("int")),
        lambda p: F.struct(
            p.alias("Pos"),
            F.when(
                p < k, F.when((s < p) & (p <= s + n), F.lit(1)).otherwise(F.lit(0))
            )
            .otherwise(F.greatest(F.lit(0), s + n - F.greatest(s, k - 1)))
            .cast("long")
            .alias("N"),
        ),
    )
    slots = F.when(_correct(), F.filter(per_dose, lambda x: x["N"] > 0)).otherwise(
        F.array(F.struct(F.lit(1).alias("Pos"), n.cast("long").alias("N")))
    )
    # The doses of a course are attached behind the window, so they are not shuffled.
    doses = bounded_broadcast(courses(schedule).select("VaccineName", "Doses"))
    dose = F.element_at("Doses", F.col("Slot.Pos"))
    age = age_in_days("DateOfBirth", "EventDate")
    late = (age < dose["EligibleAgeFromDays"]) | (age > dose["MaximumAgeDays"])
    return (
        number_administrations(events.drop("Doses"))
        .withColumn("Slot", F.explode(slots))
        .join(doses, "VaccineName")
        .withColumns({
            "DoseNumber": dose["DoseNumber"],
            "OutOfSchedule": yes_no(_correct() & F.col("EventDate").isNotNull() & late),
            "Events": F.col("Slot.N"),
        })
        .drop("Slot", "Doses")
    )


def course_event_counts(sources: Sources, as_of) -> DataFrame:
    return sequence_doses(classified_course_events(sources, as_of), sources.schedule)


def course_events(sources: Sources, as_of) -> DataFrame:
    return expand_counts(course_event_counts(sources, as_of).select(*EVENT_COLUMNS, "Events"), "Events")


def course_eligibility_counts(sources: Sources, as_of, events: DataFrame | None = None) -> DataFrame:
    as_of = as_date(as_of)
    events = course_event_counts(sources, as_of) if events is None else events
    grid = eligibility_grid(cohort_counts(sources.patients, as_of), sources.schedule)
    locks = lockout_history(events, COURSE_KEY).select(*COURSE_KEY, "EligibleAgainDate")
    return grid.join(locks, list(COURSE_KEY), "left").withColumn(
        "CurrentlyEligible", currently_eligible(as_of)
    )


def course_eligibility(sources: Sources, as_of) -> DataFrame:
    return expand_counts(
        course_eligibility_counts(sources, as_of).select(*ELIGIBILITY_COLUMNS, "CohortRows"),
        "CohortRows",
    )


def course_status_counts(sources: Sources, as_of, events: DataFrame | None = None) -> DataFrame:
    """One row per cohort row and course reached, with ``Rows`` cohort repeats."""
    as_of = as_date(as_of)
    events = course_event_counts(sources, as_of) if events is None else events
    crs = bounded_broadcast(courses(sources.schedule).select("VaccineName", "CourseDoses", "CourseFromDays"))
    cohort = cohort_counts(sources.patients, as_of)
    reached = cohort.join(crs, cohort["AgeInDays"] >= crs["CourseFromDays"])
    summary = dose_summaries(events, COURSE_KEY)
    return reached.join(summary, list(COURSE_KEY), "left").select(
        "LDSBusinessId",
        "VaccineName",
        "DateOfBirth",
        "AgeInDays",
        *report_fields(F.col("CourseDoses")),
        yes_no(F.coalesce("AnyCorrectLate", F.lit(False))).alias("OutOfSchedule"),
        F.col("CohortRows").alias("Rows"),
    )


def course_statuses(sources: Sources, as_of) -> DataFrame:
    """Status of each cohort row and course reached.

    A status depends on no dose label, so the events are not numbered for it.
    """
    events = classified_course_events(sources, as_of).withColumn("OutOfSchedule", F.lit("No"))
    return course_status_counts(sources, as_of, events).select(*COURSE_KEY, "VaccinationStatus", "Rows")


def course_status_report(sources: Sources, as_of) -> DataFrame:
    return ordered_report(course_status_counts(sources, as_of).drop("DateOfBirth", "AgeInDays"), [])
