"""Reports as of past dates: what was dated and recorded by then.

A point-in-time report keeps only observations dated on or before the date and
recorded (in UTC) by its end. A monthly series is not computed month by month:
each folded event and each patient is noted only in the months in which it
starts and stops to count, and running sums turn these changes into the state
of every month. Its cost does not depend on the number of months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import as_date, end_of_day_utc, first_of_months, utc_date
from dosewise.functions.labels import ADMINISTRATION, CONTRAINDICATED, DECLINED
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.plans.cohort import MAX_AGE_DAYS, cohort_counts
from dosewise.plans.course import COURSE_KEY, classified_course_events, course_statuses, courses
from dosewise.plans.coverage import share
from dosewise.plans.status import status_ladder, vaccination_status_report
from dosewise.sources.tables import Sources


def known_by(sources: Sources, as_of) -> Sources:
    """Sources restricted to observations dated by ``as_of`` and recorded by its end (UTC)."""
    as_of = as_date(as_of)
    d = F.col("ClinicalEffectiveDate")
    return sources.filter_observations(
        d.isNotNull() & (d <= F.lit(as_of)) & (F.col("RecordedAt") < end_of_day_utc(as_of))
    )


def point_in_time_status(sources: Sources, as_of) -> DataFrame:
    return vaccination_status_report(known_by(sources, as_of), as_of)


def _status_sets(sources: Sources, as_of, tag: str) -> DataFrame:
    rep = course_statuses(known_by(sources, as_of), as_of)
    return rep.groupBy(*COURSE_KEY).agg(
        F.array_sort(F.collect_set("VaccinationStatus")).alias(f"Set{tag}"),
        F.max("VaccinationStatus").alias(f"Status{tag}"),
    )


def status_changes(sources: Sources, from_date, to_date) -> DataFrame:
    """Patient and course pairs whose course status differs between two dates."""
    before = _status_sets(sources, from_date, "Before")
    after = _status_sets(sources, to_date, "After")
    return (
        before.join(after, list(COURSE_KEY), "full")
        .where(~F.col("SetBefore").eqNullSafe(F.col("SetAfter")))
        .select(*COURSE_KEY, "StatusBefore", "StatusAfter")
    )


def course_status_history(sources: Sources, as_of) -> DataFrame:
    """Every patient's status per course as unbroken periods up to ``as_of``.

    A record counts from the day on which it was both dated and recorded. Records are
    folded to one row per such day, and running totals over these days give the status
    on each; days that change nothing are dropped. A status can thus be looked up for
    any past day without computing a report for it.
    """
    as_of = as_date(as_of)
    crs = bounded_broadcast(courses(sources.schedule).select("VaccineName", "CourseDoses", "CourseFromDays"))
    born = cohort_counts(sources.patients, as_of).groupBy("LDSBusinessId").agg(F.min("DateOfBirth").alias("DateOfBirth"))
    opens = F.date_add("DateOfBirth", F.col("CourseFromDays"))
    none = lambda kind: F.lit(None).cast(kind)
    reached = born.join(crs, opens <= F.lit(as_of)).select(
        *COURSE_KEY, "CourseDoses", opens.alias("Opens"), opens.alias("Day"), none("long").alias("Correct"),
        *[none("string").alias(c) for c in ("Contraindicated", "Declined", "Incorrect")])

    visible = F.greatest(F.col("ClinicalEffectiveDate"), utc_date("RecordedAt"))
    seen = sources.filter_observations(F.col("ClinicalEffectiveDate").isNotNull() & F.col("RecordedAt").isNotNull() & (visible <= F.lit(as_of)))
    wrong, code = F.col("IncorrectVaccine") == "Yes", F.col("CodeUsed")
    events = classified_course_events(seen, as_of, extra_keys={"Day": visible}).select(
        *COURSE_KEY, "CourseDoses", none("date").alias("Opens"), "Day",
        F.when((F.col("EventType") == ADMINISTRATION) & ~wrong, F.col("Events")).alias("Correct"),
        F.when(F.col("EventType") == CONTRAINDICATED, code).alias("Contraindicated"),
        F.when(F.col("EventType") == DECLINED, code).alias("Declined"), F.when(wrong, code).alias("Incorrect"))

    mine = Window.partitionBy(*COURSE_KEY)
    # What was known before the course was reached counts on its first day.
    days = (
        reached.unionByName(events).withColumn("Opens", F.max("Opens").over(mine)).where("Opens IS NOT NULL")
        .groupBy(*COURSE_KEY, "CourseDoses", F.greatest("Day", "Opens").alias("FromDate"))
        .agg(F.sum("Correct").alias("Correct"), *[F.max(c).alias(c) for c in ("Contraindicated", "Declined", "Incorrect")])
    )
    by_day = mine.orderBy("FromDate")
    status = status_ladder(F.col("CourseDoses")).alias("VaccinationStatus")
    return (
        days.select(*COURSE_KEY, "CourseDoses", "FromDate", F.sum("Correct").over(by_day).alias("AdministeredCount"),
                    *[F.max(c).over(by_day).alias(f"{c}Code") for c in ("Contraindicated", "Declined", "Incorrect")])
        .select(*COURSE_KEY, "FromDate", status)
        .withColumn("Before", F.lag("VaccinationStatus").over(by_day))
        .where(~F.col("VaccinationStatus").eqNullSafe(F.col("Before")))
        .select(*COURSE_KEY, "FromDate", F.date_sub(F.lead("FromDate").over(by_day), 1).alias("ToDate"), "VaccinationStatus")
    )


def _month_from(day: F.Column) -> F.Column:
    """The first first-of-month date on or after ``day``."""
    return F.add_months(F.trunc(F.date_sub(day, 1), "month"), 1)


def monthly_coverage_series(sources: Sources, start, end) -> DataFrame:
    """Course completion coverage at the first of each month from ``start`` to ``end``."""
    months = first_of_months(start, end)
    first, last = months[0], months[-1]
    # Every patient who is in the cohort on some report date.
    max_age = MAX_AGE_DAYS + (last - first).days
    crs = bounded_broadcast(courses(sources.schedule).select("VaccineName", "CourseDoses", "CourseFromDays"))
    none = F.lit(0).cast("long")

    visible = F.greatest(F.col("ClinicalEffectiveDate"), utc_date("RecordedAt"))
    dated = sources.filter_observations(F.col("ClinicalEffectiveDate").isNotNull())
    correct = (F.col("EventType") == ADMINISTRATION) & (F.col("IncorrectVaccine") == "No")
    blocking = (F.col("IncorrectVaccine") == "Yes") | F.col("EventType").isin(DECLINED, CONTRAINDICATED)
    events = classified_course_events(dated, last, max_age, extra_keys={"From": _month_from(visible)}).select(
        *COURSE_KEY, "CourseDoses", "DateOfBirth", "From",
        none.alias("Present"),
        F.when(correct, F.col("Events")).otherwise(none).alias("Correct"),
        F.when(blocking, F.col("Events")).otherwise(none).alias("Blocking"),
    )
    opens = F.date_add("DateOfBirth", F.col("CourseFromDays"))
    present = cohort_counts(sources.patients, last, max_age).join(crs, opens <= F.lit(last)).select(
        *COURSE_KEY, "CourseDoses", "DateOfBirth", _month_from(opens).alias("From"),
        F.col("CohortRows").alias("Present"), none.alias("Correct"), none.alias("Blocking"),
    )

    # Each row counts from its first month until the patient outgrows the cohort.
    starts = F.greatest(F.col("From"), F.lit(first))
    stops = _month_from(F.date_add("DateOfBirth", MAX_AGE_DAYS))
    change = F.inline(F.array(
        F.struct(starts.alias("AsOf"), F.lit(1).alias("Sign")),
        F.struct(stops.alias("AsOf"), F.lit(-1).alias("Sign")),
    ))
    measures = ("Present", "Correct", "Blocking")
    changes = (
        events.unionByName(present).where(starts < stops)
        .select(*COURSE_KEY, "CourseDoses", *measures, change)
        .where(F.col("AsOf") <= F.lit(last))
        .groupBy(*COURSE_KEY, "CourseDoses", "AsOf")
        .agg(*[F.sum(F.col("Sign") * F.col(m)).alias(m) for m in measures])
    )
    by_month = Window.partitionBy(*COURSE_KEY).orderBy("AsOf")
    reached = F.col("Present") > 0
    done = reached & (F.col("Blocking") == 0) & (F.col("Correct") >= F.col("CourseDoses"))
    states = changes.withColumns({m: F.sum(m).over(by_month) for m in measures}).select(
        *COURSE_KEY, "AsOf", reached.cast("int").alias("Reached"), done.cast("int").alias("Completed")
    )
    counted = ("Reached", "Completed")
    net = (
        states.withColumns({c: F.col(c) - F.lag(c, 1, 0).over(by_month) for c in counted})
        .groupBy("VaccineName", "AsOf")
        .agg(*[F.sum(c).alias(c) for c in counted])
    )
    so_far = Window.partitionBy("VaccineName").orderBy("AsOf")
    return (
        crs.select("VaccineName", F.explode(F.array(*[F.lit(m) for m in months])).alias("AsOf"))
        .join(net, ["VaccineName", "AsOf"], "left")
        .select("AsOf", "VaccineName",
                *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in counted])
        .where(F.col("Reached") > 0)
        .withColumn("Coverage", share("Completed", "Reached"))
    )


def default_series_bounds(as_of) -> tuple[dt.date, dt.date]:
    """The twelve months up to ``as_of``."""
    end = as_date(as_of).replace(day=1)
    start = end.replace(year=end.year - 1)
    return start, end
