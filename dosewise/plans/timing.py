"""When doses are given: lateness, age distributions, intervals, episodes, uptake.

Order-dependent measures (intervals, episodes, completion dates) use windows
per patient and course over event rows folded by date, so a window holds at
most one row per calendar day and code. Quantiles are read off a per-dose
histogram of ages (a bounded domain of days) with a running sum, so they are
exact without gathering any patient's or dose's raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import age_in_days, as_date
from dosewise.functions.labels import ADMINISTRATION
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.operators.expand import expand_counts
from dosewise.plans.cohort import cohort_counts
from dosewise.plans.course import COURSE_KEY, course_event_counts, courses, number_administrations, classified_course_events
from dosewise.plans.coverage import share
from dosewise.plans.events import event_counts, is_correct_administration
from dosewise.sources.tables import Sources

EPISODE_GAP_DAYS = 14
UPTAKE_WEEKS = 52


def _age() -> F.Column:
    return age_in_days("DateOfBirth", "EventDate")


def late_dose_rate(sources: Sources, as_of) -> DataFrame:
    ev = event_counts(sources, as_of).where(
        (F.col("EventType") == ADMINISTRATION) & F.col("IsAdministeredCode")
    )
    return (
        ev.groupBy("VaccineID", "VaccineName")
        .agg(
            F.sum("Events").alias("Administered"),
            F.coalesce(F.sum(F.when(F.col("OutOfSchedule") == "Yes", F.col("Events"))), F.lit(0))
            .alias("Late"),
        )
        .withColumn("LateShare", share("Late", "Administered"))
    )


def _dose_by_label(schedule: DataFrame) -> DataFrame:
    """The schedule row of each (course, dose label) with the lowest id."""
    return bounded_broadcast(
        schedule.groupBy("VaccineName", "DoseNumber").agg(
            F.min(F.struct("VaccineID", "EligibleAgeFromDays", "MaximumAgeDays", "MinimumIntervalDays"))
            .alias("Dose")
        )
    )


def dose_timeliness(sources: Sources, as_of) -> DataFrame:
    ev = course_event_counts(sources, as_of).where(is_correct_administration())
    ev = ev.join(_dose_by_label(sources.schedule), ["VaccineName", "DoseNumber"])
    age = _age()
    w = F.col("Events")

    def count_when(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    undated = F.col("EventDate").isNull()
    early = ~undated & (age < F.col("Dose.EligibleAgeFromDays"))
    late = ~undated & (age > F.col("Dose.MaximumAgeDays"))
    return ev.groupBy("VaccineName", "DoseNumber").agg(
        count_when(early).alias("Early"),
        count_when(~undated & ~early & ~late).alias("OnTime"),
        count_when(late).alias("Late"),
        count_when(undated).alias("Undated"),
    )


def age_histogram_days(sources: Sources, as_of) -> DataFrame:
    """(VaccineID, age in days, doses) over dated correct administrations."""
    return (
        event_counts(sources, as_of)
        .where(is_correct_administration() & F.col("EventDate").isNotNull())
        .groupBy("VaccineID", _age().alias("Age"))
        .agg(F.sum("Events").alias("N"))
    )


def nearest_rank(hist: DataFrame, key: str, value: str, weight: str, quantiles: dict) -> DataFrame:
    """Nearest-rank quantiles from a weighted histogram: per ``key``, the smallest
    ``value`` whose running weight reaches ``q`` of the total, for each named ``q``.

    Exact, and the window per key spans distinct values only.
    """
    w = Window.partitionBy(key).orderBy(value)
    run = hist.withColumn("Cum", F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "Total", F.sum(weight).over(Window.partitionBy(key))
    )
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, (num, den) in quantiles.items():
        # Cum / Total >= num / den, in integers.
        aggs.append(F.min(F.when(F.col("Cum") * den >= F.col("Total") * num, F.col(value))).alias(name))
    return run.groupBy(key).agg(
        F.first("Total").alias("Total"),
        F.min(value).alias("Min"),
        F.max(value).alias("Max"),
        *aggs,
    )


def age_at_dose_quantiles(sources: Sources, as_of) -> DataFrame:
    q = nearest_rank(
        age_histogram_days(sources, as_of), "VaccineID", "Age", "N",
        {"Median": (1, 2), "P90": (9, 10)},
    )
    return q.select(
        "VaccineID",
        F.col("Total").cast("long").alias("Doses"),
        F.col("Min").cast("int").alias("MinAgeDays"),
        F.col("Median").cast("int").alias("MedianAgeDays"),
        F.col("P90").cast("int").alias("P90AgeDays"),
        F.col("Max").cast("int").alias("MaxAgeDays"),
    )


def approx_age_at_dose_quantiles(sources: Sources, as_of, accuracy: int = 10_000) -> DataFrame:
    """Percentiles from Spark's mergeable quantile summary, one pass over the doses.

    ``accuracy`` bounds the rank error by ``1/accuracy`` of the doses.
    """
    ev = event_counts(sources, as_of).where(
        is_correct_administration() & F.col("EventDate").isNotNull()
    ).select("VaccineID", _age().alias("Age"), "Events")
    rows = expand_counts(ev, "Events")
    return rows.groupBy("VaccineID").agg(
        F.count(F.lit(1)).alias("Doses"),
        F.percentile_approx("Age", [0.5, 0.9, 0.99], accuracy).alias("Q"),
    ).select(
        "VaccineID",
        "Doses",
        F.col("Q")[0].cast("int").alias("Q50"),
        F.col("Q")[1].cast("int").alias("Q90"),
        F.col("Q")[2].cast("int").alias("Q99"),
    )


def age_at_dose_histogram(sources: Sources, as_of) -> DataFrame:
    return (
        age_histogram_days(sources, as_of)
        .groupBy("VaccineID", F.floor(F.col("Age") / 7).cast("int").alias("AgeWeek"))
        .agg(F.sum("N").cast("long").alias("Doses"))
    )


def _dated_numbered(sources: Sources, as_of) -> DataFrame:
    # Numbering sorts whole rows, so the lists of doses are attached behind it.
    ev = classified_course_events(sources, as_of).where(is_correct_administration()).drop("Doses")
    return number_administrations(ev).where(F.col("EventDate").isNotNull())


def dose_interval_counts(sources: Sources, as_of) -> DataFrame:
    """Intervals between consecutive correct dated administrations, folded.

    A folded row of ``n`` records on one date contributes its first record's
    interval from the previous row (none for the very first record) and ``n-1``
    same-day intervals of 0.
    """
    kinds = F.array(
        F.struct("PrevDate", F.when(F.col("PrevDate").isNull(), 0).otherwise(1).cast("long").alias("Rows")),
        F.struct(F.col("EventDate").alias("PrevDate"), (F.col("Events") - 1).cast("long").alias("Rows")),
    )
    return (
        _dated_numbered(sources, as_of)
        .select(*COURSE_KEY, "EventDate", F.inline(F.filter(kinds, lambda x: x["Rows"] > 0)))
        .withColumn("IntervalDays", F.datediff("EventDate", "PrevDate"))
    )


def dose_intervals(sources: Sources, as_of) -> DataFrame:
    rows = dose_interval_counts(sources, as_of).select(
        *COURSE_KEY, "EventDate", "PrevDate", "IntervalDays", "Rows"
    )
    return expand_counts(rows, "Rows").withColumnRenamed("PrevDate", "PreviousDate")


def short_interval_doses(sources: Sources, as_of) -> DataFrame:
    """Administrations sooner after the previous one than their dose's minimum interval.

    The administration with rank ``r`` takes its interval from rank ``r-1``; its
    dose is the one it was numbered as. Within a folded row the first record is
    the only one whose previous record lies on another row.
    """
    k, s, n = F.col("CourseDoses"), F.col("Before"), F.col("Events")
    # Ranks s+1 .. s+n map to dose positions min(rank, k).
    slots = F.transform(
        F.sequence(F.lit(1), k.cast("int")),
        lambda p: F.struct(
            p.alias("Pos"),
            F.when(p < k, F.when((s < p) & (p <= s + n), 1).otherwise(0))
            .otherwise(F.greatest(F.lit(0), s + n - F.greatest(s, k - 1)))
            .cast("long")
            .alias("N"),
        ),
    )

    def intervals(slot):
        # The first record (rank s+1) keeps the interval from PrevDate; the rest are same-day repeats.
        first = F.when(slot["Pos"] == F.least(s + 1, k), 1).otherwise(0).cast("long")
        return F.array(
            F.struct(slot["Pos"].alias("Pos"), F.col("PrevDate").alias("From"),
                     F.when(F.col("PrevDate").isNull(), 0).otherwise(first).alias("Rows")),
            F.struct(slot["Pos"].alias("Pos"), F.col("EventDate").alias("From"), (slot["N"] - first).alias("Rows")),
        )

    kinds = F.flatten(F.transform(F.filter(slots, lambda x: x["N"] > 0), intervals))
    doses = bounded_broadcast(courses(sources.schedule).select("VaccineName", "Doses"))
    rows = (
        _dated_numbered(sources, as_of)
        .select(*COURSE_KEY, "EventDate", F.inline(F.filter(kinds, lambda x: x["Rows"] > 0)))
        .join(doses, "VaccineName")
        .withColumn("DoseNumber", F.element_at("Doses", F.col("Pos"))["DoseNumber"])
    )
    rows = rows.join(
        _dose_by_label(sources.schedule).select("VaccineName", "DoseNumber", F.col("Dose").alias("Rule")),
        ["VaccineName", "DoseNumber"],
    )
    out = rows.select(
        *COURSE_KEY,
        "DoseNumber",
        "EventDate",
        F.datediff("EventDate", "From").alias("IntervalDays"),
        F.col("Rule.MinimumIntervalDays").alias("MinimumIntervalDays"),
        "Rows",
    ).where(F.col("IntervalDays") < F.col("MinimumIntervalDays"))
    return expand_counts(out, "Rows")


def double_recorded_doses(sources: Sources, as_of) -> DataFrame:
    ev = event_counts(sources, as_of).where(
        F.col("EventDate").isNotNull() & (F.col("IsAdministeredCode") | F.col("IsDrugCode"))
    )
    return (
        ev.groupBy("LDSBusinessId", "VaccineID", "EventDate")
        .agg(
            F.sum("Events").alias("Records"),
            F.max("IsAdministeredCode").alias("HasAdministered"),
            F.max("IsDrugCode").alias("HasDrug"),
        )
        .where(F.col("HasAdministered") & F.col("HasDrug"))
        .select("LDSBusinessId", "VaccineID", "EventDate", "Records")
    )


def course_completion_dates(sources: Sources, as_of) -> DataFrame:
    """The date the running count of correct dated doses reaches the course's size."""
    as_of = as_date(as_of)
    num = _dated_numbered(sources, as_of)
    k, s, n = F.col("CourseDoses"), F.col("Before"), F.col("Events")
    done = num.where((s < k) & (k <= s + n)).select(*COURSE_KEY, F.col("EventDate").alias("CompletedOn"))
    birth = cohort_counts(sources.patients, as_of).groupBy("LDSBusinessId").agg(
        F.min("DateOfBirth").alias("Birth")
    )
    return done.join(birth, "LDSBusinessId").select(
        *COURSE_KEY, "CompletedOn", F.datediff("CompletedOn", "Birth").alias("AgeDaysAtCompletion")
    )


def dose_episodes(sources: Sources, as_of, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Runs of administrations of a course no more than ``gap_days`` apart."""
    ev = (
        course_event_counts(sources, as_of)
        .where(is_correct_administration() & F.col("EventDate").isNotNull())
        .groupBy(*COURSE_KEY, "EventDate")
        .agg(F.sum("Events").alias("Records"))
    )
    w = Window.partitionBy(*COURSE_KEY).orderBy("EventDate")
    prev = F.lag("EventDate").over(w)
    starts = ev.withColumn(
        "New", F.when(prev.isNull() | (F.datediff("EventDate", prev) > gap_days), 1).otherwise(0)
    ).withColumn("EpisodeNumber", F.sum("New").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return starts.groupBy(*COURSE_KEY, "EpisodeNumber").agg(
        F.min("EventDate").alias("StartDate"),
        F.max("EventDate").alias("EndDate"),
        F.sum("Records").cast("long").alias("Records"),
    )


def first_dose_uptake_curve(sources: Sources, as_of, weeks: int = UPTAKE_WEEKS, min_age_days: int = 365) -> DataFrame:
    """Cumulative share of patients (aged at least ``min_age_days``) with a first
    correct dose of each course by each week of age."""
    as_of = as_date(as_of)
    eligible = (
        cohort_counts(sources.patients, as_of)
        .where(F.col("AgeInDays") >= min_age_days)
        .select("LDSBusinessId")
        .distinct()
    )
    # A scalar subquery: the one count is evaluated once and read by every row.
    n_patients = eligible.agg(F.count(F.lit(1))).scalar()
    first = (
        course_event_counts(sources, as_of)
        .where(is_correct_administration() & F.col("EventDate").isNotNull())
        .groupBy(*COURSE_KEY)
        .agg(F.min(_age()).alias("FirstAge"))
        .join(eligible, "LDSBusinessId")
    )
    # The first week W with FirstAge <= 7W + 6.
    first_week = F.greatest(F.lit(0), F.ceil((F.col("FirstAge") - 6) / 7)).cast("int")
    new_by_week = (
        first.where(first_week <= weeks)
        .groupBy("VaccineName", first_week.alias("AgeWeek"))
        .agg(F.count(F.lit(1)).alias("New"))
    )
    frame = courses(sources.schedule).select(
        "VaccineName", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("AgeWeek")
    )
    w = Window.partitionBy("VaccineName").orderBy("AgeWeek")
    return (
        frame.join(new_by_week, ["VaccineName", "AgeWeek"], "left")
        .withColumn(
            "Vaccinated",
            F.sum(F.coalesce("New", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"),
        )
        .withColumn("Patients", n_patients)
        .select("VaccineName", "AgeWeek", "Patients", "Vaccinated", share("Vaccinated", "Patients").alias("Share"))
    )


def annual_dose_uptake(sources: Sources, as_of) -> DataFrame:
    annual = bounded_broadcast(sources.schedule.where(F.col("DoseNumber") == "Annual").select("VaccineID"))
    ev = (
        event_counts(sources, as_of)
        .where(is_correct_administration() & F.col("EventDate").isNotNull())
        .join(annual, "VaccineID", "left_semi")
        .groupBy("VaccineID", F.year("EventDate").alias("Year"), "LDSBusinessId")
        .agg(F.sum("Events").alias("Doses"))
    )
    return ev.groupBy("VaccineID", "Year").agg(
        F.count(F.lit(1)).alias("Patients"), F.sum("Doses").cast("long").alias("Doses")
    )


def patient_immunisation_history(sources: Sources, as_of) -> DataFrame:
    """Per patient, every administration in date order as an array of structs.

    Repeats are folded while sorting and expanded only inside each patient's
    final array, so the sort runs over distinct entries.
    """
    ev = (
        course_event_counts(sources, as_of)
        .where(F.col("EventType") == ADMINISTRATION)
        .groupBy("LDSBusinessId", "EventDate", "VaccineName", "DoseNumber", "CodeUsed", "IncorrectVaccine")
        .agg(F.sum("Events").alias("N"))
    )
    entry = F.struct(
        F.col("EventDate").isNull().alias("k0"),
        "EventDate", "VaccineName", "DoseNumber", "CodeUsed", "IncorrectVaccine", "N",
    )
    hist = ev.groupBy("LDSBusinessId").agg(F.array_sort(F.collect_list(entry)).alias("E"))

    def item(e):
        return F.struct(*[e[c].alias(c) for c in ("EventDate", "VaccineName", "DoseNumber", "CodeUsed",
                                                  "IncorrectVaccine")])

    return hist.select(
        "LDSBusinessId",
        F.flatten(F.transform("E", lambda e: F.array_repeat(item(e), e["N"].cast("int")))).alias("History"),
    )
