"""When each missing dose can be given at the earliest.

A missing dose waits for the patient's age, for the end of a lockout and for the
doses whose next-dose link names it. The schedule is small, so its doses are put
into an order in which every dose follows those it waits for, and travel as one
constant. Each patient's dates are then worked out in a single pass over that
constant, on one row per patient: there is no join and no shuffle per link.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions.dates import as_date, date_lit
from dosewise.functions.labels import CONTRAINDICATED, DECLINED
from dosewise.plans.cohort import cohort_counts
from dosewise.plans.course import classified_course_events
from dosewise.plans.events import is_correct_administration
from dosewise.sources.tables import Sources, check_schedule

# More dose rows than this are refused, since each patient is held against all of them.
MAX_DOSES = 2_000
# The change that is looked at when no revised schedule is given.
REVISED_DOSE, REVISED_AGE_DAYS = 15, 540


@dataclass(frozen=True)
class Dose:
    """A dose row: its place in its course, and the positions of the doses it waits for."""

    id: int
    course: str
    number: str
    place: int
    from_days: int
    max_age_days: int
    interval_days: int
    after: tuple[int, ...]


def ordered_doses(schedule: DataFrame) -> list[Dose]:
    """The doses of a schedule, each behind all doses it waits for.

    A dose has at most one next dose. Taking away doses that none of the others
    leads to, one after another, leaves exactly those on cycles, whose links count
    as none.
    """
    rows = schedule.select(
        "VaccineID", "VaccineName", "DoseNumber", "EligibleAgeFromDays", "MaximumAgeDays", "MinimumIntervalDays",
        "NextDoseVaccineID").limit(MAX_DOSES + 1).collect()
    if len(rows) > MAX_DOSES:
        raise ValueError(f"the schedule has more than {MAX_DOSES} doses")
    rows.sort(key=lambda r: (r.EligibleAgeFromDays, r.VaccineID))
    of_id = {r.VaccineID: r for r in rows}
    leading = {i: [r.VaccineID for r in rows if r.NextDoseVaccineID == i] for i in of_id}
    waiting = {i: len(before) for i, before in leading.items()}
    order = [i for i in of_id if not waiting[i]]
    for i in order:
        following = of_id[i].NextDoseVaccineID
        if following in of_id:
            waiting[following] -= 1
            if not waiting[following]:
                order.append(following)
    free = set(order)
    order += [i for i in of_id if i not in free]
    position = {i: at for at, i in enumerate(order)}
    courses: dict[str, list[int]] = {}
    for r in rows:
        courses.setdefault(r.VaccineName, []).append(r.VaccineID)
    return [
        Dose(i, r.VaccineName, r.DoseNumber, courses[r.VaccineName].index(i), r.EligibleAgeFromDays, r.MaximumAgeDays,
             r.MinimumIntervalDays or 0, tuple(position[p] for p in leading[i] if p in free))
        for i in order for r in [of_id[i]]
    ]


def _constant(schedules: list[list[Dose]]) -> Column:
    """All doses of all schedules as one array; positions count within the whole array."""
    out, start = [], 0
    for number, doses in enumerate(schedules):
        out += [F.struct(
            F.lit(number).alias("Schedule"), F.lit(d.id).alias("VaccineID"), F.lit(d.course).alias("VaccineName"),
            F.lit(d.number).alias("DoseNumber"), F.lit(_course_key(number, d.course)).alias("Course"), F.lit(d.place).alias("Place"),
            F.lit(d.from_days).alias("FromDays"), F.lit(d.max_age_days).alias("MaxAgeDays"),
            F.lit(d.interval_days).alias("IntervalDays"),
            F.array(*[F.lit(start + p) for p in d.after]).cast("array<int>").alias("After")) for d in doses]
        start += len(doses)
    return F.array(*out).cast(
        "array<struct<Schedule:int,VaccineID:int,VaccineName:string,DoseNumber:string,Course:string,Place:int,"
        "FromDays:int,MaxAgeDays:int,IntervalDays:int,After:array<int>>>")


def _course_key(schedule: int, course: str) -> str:
    return f"{schedule} {course}"


def earliest_dates(sources: Sources, as_of, schedules: list[DataFrame]) -> DataFrame:
    """Missing doses that can still be given, under each of several schedules.

    ``Schedule`` is the schedule's position in the list. The observations are read
    once: the courses of all schedules are matched together.
    """
    as_of = as_date(as_of)
    both = [s.withColumn("VaccineName", F.concat(F.lit(_course_key(i, "")), "VaccineName")) for i, s in enumerate(schedules)]
    merged = both[0]
    for more in both[1:]:
        merged = merged.unionByName(more)
    day = F.col("EventDate")
    courses = (
        classified_course_events(replace(sources, schedule=merged), as_of)
        .groupBy("LDSBusinessId", "VaccineName")
        .agg(F.array_sort(F.collect_set(F.when(is_correct_administration() & (day <= date_lit(as_of)), day))).alias("Given"),
             F.max("EligibleAgainDate").alias("Again"),
             F.max(F.col("EventType").isin(DECLINED, CONTRAINDICATED)).alias("Refused"))
        .groupBy("LDSBusinessId")
        .agg(F.map_from_entries(F.collect_list(F.struct("VaccineName", F.struct("Given", "Again", "Refused")))).alias("Courses"))
    )
    born = cohort_counts(sources.patients, as_of).groupBy("LDSBusinessId").agg(F.max("DateOfBirth").alias("DateOfBirth"))

    course = lambda dose: F.element_at("Courses", dose["Course"])
    given = lambda dose: F.get(course(dose)["Given"], dose["Place"])

    def next_date(done: Column, dose: Column) -> Column:
        waits = F.array_max(F.transform(dose["After"], lambda p: F.date_add(F.get(done, p), dose["IntervalDays"])))
        earliest = F.greatest(date_lit(as_of), F.date_add("DateOfBirth", dose["FromDays"]), course(dose)["Again"], waits)
        possible = ~F.coalesce(course(dose)["Refused"], F.lit(False)) & (earliest <= F.date_add("DateOfBirth", dose["MaxAgeDays"]))
        return F.concat(done, F.array(F.coalesce(given(dose), F.when(possible, earliest))))

    doses = _constant([ordered_doses(s) for s in schedules])
    missing = F.filter(
        F.transform(doses, lambda dose, i: F.struct(
            dose["Schedule"].alias("Schedule"), dose["VaccineID"].alias("VaccineID"), dose["VaccineName"].alias("VaccineName"),
            dose["DoseNumber"].alias("DoseNumber"), F.when(given(dose).isNull(), F.get("Dates", i)).alias("EarliestDate"))),
        lambda dose: dose["EarliestDate"].isNotNull())
    return (
        born.join(courses, "LDSBusinessId", "left")
        .withColumn("Dates", F.aggregate(doses, F.array().cast("array<date>"), next_date))
        .select("LDSBusinessId", F.inline(missing))
    )


def catch_up_schedule(sources: Sources, as_of) -> DataFrame:
    """Every missing dose that a cohort patient can still have, with the first day on which it can be given."""
    return earliest_dates(sources, as_of, [sources.schedule]).drop("Schedule")


def revised_schedule(schedule: DataFrame, vaccine_id: int = REVISED_DOSE, from_days: int = REVISED_AGE_DAYS) -> DataFrame:
    """The schedule with another starting age for one dose."""
    return schedule.withColumn("EligibleAgeFromDays", F.when(F.col("VaccineID") == vaccine_id, F.lit(from_days))
                               .otherwise(F.col("EligibleAgeFromDays")))


def schedule_change_impact(sources: Sources, as_of, revised: DataFrame) -> DataFrame:
    """Patients and doses whose earliest date differs between the present and a ``revised`` schedule."""
    check_schedule(revised)
    date = lambda number: F.max(F.when(F.col("Schedule") == number, F.col("EarliestDate")))
    return (
        earliest_dates(sources, as_of, [sources.schedule, revised.select(*sources.schedule.columns)])
        .groupBy("LDSBusinessId", "VaccineID")
        .agg(date(0).alias("DateBefore"), date(1).alias("DateAfter"))
        .where(~F.col("DateBefore").eqNullSafe(F.col("DateAfter")))
    )
