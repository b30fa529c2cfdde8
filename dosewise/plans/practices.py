"""Practices: who is registered where and when, and what that says about coverage and recording."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import as_date, date_lit, month_start, utc_date
from dosewise.functions.labels import STATUS_COMPLETED
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.plans.course import COURSE_KEY, course_statuses
from dosewise.plans.coverage import share
from dosewise.sources.tables import Sources

DEFAULT_MIN_SCORE = 10.0


def _valid(registrations: DataFrame) -> DataFrame:
    """Registrations that cover at least one day."""
    start, end = F.col("RegisteredFrom"), F.col("RegisteredTo")
    return registrations.where(start.isNotNull() & (end.isNull() | (start <= end)))


def practice_on(registrations: DataFrame, day) -> DataFrame:
    """The practice of each patient who is registered on ``day``: that of the latest registration."""
    day = date_lit(day)
    covers = (F.col("RegisteredFrom") <= day) & (F.col("RegisteredTo").isNull() | (F.col("RegisteredTo") >= day))
    return (registrations.where(covers).groupBy("LDSBusinessId")
            .agg(F.max(F.struct("RegisteredFrom", "RegistrationId", "PracticeCode")).alias("Last"))
            .select("LDSBusinessId", F.col("Last.PracticeCode").alias("PracticeCode")))


def last_registered_day(registrations: DataFrame) -> DataFrame:
    """Per patient the last day of any registration; null while one runs."""
    end = F.col("RegisteredTo")
    return _valid(registrations).groupBy("LDSBusinessId").agg(
        F.when(F.count(F.when(end.isNull(), 1)) == 0, F.max(end)).alias("LastDay"))


def registration_timeline(registrations: DataFrame) -> DataFrame:
    """Unbroken stays of each patient with one practice; ``ToDate`` is null while the last one runs.

    On any day the registration that started last counts. The practice can only
    change on a day when some registration starts or has just ended, so these days
    are looked at, with the patient's registrations sorted from the latest start on.
    Registrations with the same days are folded before they are gathered.
    """
    mine = (
        _valid(registrations).groupBy("LDSBusinessId", "RegisteredFrom", "RegisteredTo")
        .agg(F.max(F.struct("RegistrationId", "PracticeCode")).alias("Last"))
        .groupBy("LDSBusinessId")
        .agg(F.sort_array(F.collect_list(F.struct("RegisteredFrom", "Last", "RegisteredTo")), asc=False).alias("Mine"))
    )
    days = F.array_sort(F.array_distinct(F.filter(
        F.concat("Mine.RegisteredFrom", F.transform("Mine.RegisteredTo", lambda d: F.date_add(d, 1))), lambda d: d.isNotNull())))
    practice = lambda day: F.get(F.filter("Mine", lambda r: (r["RegisteredFrom"] <= day) & (
        r["RegisteredTo"].isNull() | (r["RegisteredTo"] >= day))), F.lit(0))["Last"]["PracticeCode"]
    changes = F.filter("States", lambda s, i: ~s["PracticeCode"].eqNullSafe(F.get("States", i - 1)["PracticeCode"]))
    stays = F.transform("Changes", lambda s, i: F.struct(
        s["Day"].alias("FromDate"), F.date_sub(F.get("Changes", i + 1)["Day"], 1).alias("ToDate"),
        s["PracticeCode"].alias("PracticeCode")))
    return (
        mine.select("LDSBusinessId", F.transform(days, lambda d: F.struct(d.alias("Day"), practice(d).alias("PracticeCode"))).alias("States"))
        .select("LDSBusinessId", changes.alias("Changes"))
        .select("LDSBusinessId", F.inline(stays))
        .where(F.col("PracticeCode").isNotNull())
    )


def practice_coverage(sources: Sources, registrations: DataFrame, as_of) -> DataFrame:
    """Reached and completed patients per practice and course; patients without a practice have a null code."""
    done = F.max((F.col("VaccinationStatus") == STATUS_COMPLETED).cast("long"))
    patients = course_statuses(sources, as_of).groupBy(*COURSE_KEY).agg(done.alias("Done"))
    return (
        patients.join(practice_on(registrations, as_of), "LDSBusinessId", "left")
        .groupBy("PracticeCode", "VaccineName")
        .agg(F.count(F.lit(1)).alias("Reached"), F.sum("Done").alias("Completed"))
        .withColumn("Coverage", share("Completed", "Reached"))
    )


def monthly_recording(observations: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per practice and month: patients registered on its first day, and those of them with a record made in it.

    ``Weight`` is how many practices of that size had such patients on average.
    Records are folded to one row per patient and month before they meet a practice,
    and registered patients are counted by their first and last months alone. The
    first and last month of all records are read when the plan is built.
    """
    stays = registration_timeline(registrations)
    recorded = observations.where(F.col("RecordedAt").isNotNull()).select("LDSBusinessId", month_start(utc_date("RecordedAt")).alias("Month")).distinct()
    span = observations.agg(*[month_start(utc_date(f("RecordedAt"))) for f in (F.min, F.max)]).first()
    first, last = [F.lit(day).cast("date") for day in span]
    active = (recorded.join(stays, "LDSBusinessId")
              .where((F.col("FromDate") <= F.col("Month")) & (F.col("ToDate").isNull() | (F.col("ToDate") >= F.col("Month"))))
              .groupBy("PracticeCode", "Month").agg(F.count(F.lit(1)).alias("Active")))

    # The first first-of-month date on or after a day.
    from_day = lambda day: F.add_months(F.trunc(F.date_sub(day, 1), "month"), 1)
    starts = F.greatest(from_day(F.col("FromDate")), first)
    stops = F.coalesce(from_day(F.date_add("ToDate", 1)), F.add_months(last, 1))
    changes = (stays.select("PracticeCode", starts.alias("Start"), stops.alias("Stop"))
               .where((F.col("Start") < F.col("Stop")) & (F.col("Start") <= last))
               .select("PracticeCode", F.inline(F.array(F.struct(F.col("Start").alias("Month"), F.lit(1).alias("Change")),
                                                        F.struct(F.col("Stop").alias("Month"), F.lit(-1).alias("Change")))))
               .groupBy("PracticeCode", "Month").agg(F.sum("Change").alias("Change")))
    so_far = Window.partitionBy("PracticeCode").orderBy("Month")
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month")))
    grid = changes.select("PracticeCode").distinct().select("PracticeCode", months.alias("Month"))
    counts = (grid.join(changes, ["PracticeCode", "Month"], "left").join(active, ["PracticeCode", "Month"], "left")
              .select("PracticeCode", "Month", F.coalesce(F.sum("Change").over(so_far), F.lit(0)).alias("Listed"),
                      F.coalesce("Active", F.lit(0)).alias("Active")))
    usual = counts.groupBy("Month").agg(F.sum("Active").alias("AllActive"), F.sum("Listed").alias("AllListed"))
    rate = F.when(F.col("AllListed") > 0, F.col("Listed") * F.col("AllActive") / F.col("AllListed")).otherwise(F.lit(0.0))
    return counts.join(bounded_broadcast(usual), "Month").select("PracticeCode", "Month", "Listed", "Active", rate.alias("Weight"))


def outages(active: np.ndarray, weight: np.ndarray, min_score: float) -> list[tuple[int, int, int, float, float]]:
    """Runs of months with far fewer active patients than expected: (first, last, recorded, expected, score).

    Every run is scored by how much likelier its count is under a rate of its own
    than under the practice's usual one. The highest scores are taken first, and
    runs that overlap one of them are left out.
    """
    total, weighed = active.sum(), weight.sum()
    if not total or not weighed:
        return []
    n = len(active)
    sums = lambda x: (lambda c: c[None, 1:] - c[:-1, None])(np.concatenate([[0], np.cumsum(x)]))
    recorded, expected = sums(active), sums(weight) * total / weighed
    first, last = np.nonzero(np.triu(np.ones((n, n), bool)) & (weight > 0)[:, None] & (weight > 0)[None, :]
                             & (recorded < expected / 2))
    r, e = recorded[first, last].astype(float), expected[first, last]
    part = lambda a, b: np.where(a > 0, a * np.log(np.where(a > 0, a, 1) / np.where(a > 0, b, 1)), 0)
    score = part(r, e) + part(total - r, total - e)
    order = np.lexsort((first - last, first, -score))
    order = order[score[order] >= min_score]
    taken = []
    while len(order):
        k = order[0]
        taken.append((int(first[k]), int(last[k]), int(r[k]), float(e[k]), float(score[k])))
        order = order[(first[order] > last[k]) | (last[order] < first[k])]
    return taken


def recording_outages(observations: DataFrame, registrations: DataFrame, min_score: float = DEFAULT_MIN_SCORE) -> DataFrame:
    """Periods in which few records of a practice's patients were made, compared with its usual share."""
    def find(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("Month")
        found = outages(months["Active"].to_numpy(), months["Weight"].to_numpy(), min_score)
        day = months["Month"].to_numpy()
        return pd.DataFrame([(months["PracticeCode"].iloc[0], day[a], day[b], r, e, s) for a, b, r, e, s in found],
                            columns=["PracticeCode", "FromMonth", "ToMonth", "Recorded", "Expected", "Score"])

    # One group holds the months of one practice: a few hundred rows.
    return monthly_recording(observations, registrations).groupBy("PracticeCode").applyInPandas(
        find, "PracticeCode string, FromMonth date, ToMonth date, Recorded long, Expected double, Score double")
