"""Registrations, recording gaps and status history against day-by-day and run-by-run computations."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import D, born_days_before, sources
from compare import bag, data_dir
from dosewise import jobs
from dosewise.plans.course import course_status_counts
from dosewise.plans.history import course_status_history, known_by
from dosewise.plans.practices import monthly_recording, outages, practice_on, recording_outages, registration_timeline
from dosewise.sources import schemas
from dosewise.sources.tables import load_sources, read_registrations


def test_practice_on_any_day(spark):
    rng = random.Random(4)
    day = lambda: D("2020-01-01") + dt.timedelta(days=rng.randrange(40))
    rows = [(i, f"P{rng.randrange(12)}", f"PR{rng.randrange(4)}", day() if rng.random() > 0.1 else None,
             day() if rng.random() > 0.3 else None) for i in range(150)]  # made up; some end before they start
    regs = spark.createDataFrame(rows + rows[:40], schemas.REGISTRATIONS)
    stays = registration_timeline(regs).collect()
    for n in range(-2, 45, 3):
        on = D("2020-01-01") + dt.timedelta(days=n)
        mine = sorted((r.LDSBusinessId, r.PracticeCode) for r in stays if r.FromDate <= on and (r.ToDate is None or r.ToDate >= on))
        assert mine == sorted(map(tuple, practice_on(regs, on).collect()))
        covering = {}
        for i, patient, practice, start, end in rows:
            if start and start <= on and (end is None or end >= on):
                covering.setdefault(patient, []).append((start, i, practice))
        assert mine == sorted((p, max(own)[2]) for p, own in covering.items())
    for a, b in zip(stays, stays[1:]):
        if a.LDSBusinessId == b.LDSBusinessId and a.ToDate + dt.timedelta(days=1) == b.FromDate:
            assert a.PracticeCode != b.PracticeCode


def test_practices_add_up_to_all_patients(spark):
    folder = data_dir("sf0.01")
    split = jobs.practice_coverage(spark, folder).groupBy("VaccineName").agg(F.sum("Reached"), F.sum("Completed"))
    assert bag(split.collect()) == bag(jobs.coverage_by_course(spark, folder).drop("Coverage").collect())


def runs(active, weight, least):
    """Scores every run on its own and takes the best ones in turn."""
    p, v = sum(active), sum(weight)
    found = []
    part = lambda a, b: a * math.log(a / b) if a else 0
    for i in range(len(active)):
        for j in range(i, len(active)):
            r, e = sum(active[i:j + 1]), sum(weight[i:j + 1]) * p / v if v else 0
            if weight[i] > 0 and weight[j] > 0 and r < e / 2:
                found.append((-(part(r, e) + part(p - r, p - e)), i, i - j, j, r))
    taken = []
    for score, i, _, j, r in sorted(found):
        if -score >= least and all(j < a or i > b for a, b, _ in taken):
            taken.append((i, j, r))
    return taken


def test_outages_are_the_best_scored_runs():
    rng = np.random.default_rng(3)
    for _ in range(60):
        weight = rng.integers(0, 4, 24) * 3.0
        active = rng.poisson(weight) * (rng.random(24) > 0.4)
        assert [x[:3] for x in outages(active, weight, 1.0)] == runs(active.tolist(), weight.tolist(), 1.0)


def test_planted_outage_is_found(spark):
    # Three made-up practices with a record per patient and month; one sends none for five months.
    months = [dt.datetime(2020 + m // 12, m % 12 + 1, 15, tzinfo=dt.timezone.utc) for m in range(36)]
    seen = [(i * 100 + m, f"P{i}", "1", None, 0, at) for i in range(30) for m, at in enumerate(months) if i >= 10 or not 12 <= m < 17]
    regs = [(i, f"P{i}", f"PR{i // 10}", D("2019-05-01"), None) for i in range(30)]
    obs, regs = spark.createDataFrame(seen + seen[:50], schemas.OBSERVATIONS), spark.createDataFrame(regs, schemas.REGISTRATIONS)
    got = recording_outages(obs, regs).collect()
    assert [(r.PracticeCode, r.FromMonth, r.ToMonth, r.Recorded) for r in got] == [("PR0", D("2021-01-01"), D("2021-05-01"), 0)]
    listed = monthly_recording(obs, regs).collect()
    assert len(listed) == 3 * 36 and {r.Listed for r in listed} == {10}
    assert recording_outages(obs.limit(0), regs).count() == recording_outages(obs, regs.limit(0)).count() == 0


def test_listed_and_active_patients_of_each_month(spark):
    folder = data_dir("sf0.001")
    obs, regs = load_sources(spark, folder).observations, read_registrations(spark, f"{folder}/registrations.parquet")
    got = monthly_recording(obs, regs).where("Listed > 0 OR Active > 0").collect()
    seen = {(r.LDSBusinessId, r.m) for r in obs.selectExpr("LDSBusinessId", "date_format(RecordedAt, 'yyyy-MM') AS m").distinct().collect()}
    for month in (D("2005-03-01"), D("2019-11-01"), D("2024-06-01")):
        mine = practice_on(regs, month).collect()
        want = {}
        for r in mine:
            n = want.setdefault(r.PracticeCode, [0, 0])
            n[0] += 1
            n[1] += (r.LDSBusinessId, month.strftime("%Y-%m")) in seen
        assert {r.PracticeCode: [r.Listed, r.Active] for r in got if r.Month == month} == want


def test_history_agrees_with_reports_of_past_days(spark):
    src, as_of = load_sources(spark, data_dir("sf0.01")), jobs.DEFAULT_AS_OF
    periods = course_status_history(src, as_of).collect()
    # The cohort of the last day, as the reports of earlier days would also hold patients who have since grown out of it.
    from dataclasses import replace
    same = replace(src, patients=src.patients.where(F.col("DateOfBirth") > F.lit(as_of - dt.timedelta(days=9125))))
    for day in (D("2001-02-03"), D("2009-10-11"), D("2018-05-29"), D("2024-12-31"), as_of):
        report = course_status_counts(known_by(same, day), day).select("LDSBusinessId", "VaccineName", "VaccinationStatus").distinct()
        on_day = [(r.LDSBusinessId, r.VaccineName, r.VaccinationStatus) for r in periods
                  if r.FromDate <= day and (r.ToDate is None or r.ToDate >= day)]
        assert bag(on_day) == bag(report.collect()) and on_day


def test_history_of_a_late_record(spark):
    src = sources(spark, [("A", born_days_before(400), 0)], [("A", "IC_DEC", D("2024-03-01"), 0)])
    late = src.with_observations(src.observations.withColumn("RecordedAt", F.lit(dt.datetime(2024, 6, 1, 23, 59, tzinfo=dt.timezone.utc))))
    got = [tuple(r)[2:] for r in course_status_history(late, D("2025-01-01")).collect()]
    opens = born_days_before(400 - 56)
    assert got == [(opens, D("2024-05-31"), "Eligible and Due"), (D("2024-06-01"), None, "Declined")]
