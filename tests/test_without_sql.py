"""Queries with no exact SQL statement, checked against brute force or their bounds."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import bag, data_dir
from dosewise import jobs
from dosewise.plans.course import course_status_counts
from dosewise.plans.coverage import coverage_by_course
from dosewise.plans.history import known_by
from dosewise.sources.tables import load_sources


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    exact = {r["VaccineID"]: r for r in jobs.age_at_dose_histogram(spark, folder).groupBy("VaccineID").agg(
        F.collect_list(F.struct("AgeWeek", "Doses"))).collect()}
    ages = {}
    src = load_sources(spark, folder)
    from dosewise.plans.timing import age_histogram_days
    for r in age_histogram_days(src, jobs.DEFAULT_AS_OF).collect():
        ages.setdefault(r["VaccineID"], []).extend([r["Age"]] * r["N"])
    approx = {r["VaccineID"]: r for r in jobs.approx_age_at_dose_quantiles(spark, folder).collect()}
    assert set(approx) == set(ages) == set(exact)
    for vid, vals in ages.items():
        vals.sort()
        n = len(vals)
        assert approx[vid]["Doses"] == n
        for col, q in (("Q50", 0.5), ("Q90", 0.9), ("Q99", 0.99)):
            target = max(1, -(-int(q * 100) * n // 100))
            v = approx[vid][col]
            lo = sum(1 for a in vals if a < v) + 1
            hi = sum(1 for a in vals if a <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, folder):
    src = load_sources(spark, folder)
    from dosewise.plans.course import course_event_counts
    from dosewise.plans.events import is_correct_administration
    ev = course_event_counts(src, jobs.DEFAULT_AS_OF).where(is_correct_administration() & F.col("EventDate").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in ev.groupBy("VaccineName", F.year("EventDate")).agg(
        F.countDistinct("LDSBusinessId")).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_vaccinated_patients(spark, folder).collect()}
    assert set(exact) == set(approx)
    good = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.05 * exact[k])
    assert good >= 0.95 * len(exact)


def test_approx_top_codes_bounds(spark, folder):
    obs = load_sources(spark, folder).observations.where("IsDeleted = 0 AND CoreConceptId IS NOT NULL")
    n = obs.count()
    exact = {r[0]: r[1] for r in obs.groupBy("CoreConceptId").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_codes(spark, folder).collect()}
    for code, c in exact.items():
        if c > 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.005 * n


def test_sample_status_audit(spark, folder):
    report = jobs.course_status_report(spark, folder)
    sizes = Counter(r["VaccinationStatus"] for r in report.collect())
    a = jobs.sample_status_audit(spark, folder, k=30, seed=5)
    got = Counter(r["VaccinationStatus"] for r in a.collect())
    assert got == Counter({s: min(30, n) for s, n in sizes.items()})
    assert not (Counter(bag(a.collect())) - Counter(bag(report.collect())))
    assert bag(a.collect()) == bag(jobs.sample_status_audit(spark, folder, k=30, seed=5).collect())


def test_status_changes_against_two_reports(spark, folder):
    src = load_sources(spark, folder)
    d0, d1 = dt.date(2024, 1, 1), dt.date(2025, 1, 1)

    def sets(d):
        out = {}
        for r in course_status_counts(known_by(src, d), d).collect():
            out.setdefault((r["LDSBusinessId"], r["VaccineName"]), set()).add(r["VaccinationStatus"])
        return out

    before, after = sets(d0), sets(d1)
    expected = set()
    for k in set(before) | set(after):
        b, a = before.get(k), after.get(k)
        if b != a:
            expected.add((*k, max(b) if b else None, max(a) if a else None))
    got = {tuple(r) for r in jobs.status_changes(spark, folder, d0, d1).collect()}
    assert got == expected and got


def test_monthly_series_against_separate_runs(spark, folder):
    src = load_sources(spark, folder)
    months = [dt.date(2024, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 1, 1)]
    got = bag(jobs.monthly_coverage_series(spark, folder, months[0], months[-1])
              .where(F.col("AsOf").isin(months)).collect())
    expected = []
    for m in months:
        for r in coverage_by_course(known_by(src, m), m).collect():
            expected.append((m, *r))
    assert got == bag(expected)


def test_missed_dose_propensity_scores_due_doses(spark, folder):
    due = jobs.due_now_list(spark, folder)
    scores = jobs.missed_dose_propensity(spark, folder)
    assert scores.count() == due.count()
    rows = scores.collect()
    assert all(0.0 <= r["Score"] <= 1.0 for r in rows)
    # Patients whose closed windows all lapsed score at least the dose's average.
    for r in rows:
        if r["ClosedWindows"] and r["LapsedWindows"] == r["ClosedWindows"]:
            assert r["Score"] >= r["DoseLapseRate"] - 1e-9


def test_schedule_load_fails_on_repeated_id(spark, folder):
    from builders import schedule_rows, sources
    from dosewise.sources.schedule import load_schedule

    rows = schedule_rows()
    rows.append(dict(rows[0]))  # a repeated VaccineID, made up for the test
    src = sources(spark, [], [], schedule=rows)
    with pytest.raises(ValueError, match="repeated"):
        load_schedule(src.schedule)
    ok = load_schedule(sources(spark, [], []).schedule).collect()
    assert [r["IncompatibleCodes"] for r in sorted(ok, key=lambda r: r["VaccineID"])] == [
        ["OLD_ADM", "IC_DRUG"], ["OLD_ADM", " IC_DRUG"], []]


def test_register_views_exposes_three_views(spark, folder):
    report = jobs.register_views(spark, folder)
    assert report.count() == spark.table("VaccinationStatusReport").count()
    assert spark.table("VaccineEvents").count() > 0 and spark.table("EligibleVaccinations").count() > 0


def test_core_jobs_register_their_views(spark, folder):
    for job, view in ((jobs.vaccine_events, "VaccineEvents"), (jobs.eligible_vaccinations, "EligibleVaccinations"),
                      (jobs.vaccination_status_report, "VaccinationStatusReport")):
        spark.catalog.dropTempView(view)
        result = job(spark, folder)
        assert spark.table(view).count() == result.count() > 0
