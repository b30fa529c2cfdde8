"""Timing, coverage and call-list results worked out by hand for a few made-up patients."""

import pytest

from builders import AS_OF, D, born_days_before, sources
from dosewise.plans import coverage, due, timing


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def doses(spark):
    """An infant with two records on one day and a third a fortnight later; a child with a flu dose coded twice."""
    return sources(spark, [("A", D("2023-11-01"), 0), ("B", D("2015-01-01"), 0)], [
        ("A", "IC_ADM", D("2024-01-15"), 0), ("A", "IC_ADM", D("2024-01-01"), 0), ("A", "IC_ADM", D("2024-01-01"), 0),
        ("B", "FL_ADM", D("2024-10-01"), 0), ("B", "FL_DRUG", D("2024-10-01"), 0)],
        codes=["IC_ADM", "FL_ADM", "FL_DRUG"])


def test_intervals(doses):
    got = [r for r in rows(timing.dose_intervals(doses, AS_OF)) if r[0] == "A"]
    assert got == [("A", "Infant Combo", D("2024-01-01"), D("2024-01-01"), 0),
                   ("A", "Infant Combo", D("2024-01-15"), D("2024-01-01"), 14)]


def test_short_intervals(doses):
    got = [r for r in rows(timing.short_interval_doses(doses, AS_OF)) if r[0] == "A"]
    # Both later records count as the second dose, which asks for 28 days.
    assert got == [("A", "Infant Combo", "2", D("2024-01-01"), 0, 28), ("A", "Infant Combo", "2", D("2024-01-15"), 14, 28)]


def test_episodes(doses):
    got = [r for r in rows(timing.dose_episodes(doses, AS_OF, gap_days=13)) if r[0] == "A"]
    assert got == [("A", "Infant Combo", 1, D("2024-01-01"), D("2024-01-01"), 2),
                   ("A", "Infant Combo", 2, D("2024-01-15"), D("2024-01-15"), 1)]
    assert len([r for r in rows(timing.dose_episodes(doses, AS_OF, gap_days=14)) if r[0] == "A"]) == 1


def test_completion(doses):
    assert ("A", "Infant Combo", D("2024-01-01"), 61) in rows(timing.course_completion_dates(doses, AS_OF))


def test_double_records(doses):
    assert rows(timing.double_recorded_doses(doses, AS_OF)) == [("B", 3, D("2024-10-01"), 2)]


def test_milestones(doses):
    # Both are a year old; only the infant has a complete course by then.
    assert rows(coverage.coverage_at_age_milestones(doses, AS_OF, [365])) == [(365, "Infant Combo", 2, 1, 0.5)]


def test_uptake_curve(doses):
    curve = {(r[0], r[1]): tuple(r)[2:] for r in timing.first_dose_uptake_curve(doses, AS_OF).collect()}
    # The first dose was given at 61 days, in the ninth week of age.
    assert curve["Infant Combo", 7] == (2, 0, 0.0) and curve["Infant Combo", 8] == (2, 1, 0.5)


@pytest.fixture(scope="module")
def calls(spark):
    """Two infants without records, one who declined, one given a wrong product."""
    return sources(spark, [("DUE", born_days_before(100), 0), ("LATE", born_days_before(400), 0),
                           ("NO", born_days_before(100), 0), ("WRONG", born_days_before(200), 0)],
                   [("NO", "IC_DEC", D("2024-12-01"), 0), ("WRONG", "IC_DRUG", D("2024-12-01"), 0)])


def test_due_now(calls):
    # Born on 2024-09-23; the window closes at 365 days.
    assert rows(due.due_now_list(calls, AS_OF)) == [
        ("DUE", 1, "Infant Combo", "1", D("2024-11-18"), 265), ("DUE", 2, "Infant Combo", "2", D("2024-12-16"), 265)]


def test_overdue(calls):
    # Born on 2023-11-28, a year of 366 days follows.
    assert rows(due.overdue_doses(calls, AS_OF)) == [
        ("LATE", 1, "Infant Combo", D("2024-11-27")), ("LATE", 2, "Infant Combo", D("2024-11-27"))]


def test_lockouts(calls):
    # The second dose lists the product with a leading space, so it is no wrong product there.
    assert rows(due.current_lockouts(calls, AS_OF)) == [("WRONG", 1, "Infant Combo", D("2025-12-01"), 334)]
