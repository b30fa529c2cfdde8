"""Boundary cases on small hand-made inputs (see builders.py; all invented)."""

import datetime as dt

from builders import AS_OF, D, born_days_before, sources
from dosewise.plans.course import course_events, course_status_report
from dosewise.plans.eligibility import eligible_vaccinations
from dosewise.plans.events import vaccine_events
from dosewise.plans.status import vaccination_status_report


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cohort_age_and_flag_bounds(spark):
    pats = [("A55", born_days_before(55), 0), ("A56", born_days_before(56), 0),
            ("A9124", born_days_before(9124), 0), ("A9125", born_days_before(9125), 0),
            ("NULLDOB", None, 0), ("NULLFLAG", born_days_before(100), None), ("DEL", born_days_before(100), 1),
            ("FUTURE", AS_OF + dt.timedelta(days=10), 0)]
    src = sources(spark, pats, [])
    grid = eligible_vaccinations(src, AS_OF)
    got = rows(grid, "LDSBusinessId", "VaccineID", "CurrentlyEligible")
    assert ("A56", 1, "Yes") in got
    assert not [g for g in got if g[0] in ("A55", "A9125", "NULLDOB", "NULLFLAG", "DEL", "FUTURE")]
    assert ("A9124", 3, "No") in got  # past the annual course's maximum age


def test_one_injection_is_an_event_for_every_dose_row_and_lookup_row(spark):
    src = sources(spark, [("P", born_days_before(200), 0)],
                  [("P", "IC_ADM", D("2024-08-01"), 0), ("P", "FL_ADM", D("2024-09-01"), 0),
                   ("P", "IC_ADM", D("2024-08-02"), 1), ("P", "IC_ADM", D("2024-08-03"), None),
                   ("p", "IC_ADM", D("2024-08-04"), 0), ("P", "ic_adm", D("2024-08-05"), 0)])
    ev = vaccine_events(src, AS_OF)
    got = rows(ev, "VaccineID", "EventType", "CodeUsed")
    # IC_ADM matches dose rows 1 and 2; FL_ADM is listed twice in the lookup.
    assert got == [(1, "Administration", "IC_ADM"), (2, "Administration", "IC_ADM"),
                   (3, "Administration", "FL_ADM"), (3, "Administration", "FL_ADM")]


def test_wrong_product_lockout_only_for_exact_tokens_and_clamps_to_month_end(spark):
    src = sources(spark, [("P", D("2024-02-01"), 0)], [("P", "IC_DRUG", D("2024-02-29"), 0)])
    ev = vaccine_events(src, AS_OF)
    got = rows(ev, "VaccineID", "IncorrectVaccine", "EligibleAgainDate", "IncompleteReason")
    # Row 1 lists IC_DRUG; row 2 lists " IC_DRUG" (leading space), which does not match.
    assert got == [(1, "Yes", D("2025-02-28"), "reason A"), (2, "No", None, None)]
    grid = rows(eligible_vaccinations(src, AS_OF), "VaccineID", "CurrentlyEligible", "EligibleAgainDate")
    assert grid == [(1, "No", D("2025-02-28")), (2, "Yes", None)]


def test_out_of_schedule_only_for_late_administered_code(spark):
    src = sources(spark, [("P", D("2023-01-01"), 0)],
                  [("P", "IC_ADM", D("2024-01-01"), 0), ("P", "IC_ADM", D("2024-01-02"), 0),
                   ("P", "IC_DRUG", D("2024-01-02"), 0), ("P", "IC_ADM", None, 0)])
    ev = vaccine_events(src, AS_OF).where("VaccineID = 2")
    got = sorted(((r["CodeUsed"], r["EventDate"], r["OutOfSchedule"]) for r in ev.collect()), key=str)
    # Born 2023-01-01: 2024-01-02 is day 366, past the maximum of 365; the drug
    # code and the undated record are never out of schedule.
    assert got == sorted([("IC_ADM", D("2024-01-01"), "No"), ("IC_ADM", D("2024-01-02"), "Yes"),
                          ("IC_ADM", None, "No"), ("IC_DRUG", D("2024-01-02"), "No")], key=str)


def test_status_ladder_and_repetition(spark):
    src = sources(spark, [("D", born_days_before(200), 0), ("N", born_days_before(200), 0),
                          ("N", born_days_before(200), 0)],
                  [("D", "IC_DEC", None, 0), ("D", "IC_ADM", D("2024-08-01"), 0),
                   ("D", "IC_DRUG", D("2024-08-01"), 0)])
    rep = vaccination_status_report(src, AS_OF)
    d_rows = rows(rep.where("LDSBusinessId = 'D'"), "VaccinationStatus", "CodeUsed", "DateVaccinated")
    # The decline outranks the doses, but the code shown is the dose code (greatest on the last date).
    assert d_rows == [("Declined", "IC_DRUG", D("2024-08-01"))] * 4
    n_rows = rows(rep.where("LDSBusinessId = 'N'"), "VaccineName", "VaccinationStatus", "OutOfSchedule")
    # Repeated cohort rows repeat; no doses at all gives one "Eligible and Due" row each.
    assert n_rows == [("Infant Combo", "Eligible and Due", "No")] * 4
    keys = [(r["LDSBusinessId"], r["VaccineName"]) for r in rep.collect()]
    assert keys == sorted(keys)


def test_missed_then_completed_counts(spark):
    src = sources(spark, [("M", born_days_before(300), 0)], [("M", "IC_ADM", D("2024-06-01"), 0)])
    rep = rows(vaccination_status_report(src, AS_OF), "VaccineName", "VaccinationStatus")
    # Dose row 1 needs one dose, row 2 needs two.
    assert rep == [("Infant Combo", "Completed"), ("Infant Combo", "Missed")]


def test_course_numbering_and_extras(spark):
    src = sources(spark, [("C", D("2024-01-01"), 0)],
                  [("C", "IC_ADM", D("2024-03-01"), 0), ("C", "IC_ADM", D("2024-04-15"), 0),
                   ("C", "IC_ADM", D("2024-06-01"), 0), ("C", "IC_ADM", None, 0), ("C", "IC_DEC", None, 0)])
    ev = course_events(src, AS_OF)
    got = sorted(((r["EventDate"], r["DoseNumber"]) for r in ev.where("EventType = 'Administration'").collect()),
                 key=str)
    # Third and undated administrations are extras and take the last dose label.
    assert got == sorted([(D("2024-03-01"), "1"), (D("2024-04-15"), "2"), (D("2024-06-01"), "2"), (None, "2")],
                         key=str)
    dec = rows(ev.where("EventType = 'Declined'"), "DoseNumber", "VaccineID")
    assert dec == [("1", 1)]
    rep = rows(course_status_report(src, AS_OF), "VaccineName", "VaccinationStatus")
    assert rep == [("Infant Combo", "Declined")]


def test_course_wrong_product_within_course_age_only(spark):
    src = sources(spark, [("W", D("2023-06-01"), 0)],
                  [("W", "OLD_ADM", D("2024-01-01"), 0), ("W", "OLD_ADM", D("2024-12-01"), 0)])
    ev = rows(course_events(src, AS_OF), "EventDate", "IncorrectVaccine", "EligibleAgainDate")
    # Age 214 is inside the course's range (<= 365); age 549 is not, and OLD_ADM
    # is no role code of the course, so the later record is no course event.
    assert ev == [(D("2024-01-01"), "Yes", D("2025-01-01"))]
