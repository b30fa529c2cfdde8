"""Earliest dates of missing doses against a patient-by-patient computation."""

import datetime as dt
from functools import cache

import pytest

from builders import AS_OF, CODES, D, born_days_before, schedule_rows, sources
from compare import bag, data_dir
from dosewise import jobs
from dosewise.plans.catch_up import catch_up_schedule, schedule_change_impact
from dosewise.plans.course import course_events
from dosewise.plans.cohort import patient_cohort
from dosewise.sources.tables import load_sources


def by_patient(src, as_of):
    """Follows the links of each patient's doses one by one."""
    rules = {r.VaccineID: r for r in src.schedule.collect()}
    order = sorted(rules.values(), key=lambda r: (r.EligibleAgeFromDays, r.VaccineID))

    def on_cycle(i):
        at = rules[i].NextDoseVaccineID
        for _ in rules:
            if at == i:
                return True
            at = rules[at].NextDoseVaccineID if at in rules else None
        return False

    days = lambda n: dt.timedelta(days=n)
    born, events = {}, {}
    for r in patient_cohort(src.patients, as_of).collect():
        born[r.LDSBusinessId] = max(r.DateOfBirth, born.get(r.LDSBusinessId, r.DateOfBirth))
    for e in course_events(src, as_of).collect():
        events.setdefault((e.LDSBusinessId, e.VaccineName), []).append(e)
    out = []
    for patient, birth in born.items():
        @cache
        def date(i):
            """(given, the date that later doses wait for)"""
            rule = rules[i]
            own = events.get((patient, rule.VaccineName), [])
            given = sorted({e.EventDate for e in own if e.EventType == "Administration" and e.IncorrectVaccine == "No"
                            and e.EventDate and e.EventDate <= as_of})
            place = [r.VaccineID for r in order if r.VaccineName == rule.VaccineName].index(i)
            if place < len(given):
                return True, given[place]
            earliest = max([as_of, birth + days(rule.EligibleAgeFromDays), *[e.EligibleAgainDate for e in own if e.EligibleAgainDate],
                            *[date(p)[1] + days(rule.MinimumIntervalDays or 0) for p, r in rules.items()
                              if r.NextDoseVaccineID == i and not on_cycle(p) and date(p)[1]]])
            refused = any(e.EventType in ("Declined", "Contraindicated") for e in own)
            return False, None if refused or earliest > birth + days(rule.MaximumAgeDays) else earliest

        out += [(patient, i, r.VaccineName, r.DoseNumber, date(i)[1]) for i, r in rules.items() if not date(i)[0] and date(i)[1]]
    return out


def test_dates_of_all_patients(spark):
    src = load_sources(spark, data_dir("sf0.01"))
    got = catch_up_schedule(src, jobs.DEFAULT_AS_OF).collect()
    assert got and bag(got) == bag(by_patient(src, jobs.DEFAULT_AS_OF))


@pytest.fixture()
def made_up(spark):
    """A schedule with a link between courses, a cycle and a link to itself; patients with a lockout and refusals."""
    first, second, flu = schedule_rows()
    dose = lambda i, **change: {**flu, "VaccineID": i, "VaccineName": f"Course {i}", "NextDoseVaccineID": None,
                                **{c: f"C{i}_{c[:3]}" for c in ("AdministeredClusterID", "DrugClusterID", "DeclinedClusterID",
                                                                "ContraindicatedClusterID")}, "EligibleAgeFromDays": 0, **change}
    rows = [first, {**second, "NextDoseVaccineID": 4}, flu, dose(4, MinimumIntervalDays=60), dose(5, NextDoseVaccineID=6),
            dose(6, NextDoseVaccineID=5, MinimumIntervalDays=90), dose(7, NextDoseVaccineID=5), dose(8, NextDoseVaccineID=8),
            dose(9, NextDoseVaccineID=4, MaximumAgeDays=10), dose(10, NextDoseVaccineID=5, MinimumIntervalDays=None)]
    patients = [(p, born_days_before(n), 0) for p, n in (("A", 100), ("B", 200), ("C", 20), ("D", 360), ("E", -30), ("A", 120))]
    seen = [("A", "IC_ADM", D("2024-12-20"), 0), ("A", "IC_ADM", D("2024-12-20"), 0), ("B", "OLD_ADM", D("2024-12-01"), 0),
            ("B", "C7_Adm", D("2024-12-30"), 0), ("C", "IC_DEC", None, 0), ("D", "IC_ADM", D("2024-12-31"), 0),
            ("D", "C10_Adm", D("2025-02-01"), 0)]
    return sources(spark, patients, seen, rows, CODES + [f"C{i}_Adm" for i in range(4, 11)])


def test_links_cycles_and_lockouts(made_up):
    got = {(r.LDSBusinessId, r.VaccineID): r.EarliestDate for r in catch_up_schedule(made_up, AS_OF).collect()}
    assert got == {r[:2]: r[4] for r in by_patient(made_up, AS_OF)}
    assert got["A", 2] == D("2025-01-17")  # 28 days after the first dose
    assert got["A", 4] == D("2025-03-18")  # 60 days after the dose that leads to it
    assert ("B", 1) not in got and got["B", 4] == AS_OF  # locked out beyond the age limit, which delays nothing
    assert ("C", 1) not in got and ("A", 9) not in got
    assert got["B", 5] == got["B", 6] == got["B", 8] == AS_OF


def test_change_of_schedule(spark, made_up):
    present = made_up.schedule
    assert schedule_change_impact(made_up, AS_OF, present).count() == 0
    revised = present.selectExpr(*[
        "IF(VaccineID = 2, 200, EligibleAgeFromDays) AS EligibleAgeFromDays" if c == "EligibleAgeFromDays" else
        "IF(VaccineID = 9, 9999, MaximumAgeDays) AS MaximumAgeDays" if c == "MaximumAgeDays" else c for c in present.columns])
    got = bag(schedule_change_impact(made_up, AS_OF, revised).collect())
    from dataclasses import replace
    swapped = replace(made_up, schedule=revised)
    dates = lambda src: {(r.LDSBusinessId, r.VaccineID): r.EarliestDate for r in catch_up_schedule(src, AS_OF).collect()}
    before, after = dates(made_up), dates(swapped)
    assert got == bag([(*k, before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)])
    assert ("A", 2) in {r[:2] for r in got} and any(r[2] is None for r in got)
    assert bag([(a, b, d, c) for a, b, c, d in got]) == bag(schedule_change_impact(swapped, AS_OF, present).collect())
