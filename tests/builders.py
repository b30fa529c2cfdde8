"""Small hand-made inputs. All ids, codes and rules here are invented for the tests."""

from __future__ import annotations

import datetime as dt

from dosewise.sources import schemas
from dosewise.sources.tables import Sources

AS_OF = dt.date(2025, 1, 1)
D = dt.date.fromisoformat


def schedule_rows():
    # Invented two-dose infant course, an annual course without a decline code.
    base = dict(DiseasesProtectedAgainst="x, y", VaccineCode="v", TradeName="t", AdministrationRoute="r",
                ScheduleAge="s")
    rows = [
        dict(VaccineID=1, VaccineName="Infant Combo", DoseNumber="1", MinimumAgeDays=56, MaximumAgeDays=365,
             MinimumIntervalDays=0, NextDoseVaccineID=2, EligibleAgeFromDays=56, EligibleAgeToDays=330,
             AdministeredClusterID="IC_ADM", DrugClusterID="IC_DRUG", DeclinedClusterID="IC_DEC",
             ContraindicatedClusterID="IC_CONTRA", IncompatibleClusterIDs="OLD_ADM,IC_DRUG",
             IneligibilityPeriodMonths=12, IncompatibleExplanation="reason A"),
        dict(VaccineID=2, VaccineName="Infant Combo", DoseNumber="2", MinimumAgeDays=84, MaximumAgeDays=365,
             MinimumIntervalDays=28, NextDoseVaccineID=None, EligibleAgeFromDays=84, EligibleAgeToDays=330,
             AdministeredClusterID="IC_ADM", DrugClusterID="IC_DRUG", DeclinedClusterID="IC_DEC",
             ContraindicatedClusterID="IC_CONTRA", IncompatibleClusterIDs="OLD_ADM, IC_DRUG",
             IneligibilityPeriodMonths=6, IncompatibleExplanation="reason B"),
        dict(VaccineID=3, VaccineName="Flu", DoseNumber="Annual", MinimumAgeDays=730, MaximumAgeDays=6205,
             MinimumIntervalDays=0, NextDoseVaccineID=99, EligibleAgeFromDays=730, EligibleAgeToDays=6205,
             AdministeredClusterID="FL_ADM", DrugClusterID="FL_DRUG", DeclinedClusterID=None,
             ContraindicatedClusterID="FL_CONTRA", IncompatibleClusterIDs=None,
             IneligibilityPeriodMonths=None, IncompatibleExplanation=None),
    ]
    return [{**base, **r} for r in rows]


CODES = ["IC_ADM", "IC_DRUG", "IC_DEC", "IC_CONTRA", "FL_ADM", "FL_DRUG", "FL_CONTRA", "OLD_ADM", "FL_ADM"]


def sources(spark, patients, observations, schedule=None, codes=None) -> Sources:
    """``patients``: (id, birth, deleted); ``observations``: (id, code, date, deleted)."""
    sched = schedule or schedule_rows()
    pats = spark.createDataFrame([tuple(p) for p in patients], schemas.PATIENTS)
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    obs = spark.createDataFrame(
        [(i, o[0], o[1], o[2], o[3], ts) for i, o in enumerate(observations)], schemas.OBSERVATIONS
    )
    lut = spark.createDataFrame([(c, f"label {c}") for c in (codes or CODES)], schemas.CODES)
    sch = spark.createDataFrame([tuple(r[f] for f in schemas.SCHEDULE.fieldNames()) for r in sched], schemas.SCHEDULE)
    return Sources(pats, obs, lut, sch)


def born_days_before(days: int) -> dt.date:
    return AS_OF - dt.timedelta(days=days)
