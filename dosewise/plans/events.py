"""The classified vaccine event log.

An event is an active observation of a cohort patient whose code is one of a
dose row's role codes, once per matching lookup row, dose row and cohort row.

Plan shape, chosen for very large observation logs:

1. The observation log is semi-joined to the (broadcast, size-checked) set of
   codes that can match at all, then folded to one row per patient, code and
   date with a count. Partial aggregation runs before the shuffle, and the
   shuffle key includes code and date, so a patient holding a large share of
   all rows is spread over many tasks. Per patient, what remains is bounded by
   codes times calendar days, not by row count.
2. Only these folded rows are shuffled to meet the cohort on patient id.
3. The dose-code map is broadcast; one folded row fans out to its dose rows.

The result of :func:`event_counts` keeps the repeat count in ``Events``. Every
aggregate downstream sums it, and :func:`vaccine_events` expands it back into
one row per event only for the published log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.dates import add_months_clamped, age_in_days
from dosewise.functions.labels import ADMINISTRATION, NO, YES, yes_no
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.operators.expand import expand_counts
from dosewise.plans.codes import dose_code_map
from dosewise.plans.cohort import MAX_AGE_DAYS, cohort_counts
from dosewise.sources.tables import Sources, active

EVENT_COLUMNS = [
    "LDSBusinessId",
    "VaccineID",
    "VaccineName",
    "DoseNumber",
    "EventType",
    "EventDate",
    "OutOfSchedule",
    "IncorrectVaccine",
    "EligibleAgainDate",
    "IncompleteReason",
    "CodeUsed",
]


def observation_counts(observations: DataFrame, code_keys: DataFrame, extra_keys: dict | None = None) -> DataFrame:
    """Active observations whose code is in ``code_keys.Code``, one row per
    (patient, code, date, any ``extra_keys``) with ``ObsRows`` repeats."""
    obs = active(observations)
    extra = [c.alias(n) for n, c in (extra_keys or {}).items()]
    return (
        obs.join(code_keys, obs["CoreConceptId"] == code_keys["Code"], "left_semi")
        .groupBy("LDSBusinessId", "CoreConceptId", "ClinicalEffectiveDate", *extra)
        .agg(F.count(F.lit(1)).alias("ObsRows"))
    )


def cohort_observation_counts(
    sources: Sources, as_of, code_keys: DataFrame, max_age_days: int = MAX_AGE_DAYS,
    extra_keys: dict | None = None,
) -> DataFrame:
    """Folded observations joined to the folded cohort; ``Rows`` multiplies both counts."""
    obs = observation_counts(sources.observations, code_keys, extra_keys)
    cohort = cohort_counts(sources.patients, as_of, max_age_days)
    return obs.join(cohort, "LDSBusinessId").select(
        "LDSBusinessId",
        "DateOfBirth",
        "AgeInDays",
        "CoreConceptId",
        F.col("ClinicalEffectiveDate").alias("EventDate"),
        *(extra_keys or {}).keys(),
        (F.col("ObsRows") * F.col("CohortRows")).alias("Rows"),
    )


def classify_events(obs: DataFrame, code_map: DataFrame) -> DataFrame:
    """Classifies cohort observation rows (``Rows`` repeats each) against the dose-code map."""
    ev = obs.join(code_map, obs["CoreConceptId"] == code_map["Code"])
    incorrect = F.col("IsIncorrect")
    return ev.select(
        "LDSBusinessId",
        "VaccineID",
        "VaccineName",
        "DoseNumber",
        "EventType",
        "EventDate",
        yes_no(
            F.col("IsAdministeredCode")
            & (age_in_days("DateOfBirth", "EventDate") > F.col("MaximumAgeDays"))
        ).alias("OutOfSchedule"),
        yes_no(incorrect).alias("IncorrectVaccine"),
        F.when(incorrect, add_months_clamped("EventDate", F.col("LockoutMonths"))).alias(
            "EligibleAgainDate"
        ),
        F.when(incorrect, F.col("IncompatibleExplanation")).alias("IncompleteReason"),
        F.col("Code").alias("CodeUsed"),
        "DateOfBirth",
        "AgeInDays",
        "IsAdministeredCode",
        "IsDrugCode",
        (F.col("Rows") * F.col("LookupRows")).alias("Events"),
    )


def event_counts(sources: Sources, as_of) -> DataFrame:
    """The event log with repeats folded into ``Events``.

    Besides the published columns it keeps ``DateOfBirth`` and ``AgeInDays`` of the
    producing cohort row and the role flags ``IsAdministeredCode``/``IsDrugCode``.
    """
    code_map = bounded_broadcast(dose_code_map(sources.schedule, sources.codes))
    code_keys = code_map.select("Code").distinct()
    return classify_events(cohort_observation_counts(sources, as_of, code_keys), code_map)


def vaccine_events(sources: Sources, as_of) -> DataFrame:
    """The classified event log, one row per event, repeats kept."""
    return expand_counts(event_counts(sources, as_of).select(*EVENT_COLUMNS, "Events"), "Events")


def is_correct_administration(ev: DataFrame | None = None) -> F.Column:
    return (F.col("EventType") == ADMINISTRATION) & (F.col("IncorrectVaccine") == NO)


def is_incorrect() -> F.Column:
    return F.col("IncorrectVaccine") == YES
