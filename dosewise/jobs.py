"""Job entry points: one function per published query.

Each job takes a ``SparkSession`` and the folder holding the source tables
(``patients``, ``observations``, ``codes_lut``, ``immunisation_schedule`` as
Parquet), reads them with declared schemas and returns a lazy DataFrame. Plans
themselves live in :mod:`dosewise.plans` and take DataFrames, so a caller with
tables in a catalog can use them directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.operators.chains import chain_starts
from dosewise.plans import approx as approx_plans
from dosewise.plans import audit as audit_plans
from dosewise.plans import catch_up as catch_up_plans
from dosewise.plans import cohort as cohort_plans
from dosewise.plans import codes as code_plans
from dosewise.plans import course as course_plans
from dosewise.plans import coverage as coverage_plans
from dosewise.plans import due as due_plans
from dosewise.plans import eligibility as eligibility_plans
from dosewise.plans import events as event_plans
from dosewise.plans import history as history_plans
from dosewise.plans import misspelt as misspelt_plans
from dosewise.plans import outcomes as outcome_plans
from dosewise.plans import practices as practice_plans
from dosewise.plans import quality as quality_plans
from dosewise.plans import status as status_plans
from dosewise.plans import timing as timing_plans
from dosewise.sources import views
from dosewise.sources.schedule import load_schedule
from dosewise.sources.tables import load_sources, read_observations, read_registrations, scan_observations
from dosewise.storage import new_table_path

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _as_view(result: DataFrame, name: str) -> DataFrame:
    """Registers a core result under its published view name, so that SQL can use it next."""
    result.createOrReplaceTempView(views.VIEW_NAMES[name])
    return result


def patient_cohort(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cohort_plans.patient_cohort(load_sources(spark, source_dir).patients, as_of)


def vaccine_events(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _as_view(event_plans.vaccine_events(load_sources(spark, source_dir), as_of), "events")


def eligible_vaccinations(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _as_view(eligibility_plans.eligible_vaccinations(load_sources(spark, source_dir), as_of), "eligibility")


def vaccination_status_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _as_view(status_plans.vaccination_status_report(load_sources(spark, source_dir), as_of), "report")


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_observations(load_sources(spark, source_dir).observations)


def coded_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return code_plans.coded_observations(src.observations, src.codes)


def expand_incompatible_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return code_plans.expand_incompatible_codes(load_sources(spark, source_dir).schedule)


def required_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_plans.required_doses(load_sources(spark, source_dir).schedule)


def _events(spark, source_dir, as_of):
    return event_plans.event_counts(load_sources(spark, source_dir), as_of)


def administered_doses(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return status_plans.administered_doses(_events(spark, source_dir, as_of))


def declined_vaccines(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return status_plans.declined_vaccines(_events(spark, source_dir, as_of))


def contraindicated_vaccines(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return status_plans.contraindicated_vaccines(_events(spark, source_dir, as_of))


def incorrect_vaccines(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return status_plans.incorrect_vaccines(_events(spark, source_dir, as_of))


def lockout_history(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return eligibility_plans.lockout_history(_events(spark, source_dir, as_of))


def course_events(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return course_plans.course_events(load_sources(spark, source_dir), as_of)


def course_eligibility(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return course_plans.course_eligibility(load_sources(spark, source_dir), as_of)


def course_status_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return course_plans.course_status_report(load_sources(spark, source_dir), as_of)


# Coverage


def coverage_by_dose(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return coverage_plans.coverage_by_dose(load_sources(spark, source_dir), as_of)


def coverage_by_course(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return coverage_plans.coverage_by_course(load_sources(spark, source_dir), as_of)


def coverage_by_birth_year(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return coverage_plans.coverage_by_birth_year(load_sources(spark, source_dir), as_of)


def coverage_at_age_milestones(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return coverage_plans.coverage_at_age_milestones(load_sources(spark, source_dir), as_of)


def decline_contra_rates(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return coverage_plans.decline_contra_rates(load_sources(spark, source_dir), as_of)


def cohort_age_bands(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    cohort = cohort_plans.patient_cohort(load_sources(spark, source_dir).patients, as_of)
    per_id = cohort.groupBy(F.floor(F.col("AgeInDays") / 365).cast("int").alias("AgeYears"), "LDSBusinessId").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_id.groupBy("AgeYears").agg(
        F.sum("n").cast("long").alias("Rows"), F.count(F.lit(1)).alias("Patients")
    )


# Call lists


def due_now_list(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return due_plans.due_now_list(load_sources(spark, source_dir), as_of)


def upcoming_due(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                 horizon_days: int = due_plans.DEFAULT_HORIZON_DAYS) -> DataFrame:
    return due_plans.upcoming_due(load_sources(spark, source_dir), as_of, horizon_days)


def overdue_doses(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return due_plans.overdue_doses(load_sources(spark, source_dir), as_of)


def patient_due_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return due_plans.patient_due_summary(load_sources(spark, source_dir), as_of)


def current_lockouts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return due_plans.current_lockouts(load_sources(spark, source_dir), as_of)


def catch_up_schedule(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return catch_up_plans.catch_up_schedule(load_sources(spark, source_dir), as_of)


def schedule_change_impact(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           revised: DataFrame | None = None) -> DataFrame:
    """Compares the stored schedule with ``revised``, by default one that gives the second
    measles dose from 540 days of age on."""
    src = load_sources(spark, source_dir)
    return catch_up_plans.schedule_change_impact(
        src, as_of, catch_up_plans.revised_schedule(src.schedule) if revised is None else revised)


def lockout_reopenings(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return due_plans.lockout_reopenings(load_sources(spark, source_dir), as_of)


def outbreak_susceptible_patients(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                  disease: str = "polio") -> DataFrame:
    return due_plans.outbreak_susceptible_patients(load_sources(spark, source_dir), as_of, disease)


# Outcomes


def time_to_dose_curve(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return outcome_plans.time_to_dose_curve(load_sources(spark, source_dir), _registrations(spark, source_dir), as_of)


def post_dose_signals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return outcome_plans.post_dose_signals(load_sources(spark, source_dir), as_of)


# Practices


def _registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_registrations(spark, f"{source_dir}/registrations.parquet")


def registration_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return practice_plans.registration_timeline(_registrations(spark, source_dir))


def practice_coverage(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return practice_plans.practice_coverage(load_sources(spark, source_dir), _registrations(spark, source_dir), as_of)


def recording_outages(spark: SparkSession, source_dir: str,
                      min_score: float = practice_plans.DEFAULT_MIN_SCORE) -> DataFrame:
    return practice_plans.recording_outages(
        load_sources(spark, source_dir).observations, _registrations(spark, source_dir), min_score)


# Timing


def late_dose_rate(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.late_dose_rate(load_sources(spark, source_dir), as_of)


def dose_timeliness(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.dose_timeliness(load_sources(spark, source_dir), as_of)


def age_at_dose_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.age_at_dose_quantiles(load_sources(spark, source_dir), as_of)


def approx_age_at_dose_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.approx_age_at_dose_quantiles(load_sources(spark, source_dir), as_of)


def age_at_dose_histogram(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.age_at_dose_histogram(load_sources(spark, source_dir), as_of)


def dose_intervals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.dose_intervals(load_sources(spark, source_dir), as_of)


def short_interval_doses(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.short_interval_doses(load_sources(spark, source_dir), as_of)


def double_recorded_doses(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.double_recorded_doses(load_sources(spark, source_dir), as_of)


def course_completion_dates(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.course_completion_dates(load_sources(spark, source_dir), as_of)


def dose_episodes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.dose_episodes(load_sources(spark, source_dir), as_of)


def first_dose_uptake_curve(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.first_dose_uptake_curve(load_sources(spark, source_dir), as_of)


def annual_dose_uptake(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.annual_dose_uptake(load_sources(spark, source_dir), as_of)


def patient_immunisation_history(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timing_plans.patient_immunisation_history(load_sources(spark, source_dir), as_of)


def incorrect_product_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ev = _events(spark, source_dir, as_of).where(F.col("IncorrectVaccine") == "Yes")
    per_patient = ev.groupBy("VaccineID", "CodeUsed", "LDSBusinessId").agg(
        F.sum("Events").alias("n"), F.max("EventDate").alias("d")
    )
    return per_patient.groupBy("VaccineID", "CodeUsed").agg(
        F.sum("n").cast("long").alias("Events"),
        F.count(F.lit(1)).alias("Patients"),
        F.max("d").alias("LatestEventDate"),
    )


def status_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    rep = status_plans.status_report_counts(load_sources(spark, source_dir), as_of)
    per_patient = rep.groupBy("VaccineName", "VaccinationStatus", "LDSBusinessId").agg(
        F.sum("Rows").alias("n")
    )
    return per_patient.groupBy("VaccineName", "VaccinationStatus").agg(
        F.sum("n").cast("long").alias("ReportRows"), F.count(F.lit(1)).alias("Patients")
    )


# Data quality


def duplicate_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_plans.duplicate_observations(load_sources(spark, source_dir).observations)


def dedup_observations(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Writes the deduplicated log as Parquet and returns the written table, also
    registered as the temporary view ``dedup_observations`` for later jobs.

    Without ``output_path`` the table goes to a new folder under the session's
    checkpoint (or warehouse) folder.
    """
    out = output_path or new_table_path(spark, "dedup_observations")
    quality_plans.dedup_observations(load_sources(spark, source_dir).observations).write.mode(
        "errorifexists"
    ).parquet(out)
    table = read_observations(spark, out)
    table.createOrReplaceTempView("dedup_observations")
    return table


def unmatched_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return quality_plans.unmatched_codes(src.observations, src.codes)


def top_unmatched_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return quality_plans.top_unmatched_codes(src.observations, src.codes)


def lookup_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_plans.lookup_duplicates(load_sources(spark, source_dir).codes)


def schedule_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_plans.schedule_checks(load_sources(spark, source_dir, checked=False).schedule)


def data_quality_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality_plans.data_quality_summary(load_sources(spark, source_dir), as_of)


def events_outside_life(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality_plans.events_outside_life(load_sources(spark, source_dir), as_of)


def undated_events(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality_plans.undated_events(load_sources(spark, source_dir), as_of)


def orphan_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return quality_plans.orphan_observations(src.observations, src.patients)


def patient_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_plans.patient_id_conflicts(load_sources(spark, source_dir).patients)


def excess_event_patients(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          threshold: int = quality_plans.EXCESS_ADMINISTRATIONS) -> DataFrame:
    return quality_plans.excess_event_patients(load_sources(spark, source_dir), as_of, threshold)


def late_arriving_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_plans.late_arriving_records(load_sources(spark, source_dir).observations)


def monthly_code_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir)
    return quality_plans.monthly_code_volume(src.observations, src.schedule)


def recoverable_vaccine_events(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return misspelt_plans.recoverable_vaccine_events(load_sources(spark, source_dir), as_of)


# Point in time


def course_status_history(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return history_plans.course_status_history(load_sources(spark, source_dir), as_of)


def point_in_time_status(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return history_plans.point_in_time_status(load_sources(spark, source_dir), as_of)


def status_changes(spark: SparkSession, source_dir: str, from_date=dt.date(2024, 1, 1),
                   to_date=DEFAULT_AS_OF) -> DataFrame:
    return history_plans.status_changes(load_sources(spark, source_dir), from_date, to_date)


def monthly_coverage_series(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    d_start, d_end = history_plans.default_series_bounds(DEFAULT_AS_OF)
    return history_plans.monthly_coverage_series(
        load_sources(spark, source_dir), start or d_start, end or d_end
    )


# Rules, sketches, samples


def dose_chain_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    sched = load_sources(spark, source_dir).schedule
    return chain_starts(sched.select("VaccineID", "NextDoseVaccineID"), "VaccineID", "NextDoseVaccineID")


def approx_distinct_vaccinated_patients(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx_plans.approx_distinct_vaccinated_patients(load_sources(spark, source_dir), as_of)


def approx_top_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_plans.approx_top_codes(load_sources(spark, source_dir).observations)


def sample_status_audit(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        k: int = audit_plans.DEFAULT_SAMPLE_SIZE, seed: int = audit_plans.DEFAULT_SEED) -> DataFrame:
    return audit_plans.sample_status_audit(load_sources(spark, source_dir), as_of, k, seed)


def missed_dose_propensity(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return audit_plans.missed_dose_propensity(load_sources(spark, source_dir), as_of)


def schedule_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The checked schedule: all of its columns, and the wrong-product codes as a list."""
    return load_schedule(load_sources(spark, source_dir, checked=False).schedule)


def register_views(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registers the three views and returns the report, read back through its view."""
    names = views.register_views(load_sources(spark, source_dir), as_of)
    return spark.table(names["report"])
