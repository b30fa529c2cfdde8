"""Audit samples and risk scores over the course report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import as_date
from dosewise.operators.expand import expand_counts
from dosewise.operators.sampling import stratified_sample
from dosewise.plans.cohort import cohort_counts
from dosewise.plans.course import course_status_counts
from dosewise.plans.due import acted_on_keys, due_now_list
from dosewise.plans.eligibility import eligibility_grid
from dosewise.plans.events import event_counts
from dosewise.plans.status import KEY, REPORT_COLUMNS
from dosewise.sources.tables import Sources

DEFAULT_SAMPLE_SIZE = 50
DEFAULT_SEED = 20250101
PRIOR_WEIGHT = 5.0


def sample_status_audit(sources: Sources, as_of, k: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """``min(k, n)`` course report rows per status, uniformly without replacement."""
    # Cohort rows of one id with different birth dates can have equal report rows.
    identity = [*REPORT_COLUMNS, "DateOfBirth"]
    rows = expand_counts(course_status_counts(sources, as_of).select(*identity, "Rows"), "Rows", copy_col="_copy")
    return stratified_sample(rows, "VaccinationStatus", k, seed, [*identity, "_copy"]).select(*REPORT_COLUMNS)


def missed_dose_propensity(sources: Sources, as_of, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Scores each dose due now by how likely the patient is to let it lapse.

    The evidence is the patient's own record: of the dose windows that have
    already closed for them, how many closed with nothing recorded (no dose,
    decline, contraindication or wrong product). That rate is shrunk towards the
    population's lapse rate for the same dose row, with ``prior_weight`` closed
    windows' worth of weight, so patients with little history score near the
    dose's average. Higher is more likely to lapse.
    """
    as_of = as_date(as_of)
    events = event_counts(sources, as_of)
    grid = eligibility_grid(cohort_counts(sources.patients, as_of), sources.schedule)
    closed = (
        grid.where(F.col("AgeInDays") > F.col("MaximumAgeDays"))
        .select(*KEY)
        .distinct()
        .join(acted_on_keys(events).withColumn("Acted", F.lit(1)), list(KEY), "left")
        .withColumn("Lapsed", F.when(F.col("Acted").isNull(), 1).otherwise(0))
    )
    per_patient = closed.groupBy("LDSBusinessId").agg(
        F.count(F.lit(1)).alias("ClosedWindows"), F.sum("Lapsed").alias("LapsedWindows")
    )
    per_dose = closed.groupBy("VaccineID").agg(F.avg("Lapsed").alias("DoseLapseRate"))
    overall = closed.agg(F.avg("Lapsed")).scalar()
    due = due_now_list(sources, as_of)
    scored = (
        due.join(per_patient, "LDSBusinessId", "left")
        .join(per_dose, "VaccineID", "left")
        .withColumn("ClosedWindows", F.coalesce("ClosedWindows", F.lit(0)))
        .withColumn("LapsedWindows", F.coalesce("LapsedWindows", F.lit(0)))
        .withColumn("PriorRate", F.coalesce("DoseLapseRate", overall, F.lit(0.0)))
    )
    score = (F.col("LapsedWindows") + F.lit(prior_weight) * F.col("PriorRate")) / (
        F.col("ClosedWindows") + F.lit(prior_weight)
    )
    return scored.select(
        "LDSBusinessId",
        "VaccineID",
        "VaccineName",
        "DoseNumber",
        "DaysLeft",
        F.col("ClosedWindows").cast("long").alias("ClosedWindows"),
        F.col("LapsedWindows").cast("long").alias("LapsedWindows"),
        F.col("PriorRate").alias("DoseLapseRate"),
        score.alias("Score"),
    )
