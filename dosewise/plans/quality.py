"""Source defects that change immunisation results: repeats, unknown codes,
orphans, conflicting patient rows, broken schedule rules and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.functions.dates import as_date, date_lit, month_start, utc_date
from dosewise.functions.labels import ADMINISTRATION, is_integer_label
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.operators.expand import expand_counts
from dosewise.plans.events import event_counts
from dosewise.plans.codes import incompatible_tokens
from dosewise.sources.schemas import ROLE_COLUMNS
from dosewise.sources.tables import Sources, active

OBSERVATION_COLUMNS = [
    "ObservationId",
    "LDSBusinessId",
    "CoreConceptId",
    "ClinicalEffectiveDate",
    "IsDeleted",
    "RecordedAt",
]

TOP_UNMATCHED = 20
EXCESS_ADMINISTRATIONS = 100


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """Full rows delivered more than once, with their number of copies."""
    return (
        observations.groupBy(*OBSERVATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("Copies"))
        .where(F.col("Copies") >= 2)
    )


def dedup_observations(observations: DataFrame) -> DataFrame:
    """The observation log with exact repeated deliveries removed.

    The shuffle hashes all six columns, so one patient's many distinct records
    spread over partitions; only true copies meet.
    """
    return observations.select(*OBSERVATION_COLUMNS).dropDuplicates(OBSERVATION_COLUMNS)


def _unmatched_active(observations: DataFrame, codes: DataFrame) -> DataFrame:
    lut = bounded_broadcast(codes.select("ClusterID").distinct())
    obs = active(observations).where(F.col("CoreConceptId").isNotNull())
    return obs.join(lut, obs["CoreConceptId"] == lut["ClusterID"], "left_anti")


def unmatched_codes(observations: DataFrame, codes: DataFrame) -> DataFrame:
    per_patient = (
        _unmatched_active(observations, codes)
        .groupBy("CoreConceptId", "LDSBusinessId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_patient.groupBy("CoreConceptId").agg(
        F.sum("n").cast("long").alias("Rows"), F.count(F.lit(1)).alias("Patients")
    )


def top_unmatched_codes(observations: DataFrame, codes: DataFrame, n: int = TOP_UNMATCHED) -> DataFrame:
    """The ``n`` most frequent unmatched codes; a top-k, each partition keeps its own
    best ``n`` before one merge."""
    top = unmatched_codes(observations, codes).orderBy(F.desc("Rows"), F.asc("CoreConceptId")).limit(n)
    w = Window.orderBy(F.desc("Rows"), F.asc("CoreConceptId"))
    return top.select(F.row_number().over(w).cast("int").alias("Rank"), "CoreConceptId", "Rows", "Patients")


def lookup_duplicates(codes: DataFrame) -> DataFrame:
    return (
        codes.groupBy("ClusterID")
        .agg(F.count(F.lit(1)).alias("Copies"))
        .where(F.col("Copies") >= 2)
    )


def schedule_checks(schedule: DataFrame) -> DataFrame:
    """One row per dose row and rule it breaks. Reports, never raises."""
    ids = schedule.select(F.col("VaccineID").alias("TargetID")).distinct()
    dangling = (
        schedule.where(F.col("NextDoseVaccineID").isNotNull())
        .join(ids, F.col("NextDoseVaccineID") == F.col("TargetID"), "left_anti")
        .select("VaccineID", F.lit("dangling_next_dose").alias("Problem"))
    )
    missing_role = F.lit(False)
    for c in ROLE_COLUMNS:
        missing_role = missing_role | F.col(c).isNull() | (F.col(c) == "")
    lo, hi, to = F.col("EligibleAgeFromDays"), F.col("MaximumAgeDays"), F.col("EligibleAgeToDays")
    bad_window = F.coalesce((lo > hi) | (lo > to), F.lit(True))
    untrimmed = F.exists(incompatible_tokens(), lambda t: t.rlike(r"^\s|\s$"))
    checks = F.filter(
        F.array(
            F.when(missing_role, F.lit("missing_role_code")),
            F.when(bad_window, F.lit("bad_window")),
            F.when(untrimmed, F.lit("untrimmed_token")),
            F.when(~is_integer_label("DoseNumber"), F.lit("non_numeric_dose")),
        ),
        lambda p: p.isNotNull(),
    )
    row_checks = schedule.select("VaccineID", F.explode(checks).alias("Problem"))
    return row_checks.unionByName(dangling).distinct()


def data_quality_summary(sources: Sources, as_of) -> DataFrame:
    """One row of defect counts over the whole patient and observation tables."""
    as_of = as_date(as_of)
    p, o = sources.patients, sources.observations
    spark = p.sparkSession

    def n_where(cond):
        return F.count(F.when(cond, F.lit(1)))

    pat = p.agg(
        F.count(F.lit(1)).alias("PatientRows"),
        n_where(F.col("IsDeleted") == 1).alias("DeletedPatients"),
        n_where(F.col("IsDeleted").isNull()).alias("NullFlagPatients"),
        n_where(F.col("DateOfBirth").isNull()).alias("NullBirthDates"),
        n_where(F.col("DateOfBirth") > date_lit(as_of)).alias("FutureBirths"),
    )
    repeated_ids = (
        p.groupBy("LDSBusinessId").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .agg(F.count(F.lit(1)))
    )
    obs = o.agg(
        F.count(F.lit(1)).alias("ObservationRows"),
        n_where(F.col("IsDeleted") == 1).alias("DeletedObservations"),
        n_where(F.col("IsDeleted").isNull()).alias("NullFlagObservations"),
        n_where(F.col("ClinicalEffectiveDate").isNull()).alias("UndatedObservations"),
    )
    repeated_rows = duplicate_observations(o).agg(F.sum(F.col("Copies") - 1))
    unmatched = _unmatched_active(o, sources.codes).agg(F.count(F.lit(1)))
    # Each count is its own scalar subquery over the table it reads.
    return spark.range(1).select(
        *[pat.select(c).scalar().alias(c) for c in pat.columns],
        repeated_ids.scalar().cast("long").alias("RepeatedPatientIds"),
        *[obs.select(c).scalar().alias(c) for c in obs.columns],
        F.coalesce(repeated_rows.scalar(), F.lit(0)).cast("long").alias("RepeatedObservationRows"),
        unmatched.scalar().cast("long").alias("UnmatchedCodeRows"),
    )


def events_outside_life(sources: Sources, as_of) -> DataFrame:
    as_of = as_date(as_of)
    ev = event_counts(sources, as_of).where(F.col("EventDate").isNotNull())
    problems = F.filter(
        F.array(
            F.when(F.col("EventDate") < F.col("DateOfBirth"), F.lit("before_birth")),
            F.when(F.col("EventDate") > date_lit(as_of), F.lit("after_as_of")),
        ),
        lambda x: x.isNotNull(),
    )
    rows = ev.select(
        "LDSBusinessId", "VaccineID", "CodeUsed", "EventDate", F.explode(problems).alias("Problem"), "Events"
    )
    return expand_counts(rows, "Events")


def undated_events(sources: Sources, as_of) -> DataFrame:
    return event_counts(sources, as_of).groupBy("VaccineID", "EventType").agg(
        F.sum("Events").cast("long").alias("Events"),
        F.coalesce(F.sum(F.when(F.col("EventDate").isNull(), F.col("Events"))), F.lit(0))
        .cast("long")
        .alias("Undated"),
    )


def orphan_observations(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Observation patient ids with no patients row (deleted rows count as present).

    Observations are folded to one row per id before the anti-join, so a patient
    with very many rows costs one row in the join.
    """
    per_id = observations.groupBy("LDSBusinessId").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.min("RecordedAt").alias("FirstRecorded"),
        F.max("RecordedAt").alias("LastRecorded"),
    )
    known = patients.select("LDSBusinessId").distinct()
    return per_id.join(known, "LDSBusinessId", "left_anti")


def patient_id_conflicts(patients: DataFrame) -> DataFrame:
    return (
        patients.groupBy("LDSBusinessId")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.countDistinct("DateOfBirth").alias("BirthDates"),
            F.count(F.when(F.col("IsDeleted") == 0, F.lit(1))).alias("ActiveRows"),
            # Wrapping the flag in an array makes null one more distinct value.
            F.size(F.collect_set(F.array("IsDeleted"))).alias("_flags"),
        )
        .where(F.col("Rows") >= 2)
        .select(
            "LDSBusinessId",
            "Rows",
            "BirthDates",
            "ActiveRows",
            ((F.col("BirthDates") > 1) | (F.col("_flags") > 1)).alias("Conflict"),
        )
    )


def excess_event_patients(sources: Sources, as_of, threshold: int = EXCESS_ADMINISTRATIONS) -> DataFrame:
    per_dose = (
        event_counts(sources, as_of)
        .where(F.col("EventType") == ADMINISTRATION)
        .groupBy("LDSBusinessId", "VaccineID")
        .agg(F.sum("Events").alias("n"))
    )
    return (
        per_dose.groupBy("LDSBusinessId")
        .agg(F.sum("n").cast("long").alias("Administrations"), F.count(F.lit(1)).alias("DoseRows"))
        .where(F.col("Administrations") > threshold)
    )


def late_arriving_records(observations: DataFrame) -> DataFrame:
    recorded = utc_date("RecordedAt")
    lag = F.datediff(recorded, F.col("ClinicalEffectiveDate"))
    band = (
        F.when(lag < 0, F.lit("negative"))
        .when(lag <= 6, F.lit("same_week"))
        .when(lag <= 30, F.lit("month"))
        .when(lag <= 365, F.lit("year"))
        .otherwise(F.lit("late"))
    )
    return (
        observations.where(F.col("ClinicalEffectiveDate").isNotNull())
        .groupBy(month_start(recorded).alias("RecordMonth"), band.alias("LagBand"))
        .agg(F.count(F.lit(1)).alias("Rows"))
    )


def monthly_code_volume(observations: DataFrame, schedule: DataFrame) -> DataFrame:
    roles = bounded_broadcast(
        schedule.select(F.explode(F.array(*ROLE_COLUMNS)).alias("Code")).where(F.col("Code").isNotNull()).distinct()
    )
    obs = active(observations).where(F.col("ClinicalEffectiveDate").isNotNull())
    return (
        obs.join(roles, obs["CoreConceptId"] == roles["Code"], "left_semi")
        .groupBy(month_start("ClinicalEffectiveDate").alias("Month"), "CoreConceptId")
        .agg(F.count(F.lit(1)).alias("Rows"))
    )
