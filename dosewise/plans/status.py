"""Per-dose summaries of the event log and the vaccination status report.

All event summaries a report needs (correct doses, declines,
contraindications, wrong products and the out-of-schedule split of
administrations) come from one conditional aggregate per key, so the event
log is shuffled once, with partial aggregation before the shuffle. Repeats are
summed from the ``Events`` count rather than carried as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.functions.labels import (
    ADMINISTRATION,
    CONTRAINDICATED,
    DECLINED,
    NO,
    STATUS_COMPLETED,
    STATUS_CONTRAINDICATED,
    STATUS_DECLINED,
    STATUS_DUE,
    STATUS_INCOMPLETE,
    STATUS_MISSED,
    YES,
    doses_required,
)
from dosewise.operators.expand import DEFAULT_CHUNK_ROWS, expand_counts
from dosewise.plans.cohort import cohort_counts
from dosewise.plans.eligibility import eligibility_grid
from dosewise.plans.events import event_counts, is_correct_administration, is_incorrect
from dosewise.sources.tables import Sources

REPORT_COLUMNS = [
    "LDSBusinessId",
    "VaccineName",
    "VaccinationStatus",
    "DateVaccinated",
    "OutOfSchedule",
    "NextEligibleDate",
    "IncompleteReason",
    "CodeUsed",
]

KEY = ("LDSBusinessId", "VaccineID")


def _w() -> Column:
    return F.col("Events")


def summary_aggregates() -> list[Column]:
    """The conditional aggregates behind every status column."""
    correct = is_correct_administration()
    incorrect = is_incorrect()
    admin = F.col("EventType") == ADMINISTRATION
    dated = F.col("EventDate").isNotNull()
    return [
        F.sum(F.when(correct, _w())).alias("AdministeredCount"),
        F.max(F.when(correct, F.col("EventDate"))).alias("LastAdministeredDate"),
        # Greatest code on the latest date: structs compare field by field.
        F.max(F.when(correct & dated, F.struct("EventDate", "CodeUsed")))
        .getField("CodeUsed")
        .alias("AdministeredCode"),
        F.max(F.when(F.col("EventType") == DECLINED, F.col("CodeUsed"))).alias("DeclinedCode"),
        F.max(F.when(F.col("EventType") == CONTRAINDICATED, F.col("CodeUsed"))).alias(
            "ContraindicatedCode"
        ),
        F.max(F.when(incorrect, F.col("EventDate"))).alias("LastIncorrectDate"),
        F.max(F.when(incorrect, F.col("EligibleAgainDate"))).alias("NextEligibleDate"),
        F.max(F.when(incorrect, F.col("IncompleteReason"))).alias("IncompleteReason"),
        F.max(F.when(incorrect, F.col("CodeUsed"))).alias("IncorrectCode"),
        F.sum(F.when(admin & (F.col("OutOfSchedule") == YES), _w())).alias("AdminLate"),
        F.sum(F.when(admin & (F.col("OutOfSchedule") == NO), _w())).alias("AdminOnTime"),
        F.max(F.when(correct, F.col("OutOfSchedule") == YES)).alias("AnyCorrectLate"),
    ]


def dose_summaries(events: DataFrame, keys=KEY) -> DataFrame:
    return events.groupBy(*keys).agg(*summary_aggregates())


def status_ladder(required: Column) -> Column:
    """First status that holds, in the report's order of precedence."""
    n = F.col("AdministeredCount")
    return (
        F.when(F.col("ContraindicatedCode").isNotNull(), F.lit(STATUS_CONTRAINDICATED))
        .when(F.col("DeclinedCode").isNotNull(), F.lit(STATUS_DECLINED))
        .when(F.col("IncorrectCode").isNotNull(), F.lit(STATUS_INCOMPLETE))
        .when((n >= 1) & (n < required), F.lit(STATUS_MISSED))
        .when(n >= required, F.lit(STATUS_COMPLETED))
        .otherwise(F.lit(STATUS_DUE))
    )


def report_fields(required: Column) -> list[Column]:
    return [
        status_ladder(required).alias("VaccinationStatus"),
        F.coalesce("LastAdministeredDate", "LastIncorrectDate").alias("DateVaccinated"),
        "NextEligibleDate",
        "IncompleteReason",
        F.coalesce("IncorrectCode", "AdministeredCode", "DeclinedCode", "ContraindicatedCode").alias(
            "CodeUsed"
        ),
    ]


def status_report_counts(sources: Sources, as_of) -> DataFrame:
    """Report rows with their repeat count in ``Rows``, before expansion."""
    events = event_counts(sources, as_of)
    # The report reads no lockout column of the eligibility grid, so it starts
    # from the bare grid: the event log is then aggregated exactly once.
    grid = eligibility_grid(cohort_counts(sources.patients, as_of), sources.schedule)
    summary = dose_summaries(events)
    joined = grid.join(summary, list(KEY), "left")
    # One report row per administration of the key, split by its flag; at least one.
    late, on_time = F.coalesce("AdminLate", F.lit(0)), F.coalesce("AdminOnTime", F.lit(0))
    fanout = F.filter(
        F.array(
            F.struct(F.lit(YES).alias("Flag"), late.alias("N")),
            F.struct(F.lit(NO).alias("Flag"), on_time.alias("N")),
            F.struct(F.lit(NO).alias("Flag"), F.when(late + on_time == 0, 1).otherwise(0).alias("N")),
        ),
        lambda s: s["N"] > 0,
    )
    return (
        joined.select(
            "LDSBusinessId",
            "VaccineName",
            "VaccineID",
            "CohortRows",
            *report_fields(doses_required("DoseNumber")),
            F.explode(fanout).alias("Fan"),
        )
        .withColumn("OutOfSchedule", F.col("Fan.Flag"))
        .withColumn("Rows", F.col("CohortRows") * F.col("Fan.N"))
        .drop("Fan", "CohortRows")
    )


def ordered_report(counted: DataFrame, tiebreak: list[str], chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Expands ``Rows`` and sorts by patient then vaccine name.

    The extra sort keys and the copy index only let the range partitioner split
    one patient's many identical rows over several partitions.
    """
    rows = expand_counts(counted, "Rows", copy_col="_copy", chunk_rows=chunk_rows)
    return rows.orderBy("LDSBusinessId", "VaccineName", *tiebreak, "_copy").select(*REPORT_COLUMNS)


def vaccination_status_report(sources: Sources, as_of) -> DataFrame:
    """Each cohort patient's status for every dose reached, once per administration."""
    return ordered_report(status_report_counts(sources, as_of), ["VaccineID", "OutOfSchedule"])


def required_doses(schedule: DataFrame) -> DataFrame:
    return schedule.groupBy("VaccineID").agg(
        F.max(doses_required("DoseNumber")).cast("int").alias("TotalDoses")
    )


def administered_doses(events: DataFrame) -> DataFrame:
    correct = events.where(is_correct_administration())
    return correct.groupBy(*KEY).agg(
        F.sum("Events").alias("AdministeredCount"),
        F.max("EventDate").alias("LastAdministeredDate"),
        F.max(F.when(F.col("EventDate").isNotNull(), F.struct("EventDate", "CodeUsed")))
        .getField("CodeUsed")
        .alias("CodeUsed"),
    )


def declined_vaccines(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("EventType") == DECLINED)
        .groupBy(*KEY)
        .agg(F.max("CodeUsed").alias("CodeUsed"))
    )


def contraindicated_vaccines(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("EventType") == CONTRAINDICATED)
        .groupBy(*KEY)
        .agg(F.max("CodeUsed").alias("CodeUsed"))
    )


def incorrect_vaccines(events: DataFrame) -> DataFrame:
    return (
        events.where(is_incorrect())
        .groupBy(*KEY)
        .agg(
            F.max("EventDate").alias("LastIncorrectDate"),
            F.max("EligibleAgainDate").alias("EligibleAgainDate"),
            F.max("IncompleteReason").alias("IncompleteReason"),
            F.max("CodeUsed").alias("CodeUsed"),
        )
    )
