"""Streaming jobs over an observation stream.

The observation log arrives as a stream; patients, the code lookup and the
schedule are static tables. Classified events go to Spark's own Parquet sink.
Results that later records change are plain Parquet tables with one partition
per micro-batch: a batch adds only what it changes, readers combine the batches,
and a batch that is repeated after a failure replaces its own partition. Every job
keeps its progress in a checkpoint folder, so a stopped job resumes where it left
off, and runs with an ``availableNow`` trigger: it processes what has arrived and
stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from dosewise.functions.dates import as_date, month_start
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.operators.expand import expand_counts
from dosewise.plans.codes import dose_code_map
from dosewise.plans.cohort import cohort_counts
from dosewise.plans.course import course_status_counts
from dosewise.plans.events import EVENT_COLUMNS, classify_events, event_counts, is_correct_administration, is_incorrect
from dosewise.plans.status import REPORT_COLUMNS
from dosewise.sources import schemas
from dosewise.sources.tables import Sources, active

DOSE_COUNTS = "VaccineID int, EventMonth date, Doses long, Batch long"
LOCKOUT_KEYS = ["LDSBusinessId", "VaccineID"]
ALERTS = "LDSBusinessId string, VaccineID int, EligibleAgainDate date, PreviousEligibleAgainDate date, Batch long"
REPORT = (
    "LDSBusinessId string, VaccineName string, VaccinationStatus string, DateVaccinated date, OutOfSchedule string, "
    "NextEligibleDate date, IncompleteReason string, CodeUsed string, Batch long")
LOG = StructType([*schemas.OBSERVATIONS.fields, StructField("Part", IntegerType()), StructField("Batch", LongType())])
# The log of the refreshed report is kept in so many parts by patient; a batch reads those of its patients.
LOG_PARTS = 32


def _write_batch(df: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    """Writes what a batch adds to a table, in place of what an earlier attempt of it has written."""
    (df.withColumn("Batch", F.lit(batch_id).cast("long")).write.partitionBy(*parts, "Batch")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path))


def _read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, which is made if no batch has written to it yet."""
    spark.createDataFrame([], schema).write.partitionBy("Batch").mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def observation_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Observations arriving as Parquet files in ``path``, oldest file first.

    A micro-batch takes all files that have arrived, unless ``files_per_batch`` is set.
    """
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(observations: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str):
    q = (observations.writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def run_vaccine_event_stream(observations: DataFrame, sources: Sources, as_of, sink: str, checkpoint: str):
    """Appends classified events to the Parquet table at ``sink``.

    Each record is matched by itself, so no state is kept between batches.
    """
    code_map = bounded_broadcast(dose_code_map(sources.schedule, sources.codes))
    cohort = cohort_counts(sources.patients, as_of)
    rows = active(observations).join(code_map.select("Code").distinct(), F.col("CoreConceptId") == F.col("Code"), "left_semi").join(
        cohort, "LDSBusinessId").select(
        "LDSBusinessId", "DateOfBirth", "AgeInDays", "CoreConceptId", F.col("ClinicalEffectiveDate").alias("EventDate"),
        F.col("CohortRows").alias("Rows"))
    events = expand_counts(classify_events(rows, code_map).select(*EVENT_COLUMNS, "Events"), "Events")
    q = (events.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_event_table(spark: SparkSession, sink: str) -> DataFrame:
    """All events appended so far."""
    return spark.read.parquet(sink)


def run_dose_count_stream(observations: DataFrame, sources: Sources, as_of, table: str, checkpoint: str):
    """Counts correct administrations per dose row and month; each batch adds its own counts to ``table``."""
    def add(batch: DataFrame, batch_id: int):
        correct = event_counts(sources.with_observations(batch), as_of).where(
            is_correct_administration() & F.col("EventDate").isNotNull())
        counts = correct.groupBy("VaccineID", month_start("EventDate").alias("EventMonth")).agg(F.sum("Events").alias("Doses"))
        _write_batch(counts, table, batch_id)

    return _run(observations, add, checkpoint)


def read_dose_counts(spark: SparkSession, table: str) -> DataFrame:
    return _read_table(spark, table, DOSE_COUNTS).groupBy("VaccineID", "EventMonth").agg(F.sum("Doses").alias("Doses"))


def run_lockout_alert_stream(observations: DataFrame, sources: Sources, as_of, alerts: str, checkpoint: str):
    """Adds an alert to the table ``alerts`` each time a wrong product starts or extends a lockout."""
    def emit(batch: DataFrame, batch_id: int):
        wrong = event_counts(sources.with_observations(batch), as_of).where(
            is_incorrect() & F.col("EligibleAgainDate").isNotNull()
        )
        newest = wrong.groupBy(*LOCKOUT_KEYS).agg(F.max("EligibleAgainDate").alias("EligibleAgainDate"))
        before = _read_table(batch.sparkSession, alerts, ALERTS).where(F.col("Batch") < batch_id).groupBy(*LOCKOUT_KEYS).agg(
            F.max("EligibleAgainDate").alias("PreviousEligibleAgainDate"))
        previous = F.col("PreviousEligibleAgainDate")
        _write_batch(newest.join(before, LOCKOUT_KEYS, "left").where(previous.isNull() | (F.col("EligibleAgainDate") > previous)),
                     alerts, batch_id)

    return _run(observations, emit, checkpoint)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return _read_table(spark, alerts, ALERTS)


def read_lockouts(spark: SparkSession, alerts: str) -> DataFrame:
    """The latest lockout end per patient and dose row: that of its last alert."""
    return read_alerts(spark, alerts).groupBy(*LOCKOUT_KEYS).agg(F.max("EligibleAgainDate").alias("EligibleAgainDate"))


def run_status_refresh_stream(observations: DataFrame, sources: Sources, as_of, root: str, checkpoint: str):
    """Keeps the course status report current; :func:`read_status_report` reads it.

    Each batch adds its observations to ``root/log`` and the new report rows of the
    patients it touches to ``root/report``.
    """
    as_of = as_date(as_of)
    log, report = f"{root}/log", f"{root}/report"
    if _read_table(observations.sparkSession, report, REPORT).where("Batch = -1").isEmpty():
        # The report before any observation: every cohort patient due.
        _write_batch(_report_rows(sources.filter_observations(F.lit(False)), as_of), report, -1)

    def refresh(batch: DataFrame, batch_id: int):
        part = F.pmod(F.hash("LDSBusinessId"), F.lit(LOG_PARTS)).alias("Part")
        arrived = batch.select(*schemas.OBSERVATIONS.fieldNames(), part)
        _write_batch(arrived.repartition("Part"), log, batch_id, "Part")
        touched = batch.select("LDSBusinessId").distinct()
        parts = [r.Part for r in touched.select(part).distinct().collect()]  # LOG_PARTS at most
        known = batch.sparkSession.read.schema(LOG).parquet(log).where(F.col("Part").isin(parts) & (F.col("Batch") <= batch_id))
        subset = Sources(
            patients=sources.patients.join(touched, "LDSBusinessId", "left_semi"),
            observations=known.join(touched, "LDSBusinessId", "left_semi"),
            codes=sources.codes,
            schedule=sources.schedule,
        )
        # A touched patient without report rows keeps an empty row that hides older ones.
        _write_batch(touched.join(_report_rows(subset, as_of), "LDSBusinessId", "left"), report, batch_id)

    return _run(observations, refresh, checkpoint)


def read_status_report(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed report: of each patient, the rows of the last batch that touched them."""
    rows = _read_table(spark, f"{root}/report", REPORT)
    newest = rows.groupBy("LDSBusinessId").agg(F.max("Batch").alias("Batch"))
    return rows.join(newest, ["LDSBusinessId", "Batch"]).where("VaccineName IS NOT NULL").select(*REPORT_COLUMNS)


def _report_rows(sources: Sources, as_of) -> DataFrame:
    return expand_counts(course_status_counts(sources, as_of).select(*REPORT_COLUMNS, "Rows"), "Rows")
