"""Vaccine records that reports miss because an id or a code was typed in another way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.text import spelling_key
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.plans.codes import dose_code_map
from dosewise.plans.cohort import patient_cohort
from dosewise.sources.tables import Sources, active


def recoverable_vaccine_events(sources: Sources, as_of) -> DataFrame:
    """Observations that would be vaccine events under the cohort's and the schedule's spelling.

    Only records with a misspelt code meet the cohort by its spelling key. Of the
    many with an exact code, only those whose id is in no cohort row are looked at,
    and that is settled once per id, not per record.
    """
    codes = dose_code_map(sources.schedule, sources.codes).select("VaccineID", F.col("Code").alias("MatchedCode")).distinct()
    known = bounded_broadcast(codes.select(F.col("MatchedCode").alias("CoreConceptId"), F.lit(True).alias("ExactCode")).distinct())
    codes = bounded_broadcast(codes.withColumn("CodeKey", spelling_key("MatchedCode")))
    records = (
        active(sources.observations).withColumn("CodeKey", spelling_key("CoreConceptId")).join(codes, "CodeKey")
        .join(known, "CoreConceptId", "left")
        .select("ObservationId", F.col("LDSBusinessId").alias("RecordedId"), "VaccineID", "MatchedCode",
                F.col("CoreConceptId").alias("RecordedCode"), F.col("ClinicalEffectiveDate").alias("EventDate"), "ExactCode")
    )
    cohort = patient_cohort(sources.patients, as_of).select("LDSBusinessId").distinct().withColumn("IdKey", spelling_key("LDSBusinessId"))
    strays = (
        records.where("ExactCode").select("RecordedId").distinct()
        .join(cohort.select(F.col("LDSBusinessId").alias("RecordedId")), "RecordedId", "left_anti")
        .withColumn("IdKey", spelling_key("RecordedId")).join(cohort, "IdKey").select("RecordedId", "LDSBusinessId")
    )
    misspelt = records.where("ExactCode IS NULL").withColumn("IdKey", spelling_key("RecordedId")).join(cohort, "IdKey")
    columns = ["ObservationId", "LDSBusinessId", "VaccineID", "MatchedCode", "RecordedId", "RecordedCode", "EventDate"]
    return (misspelt.select(*columns).unionByName(records.where("ExactCode").join(strays, "RecordedId").select(*columns))
            .dropDuplicates(["ObservationId", "LDSBusinessId", "VaccineID", "MatchedCode"]))
