"""Typed readers for the patient register, observation log, code lookup and schedule.

Readers bind the declared schemas of :mod:`dosewise.sources.schemas`; a file whose
column types disagree fails at the scan. Nothing is filtered here, so later plans
see every stored row, and Catalyst pushes their predicates into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.sources import schemas


def _read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    # A declared schema on a Parquet read makes Spark check each file footer
    # against it, so a column of the wrong type fails instead of being coerced. A
    # missing column would be read as nulls, so the names are compared here.
    missing = set(schema.fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def read_patients(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, schemas.PATIENTS)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, schemas.OBSERVATIONS)


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, schemas.CODES)


def read_registrations(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, schemas.REGISTRATIONS)


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Reads the schedule from Parquet, or from CSV when the path ends in ``.csv``."""
    if path.lower().endswith(".csv"):
        return load_schedule_csv(spark, path)
    return _read_parquet(spark, path, schemas.SCHEDULE)


def load_schedule_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a schedule CSV: header row, quoted commas, ``NULL`` or empty as null.

    ``FAILFAST`` aborts the read on any row that does not fit the schema.
    """
    return (
        spark.read.option("header", True)
        .option("nullValue", "NULL")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .schema(schemas.SCHEDULE)
        .csv(path)
    )


def scan_observations(observations: DataFrame) -> DataFrame:
    """The observation columns later plans consume, exactly as stored."""
    return observations.select(
        "LDSBusinessId", "CoreConceptId", "ClinicalEffectiveDate", "IsDeleted"
    )


@dataclass(frozen=True)
class Sources:
    """The four inputs of every immunisation plan, as lazy DataFrames."""

    patients: DataFrame
    observations: DataFrame
    codes: DataFrame
    schedule: DataFrame

    def with_observations(self, observations: DataFrame) -> "Sources":
        return replace(self, observations=observations)

    def filter_observations(self, condition: Column) -> "Sources":
        return replace(self, observations=self.observations.where(condition))


def check_schedule(schedule: DataFrame) -> None:
    """Raises ``ValueError`` if a ``VaccineID`` is null or repeated, or an age limit is missing."""
    no_limit = F.col("EligibleAgeFromDays").isNull() | F.col("MaximumAgeDays").isNull()
    bad = (
        schedule.groupBy("VaccineID")
        .agg(F.count(F.lit(1)).alias("Rows"), F.max(no_limit).alias("NoLimit"))
        .where(F.col("VaccineID").isNull() | (F.col("Rows") > 1) | F.col("NoLimit"))
        .orderBy("VaccineID")
        .first()
    )
    if bad is None:
        return
    if bad["VaccineID"] is None:
        raise ValueError("schedule row without VaccineID")
    problem = "is repeated" if bad["Rows"] > 1 else "lacks an age limit"
    raise ValueError(f"schedule: VaccineID {bad['VaccineID']} {problem}")


def load_sources(spark: SparkSession, source_dir: str, checked: bool = True) -> Sources:
    """Reads ``patients``, ``observations``, ``codes_lut`` and ``immunisation_schedule``
    Parquet tables from one folder.

    Every result depends on the schedule, so a schedule that breaks
    :func:`check_schedule` is refused here, unless ``checked`` is false.
    """
    sources = Sources(
        patients=read_patients(spark, os.path.join(source_dir, "patients.parquet")),
        observations=read_observations(
            spark, os.path.join(source_dir, "observations.parquet")
        ),
        codes=read_codes(spark, os.path.join(source_dir, "codes_lut.parquet")),
        schedule=read_schedule(
            spark, os.path.join(source_dir, "immunisation_schedule.parquet")
        ),
    )
    if checked:
        check_schedule(sources.schedule)
    return sources


def active(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted. A null flag is not ``0``, so it drops too."""
    return df.where(F.col("IsDeleted") == 0)
