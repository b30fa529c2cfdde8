"""The patient cohort: active patients younger than the age limit on the evaluation date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.dates import age_in_days, as_date, date_lit
from dosewise.sources.tables import active

MAX_AGE_DAYS = 9125


def patient_cohort(patients: DataFrame, as_of, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """One row per active patients row with a birth date and ``AgeInDays < max_age_days``.

    Births after ``as_of`` give negative ages and stay. Repeated rows stay. The age
    bound is also written as a bound on the birth date, which Parquet can prune on.
    """
    as_of = as_date(as_of)
    return (
        active(patients)
        .where(F.col("DateOfBirth").isNotNull())
        .where(F.col("DateOfBirth") > F.date_sub(date_lit(as_of), max_age_days))
        .select(
            "LDSBusinessId",
            "DateOfBirth",
            age_in_days("DateOfBirth", date_lit(as_of)).alias("AgeInDays"),
        )
    )


def cohort_counts(patients: DataFrame, as_of, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """The cohort with identical rows folded into ``CohortRows``.

    Every downstream join multiplies by this count instead of by repeated rows.
    """
    return (
        patient_cohort(patients, as_of, max_age_days)
        .groupBy("LDSBusinessId", "DateOfBirth", "AgeInDays")
        .agg(F.count(F.lit(1)).alias("CohortRows"))
    )
