"""Code handling: the lookup, the schedule's role codes and its wrong-product lists.

The schedule holds four role codes per dose row and a comma-separated list of
wrong products. Matching an observation against "any of the four roles" is an
OR condition that Spark can only plan as a nested-loop join; unpivoting the
roles into one ``(dose row, code)`` table first turns it into an equi-join
against a table of at most four rows per dose row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.functions.labels import ADMINISTRATION, CONTRAINDICATED, DECLINED
from dosewise.operators.broadcast import bounded_broadcast
from dosewise.sources.tables import active


def incompatible_tokens(list_col: str = "IncompatibleClusterIDs") -> F.Column:
    """Tokens of a comma list, untrimmed, repeats and empty tokens kept.

    Null or empty lists give an empty array.
    """
    c = F.col(list_col)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(
        F.split(c, ",", -1)
    )


def expand_incompatible_codes(schedule: DataFrame) -> DataFrame:
    """One row per dose row and token of its wrong-product list."""
    return schedule.select(
        "VaccineID",
        "VaccineName",
        "DoseNumber",
        F.explode(incompatible_tokens()).alias("IncompatibleClusterID"),
    )


def lookup_counts(codes: DataFrame) -> DataFrame:
    """Rows of the code lookup per ``ClusterID``; a code listed twice counts two."""
    return codes.groupBy("ClusterID").agg(F.count(F.lit(1)).alias("LookupRows"))


def coded_observations(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Active observations joined to each lookup row carrying their exact code."""
    lut = bounded_broadcast(codes.select("ClusterID"))
    obs = active(observations)
    return obs.join(lut, obs["CoreConceptId"] == lut["ClusterID"], "inner").select(
        "ObservationId", "LDSBusinessId", "CoreConceptId", "ClinicalEffectiveDate"
    )


def dose_code_map(schedule: DataFrame, codes: DataFrame) -> DataFrame:
    """Every (dose row, lookup code) pair where the code is one of the row's role codes.

    ``EventType`` follows the first matching role: administered or drug code,
    then contraindicated, then declined. ``IsIncorrect`` marks a code that is also
    a token of the row's wrong-product list, and ``LookupRows`` is how many lookup
    rows carry the code (each one yields its own event).
    """
    adm, drug = F.col("AdministeredClusterID"), F.col("DrugClusterID")
    dec, contra = F.col("DeclinedClusterID"), F.col("ContraindicatedClusterID")
    roles = schedule.select(
        "*",
        F.explode(
            F.array_distinct(F.filter(F.array(adm, drug, dec, contra), lambda x: x.isNotNull()))
        ).alias("Code"),
    )
    code = F.col("Code")
    # Both sides are rule-sized; Spark's own size estimate picks the join.
    return roles.join(lookup_counts(codes), code == F.col("ClusterID")).select(
        "Code",
        "VaccineID",
        "VaccineName",
        "DoseNumber",
        F.when((code == adm) | (code == drug), F.lit(ADMINISTRATION))
        .when(code == contra, F.lit(CONTRAINDICATED))
        .otherwise(F.lit(DECLINED))
        .alias("EventType"),
        (code == adm).alias("IsAdministeredCode"),
        F.coalesce(code == drug, F.lit(False)).alias("IsDrugCode"),
        F.array_contains(incompatible_tokens(), code).alias("IsIncorrect"),
        F.coalesce(F.col("IneligibilityPeriodMonths"), F.lit(0)).alias("LockoutMonths"),
        F.col("IncompatibleExplanation"),
        "MaximumAgeDays",
        "LookupRows",
    )
