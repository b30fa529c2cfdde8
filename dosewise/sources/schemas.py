"""Declared schemas of the source tables.

Every reader in the library binds these schemas instead of inferring one, so a
file whose columns drift fails loudly at the scan rather than deep in a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PATIENTS = StructType(
    [
        StructField("LDSBusinessId", StringType()),
        StructField("DateOfBirth", DateType()),
        StructField("IsDeleted", IntegerType()),
    ]
)

OBSERVATIONS = StructType(
    [
        StructField("ObservationId", LongType()),
        StructField("LDSBusinessId", StringType()),
        StructField("CoreConceptId", StringType()),
        StructField("ClinicalEffectiveDate", DateType()),
        StructField("IsDeleted", IntegerType()),
        StructField("RecordedAt", TimestampType()),
    ]
)

CODES = StructType(
    [
        StructField("ClusterID", StringType()),
        StructField("ClusterDescription", StringType()),
    ]
)

REGISTRATIONS = StructType(
    [
        StructField("RegistrationId", LongType()),
        StructField("LDSBusinessId", StringType()),
        StructField("PracticeCode", StringType()),
        StructField("RegisteredFrom", DateType()),
        StructField("RegisteredTo", DateType()),
    ]
)

# The rule table: one row per dose, 21 columns in their stored order.
SCHEDULE = StructType(
    [
        StructField("VaccineID", IntegerType()),
        StructField("VaccineName", StringType()),
        StructField("DoseNumber", StringType()),
        StructField("DiseasesProtectedAgainst", StringType()),
        StructField("VaccineCode", StringType()),
        StructField("TradeName", StringType()),
        StructField("AdministrationRoute", StringType()),
        StructField("ScheduleAge", StringType()),
        StructField("MinimumAgeDays", IntegerType()),
        StructField("MaximumAgeDays", IntegerType()),
        StructField("MinimumIntervalDays", IntegerType()),
        StructField("NextDoseVaccineID", IntegerType()),
        StructField("EligibleAgeFromDays", IntegerType()),
        StructField("EligibleAgeToDays", IntegerType()),
        StructField("AdministeredClusterID", StringType()),
        StructField("DrugClusterID", StringType()),
        StructField("DeclinedClusterID", StringType()),
        StructField("ContraindicatedClusterID", StringType()),
        StructField("IncompatibleClusterIDs", StringType()),
        StructField("IneligibilityPeriodMonths", IntegerType()),
        StructField("IncompatibleExplanation", StringType()),
    ]
)

ROLE_COLUMNS = (
    "AdministeredClusterID",
    "DrugClusterID",
    "DeclinedClusterID",
    "ContraindicatedClusterID",
)
