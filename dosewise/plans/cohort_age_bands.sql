-- Cohort rows and patients per whole year of age.
WITH c AS ({{patient_cohort}})
SELECT CAST(floor(AgeInDays / 365.0) AS INTEGER) AS AgeYears, COUNT(*) AS Rows, COUNT(DISTINCT LDSBusinessId) AS Patients
FROM c GROUP BY 1
