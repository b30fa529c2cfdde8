-- Doses whose window opens within 28 days after 2025-01-01.
WITH c AS ({{patient_cohort}})
SELECT c.LDSBusinessId, s.VaccineID, s.VaccineName, s.DoseNumber,
       CAST(c.DateOfBirth + s.EligibleAgeFromDays AS DATE) AS DueDate
FROM c JOIN immunisation_schedule s
  ON c.DateOfBirth + s.EligibleAgeFromDays > DATE '2025-01-01'
 AND c.DateOfBirth + s.EligibleAgeFromDays <= DATE '2025-01-01' + 28
