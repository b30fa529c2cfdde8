-- Date and age at which each patient completed each course.
WITH e AS ({{course_events}}),
k AS (SELECT VaccineName, COUNT(*) AS K FROM immunisation_schedule GROUP BY VaccineName),
a AS (SELECT e.LDSBusinessId, e.VaccineName, e.EventDate, k.K,
             ROW_NUMBER() OVER (PARTITION BY e.LDSBusinessId, e.VaccineName ORDER BY e.EventDate) AS rn
      FROM e JOIN k ON k.VaccineName = e.VaccineName
      WHERE e.EventType = 'Administration' AND e.IncorrectVaccine = 'No' AND e.EventDate IS NOT NULL),
b AS (SELECT LDSBusinessId, MIN(DateOfBirth) AS Birth FROM ({{patient_cohort}}) c GROUP BY LDSBusinessId)
SELECT a.LDSBusinessId, a.VaccineName, a.EventDate AS CompletedOn, CAST(a.EventDate - b.Birth AS INTEGER) AS AgeDaysAtCompletion
FROM a JOIN b ON b.LDSBusinessId = a.LDSBusinessId WHERE a.rn = a.K
