-- Cumulative share of patients aged 365 days or more with a first correct dose by each week of age.
WITH c AS ({{patient_cohort}}), e AS ({{_course_events_with_birth}}),
p AS (SELECT DISTINCT LDSBusinessId FROM c WHERE AgeInDays >= 365),
f AS (SELECT e.VaccineName, e.LDSBusinessId, MIN(e.EventDate - e.DateOfBirth) AS FirstAge
      FROM e JOIN p ON p.LDSBusinessId = e.LDSBusinessId
      WHERE e.EventType = 'Administration' AND e.IncorrectVaccine = 'No' AND e.EventDate IS NOT NULL
      GROUP BY e.VaccineName, e.LDSBusinessId),
w AS (SELECT DISTINCT s.VaccineName, g.W AS AgeWeek FROM immunisation_schedule s, range(0, 53) g(W))
SELECT VaccineName, AgeWeek, Patients, Vaccinated, CASE WHEN Patients > 0 THEN Vaccinated / Patients END AS Share
FROM (
    SELECT w.VaccineName, CAST(w.AgeWeek AS INTEGER) AS AgeWeek, (SELECT COUNT(*) FROM p) AS Patients,
           (SELECT COUNT(*) FROM f WHERE f.VaccineName = w.VaccineName AND f.FirstAge <= 7 * w.AgeWeek + 6) AS Vaccinated
    FROM w
) x
