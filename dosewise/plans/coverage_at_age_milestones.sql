-- Completion of each course by 365, 730 and 1825 days of age.
WITH c AS ({{patient_cohort}}), evb AS ({{_course_events_with_birth}}),
ms AS (SELECT unnest([365, 730, 1825]) AS MilestoneDays),
crs AS (SELECT VaccineName, COUNT(*) AS K, MIN(EligibleAgeFromDays) AS FromDays FROM immunisation_schedule GROUP BY VaccineName),
frame AS (SELECT ms.MilestoneDays, crs.VaccineName, crs.K FROM ms JOIN crs ON crs.FromDays < ms.MilestoneDays),
elig AS (SELECT DISTINCT ms.MilestoneDays, c.LDSBusinessId FROM c JOIN ms ON c.AgeInDays >= ms.MilestoneDays),
done AS (
    SELECT f.MilestoneDays, f.VaccineName, e.LDSBusinessId
    FROM frame f JOIN evb e ON e.VaccineName = f.VaccineName
    WHERE e.EventType = 'Administration' AND e.IncorrectVaccine = 'No' AND e.EventDate IS NOT NULL
      AND e.EventDate <= e.DateOfBirth + f.MilestoneDays
    GROUP BY f.MilestoneDays, f.VaccineName, e.LDSBusinessId, f.K
    HAVING COUNT(*) >= f.K
),
counted AS (
    SELECT f.MilestoneDays, f.VaccineName,
           (SELECT COUNT(*) FROM elig WHERE elig.MilestoneDays = f.MilestoneDays) AS Eligible,
           (SELECT COUNT(*) FROM done d JOIN elig ON elig.MilestoneDays = d.MilestoneDays AND elig.LDSBusinessId = d.LDSBusinessId
             WHERE d.MilestoneDays = f.MilestoneDays AND d.VaccineName = f.VaccineName) AS Completed
    FROM frame f
)
SELECT MilestoneDays, VaccineName, Eligible, Completed, CASE WHEN Eligible > 0 THEN Completed / Eligible END AS Coverage
FROM counted
