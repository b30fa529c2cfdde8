-- Patients with fewer doses against polio than their age calls for on 2025-01-01.
WITH protecting AS (SELECT * FROM immunisation_schedule WHERE contains(lower(DiseasesProtectedAgainst), 'polio')),
people AS (SELECT LDSBusinessId, MAX(AgeInDays) AS Age FROM ({{patient_cohort}}) c GROUP BY ALL),
expected AS (
    SELECT p.LDSBusinessId, COUNT(*) AS ExpectedDoses FROM people p JOIN protecting s ON s.EligibleAgeFromDays <= p.Age GROUP BY ALL
),
ev AS (SELECT * FROM ({{course_events}}) e WHERE VaccineName IN (SELECT VaccineName FROM protecting)),
given AS (
    SELECT LDSBusinessId, COUNT(*) AS N, MAX(EventDate) AS LastDate FROM (
        SELECT DISTINCT LDSBusinessId, VaccineName, EventDate FROM ev
        WHERE EventType = 'Administration' AND IncorrectVaccine = 'No' AND EventDate <= DATE '2025-01-01')
    GROUP BY ALL
)
SELECT e.LDSBusinessId, e.ExpectedDoses, COALESCE(g.N, 0) AS GivenDoses, g.LastDate AS LastDoseDate,
       e.LDSBusinessId IN (SELECT LDSBusinessId FROM ev WHERE EventType = 'Contraindicated') AS Contraindicated
FROM expected e LEFT JOIN given g ON g.LDSBusinessId = e.LDSBusinessId
WHERE COALESCE(g.N, 0) < e.ExpectedDoses
