-- Children at risk of a first dose at every age at which someone has one, by comparing each child with each age.
WITH stays AS ({{registration_timeline}}),
children AS (
    SELECT LDSBusinessId, Born, CAST(Until - Born AS INTEGER) AS Followed FROM (
        SELECT c.LDSBusinessId, MAX(c.DateOfBirth) AS Born,
               LEAST(DATE '2025-01-01', COALESCE(MAX(s.Until), DATE '2025-01-01')) AS Until
        FROM ({{patient_cohort}}) c
        LEFT JOIN (SELECT LDSBusinessId, MAX(COALESCE(ToDate, DATE '9999-01-01')) AS Until FROM stays GROUP BY ALL) s
          ON s.LDSBusinessId = c.LDSBusinessId
        GROUP BY c.LDSBusinessId)
    WHERE Until >= Born
),
firsts AS (
    SELECT e.VaccineName, e.LDSBusinessId, CAST(MIN(e.EventDate - c.Born) AS INTEGER) AS Age
    FROM ({{course_events}}) e JOIN children c ON c.LDSBusinessId = e.LDSBusinessId
    WHERE e.EventType = 'Administration' AND e.IncorrectVaccine = 'No' AND e.EventDate - c.Born BETWEEN 0 AND c.Followed
    GROUP BY ALL
),
ages AS (SELECT VaccineName, Age, COUNT(*) AS N FROM firsts GROUP BY ALL),
counts AS (
    SELECT a.VaccineName, a.Age, a.N, COUNT(*) AS AtRisk
    FROM ages a JOIN children c ON c.Followed >= a.Age
    LEFT JOIN firsts f ON f.VaccineName = a.VaccineName AND f.LDSBusinessId = c.LDSBusinessId
    WHERE f.Age IS NULL OR f.Age >= a.Age
    GROUP BY ALL
)
SELECT VaccineName, Age AS AgeDays, AtRisk, N AS FirstDoses,
       PRODUCT(1 - N / AtRisk) OVER (PARTITION BY VaccineName ORDER BY Age) AS ShareWithout
FROM counts
