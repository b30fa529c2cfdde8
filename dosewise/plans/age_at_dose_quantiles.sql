-- Nearest-rank median and 90th percentile of age at correct dated doses.
WITH e AS ({{_events_with_birth}}),
a AS (SELECT VaccineID, CAST(EventDate - DateOfBirth AS INTEGER) AS Age FROM e
      WHERE EventType = 'Administration' AND IncorrectVaccine = 'No' AND EventDate IS NOT NULL),
r AS (SELECT VaccineID, Age, ROW_NUMBER() OVER (PARTITION BY VaccineID ORDER BY Age) AS rn,
             COUNT(*) OVER (PARTITION BY VaccineID) AS n FROM a)
SELECT VaccineID, MAX(n) AS Doses, MIN(Age) AS MinAgeDays,
       MIN(Age) FILTER (WHERE rn >= CEIL(n * 0.5)) AS MedianAgeDays,
       MIN(Age) FILTER (WHERE rn >= CEIL(n * 0.9)) AS P90AgeDays,
       MAX(Age) AS MaxAgeDays
FROM r GROUP BY VaccineID
