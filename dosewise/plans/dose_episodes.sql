-- Runs of course administrations at most 14 days apart.
WITH e AS ({{course_events}}),
a AS (SELECT LDSBusinessId, VaccineName, EventDate,
             LAG(EventDate) OVER (PARTITION BY LDSBusinessId, VaccineName ORDER BY EventDate) AS Prev
      FROM e WHERE EventType = 'Administration' AND IncorrectVaccine = 'No' AND EventDate IS NOT NULL),
b AS (SELECT *, SUM(CASE WHEN Prev IS NULL OR EventDate - Prev > 14 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY LDSBusinessId, VaccineName ORDER BY EventDate
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS EpisodeNumber FROM a)
SELECT LDSBusinessId, VaccineName, CAST(EpisodeNumber AS INTEGER) AS EpisodeNumber,
       MIN(EventDate) AS StartDate, MAX(EventDate) AS EndDate, COUNT(*) AS Records
FROM b GROUP BY LDSBusinessId, VaccineName, EpisodeNumber
