-- Days between consecutive correct dated course administrations.
WITH e AS ({{course_events}}),
a AS (SELECT LDSBusinessId, VaccineName, EventDate,
             LAG(EventDate) OVER (PARTITION BY LDSBusinessId, VaccineName ORDER BY EventDate, CodeUsed) AS PreviousDate
      FROM e WHERE EventType = 'Administration' AND IncorrectVaccine = 'No' AND EventDate IS NOT NULL)
SELECT LDSBusinessId, VaccineName, EventDate, PreviousDate, CAST(EventDate - PreviousDate AS INTEGER) AS IntervalDays
FROM a WHERE PreviousDate IS NOT NULL
