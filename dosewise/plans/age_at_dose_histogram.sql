-- Weekly histogram of age at correct dated doses.
WITH e AS ({{_events_with_birth}})
SELECT VaccineID, CAST(floor((EventDate - DateOfBirth) / 7.0) AS INTEGER) AS AgeWeek, COUNT(*) AS Doses
FROM e WHERE EventType = 'Administration' AND IncorrectVaccine = 'No' AND EventDate IS NOT NULL
GROUP BY 1, 2
