-- Correct dated administrations per dose row and month of event.
WITH e AS ({{vaccine_events}})
SELECT VaccineID, CAST(date_trunc('month', EventDate) AS DATE) AS EventMonth, COUNT(*) AS Doses
FROM e WHERE EventType = 'Administration' AND IncorrectVaccine = 'No' AND EventDate IS NOT NULL
GROUP BY 1, 2
