-- Wrong products per dose row.
WITH ev AS ({{vaccine_events}})
SELECT VaccineID, CodeUsed, COUNT(*) AS Events, COUNT(DISTINCT LDSBusinessId) AS Patients, MAX(EventDate) AS LatestEventDate
FROM ev WHERE IncorrectVaccine = 'Yes' GROUP BY VaccineID, CodeUsed
