-- Patients with more than 100 administration events.
WITH ev AS ({{vaccine_events}})
SELECT LDSBusinessId, COUNT(*) AS Administrations, COUNT(DISTINCT VaccineID) AS DoseRows
FROM ev WHERE EventType = 'Administration' GROUP BY LDSBusinessId HAVING COUNT(*) > 100
