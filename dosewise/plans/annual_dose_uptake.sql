-- Patients and doses per year for annual dose rows.
WITH ev AS ({{vaccine_events}})
SELECT e.VaccineID, CAST(year(e.EventDate) AS INTEGER) AS Year, COUNT(DISTINCT e.LDSBusinessId) AS Patients, COUNT(*) AS Doses
FROM ev e JOIN immunisation_schedule s ON s.VaccineID = e.VaccineID AND s.DoseNumber = 'Annual'
WHERE e.EventType = 'Administration' AND e.IncorrectVaccine = 'No' AND e.EventDate IS NOT NULL
GROUP BY 1, 2
