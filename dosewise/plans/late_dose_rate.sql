-- Administered-code doses per dose row and the share given late.
WITH ev AS ({{vaccine_events}})
SELECT e.VaccineID, e.VaccineName, COUNT(*) AS Administered,
       COUNT(*) FILTER (WHERE e.OutOfSchedule = 'Yes') AS Late,
       COUNT(*) FILTER (WHERE e.OutOfSchedule = 'Yes') / COUNT(*) AS LateShare
FROM ev e JOIN immunisation_schedule s ON s.VaccineID = e.VaccineID
WHERE e.EventType = 'Administration' AND e.CodeUsed = s.AdministeredClusterID
GROUP BY e.VaccineID, e.VaccineName
