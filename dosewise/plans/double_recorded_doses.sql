-- Same-day administered and drug records of one dose row.
WITH ev AS ({{vaccine_events}}),
x AS (SELECT e.*, e.CodeUsed = s.AdministeredClusterID AS IsAdm, e.CodeUsed = s.DrugClusterID AS IsDrug
      FROM ev e JOIN immunisation_schedule s ON s.VaccineID = e.VaccineID WHERE e.EventDate IS NOT NULL)
SELECT LDSBusinessId, VaccineID, EventDate, COUNT(*) FILTER (WHERE IsAdm OR IsDrug) AS Records
FROM x GROUP BY LDSBusinessId, VaccineID, EventDate
HAVING bool_or(IsAdm) AND bool_or(IsDrug)
