-- Report rows and distinct patients per vaccine name and status.
WITH r AS ({{vaccination_status_report}})
SELECT VaccineName, VaccinationStatus, COUNT(*) AS ReportRows, COUNT(DISTINCT LDSBusinessId) AS Patients
FROM r GROUP BY VaccineName, VaccinationStatus
