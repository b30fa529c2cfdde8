-- Reached and completed patients per course.
WITH r AS ({{course_status_report}})
SELECT VaccineName, COUNT(DISTINCT LDSBusinessId) AS Reached,
       COUNT(DISTINCT CASE WHEN VaccinationStatus = 'Completed' THEN LDSBusinessId END) AS Completed,
       COUNT(DISTINCT CASE WHEN VaccinationStatus = 'Completed' THEN LDSBusinessId END) / COUNT(DISTINCT LDSBusinessId) AS Coverage
FROM r GROUP BY VaccineName
