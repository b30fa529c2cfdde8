-- Share of reached patients who declined or are contraindicated, per course.
WITH r AS ({{course_status_report}})
SELECT VaccineName, COUNT(DISTINCT LDSBusinessId) AS Reached,
       COUNT(DISTINCT CASE WHEN VaccinationStatus = 'Declined' THEN LDSBusinessId END) AS Declined,
       COUNT(DISTINCT CASE WHEN VaccinationStatus = 'Contraindicated' THEN LDSBusinessId END) AS Contraindicated,
       COUNT(DISTINCT CASE WHEN VaccinationStatus = 'Declined' THEN LDSBusinessId END) / COUNT(DISTINCT LDSBusinessId) AS DeclineRate,
       COUNT(DISTINCT CASE WHEN VaccinationStatus = 'Contraindicated' THEN LDSBusinessId END) / COUNT(DISTINCT LDSBusinessId) AS ContraRate
FROM r GROUP BY VaccineName
