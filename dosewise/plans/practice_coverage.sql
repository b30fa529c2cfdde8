-- Course completion per practice on 2025-01-01.
WITH mine AS (
    SELECT LDSBusinessId, PracticeCode FROM registrations
    WHERE RegisteredFrom <= DATE '2025-01-01' AND COALESCE(RegisteredTo, DATE '9999-01-01') >= DATE '2025-01-01'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY LDSBusinessId ORDER BY RegisteredFrom DESC, RegistrationId DESC) = 1
)
SELECT PracticeCode, VaccineName, COUNT(DISTINCT r.LDSBusinessId) AS Reached,
       COUNT(DISTINCT r.LDSBusinessId) FILTER (VaccinationStatus = 'Completed') AS Completed, Completed / Reached AS Coverage
FROM ({{course_status_report}}) r LEFT JOIN mine m ON m.LDSBusinessId = r.LDSBusinessId
GROUP BY PracticeCode, VaccineName
