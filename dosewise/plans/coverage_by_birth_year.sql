-- Course completion by year of birth.
WITH r AS ({{course_status_report}}),
y AS (SELECT DISTINCT LDSBusinessId, CAST(year(DateOfBirth) AS INTEGER) AS BirthYear FROM ({{patient_cohort}}) c)
SELECT y.BirthYear, r.VaccineName, COUNT(DISTINCT r.LDSBusinessId) AS Reached,
       COUNT(DISTINCT CASE WHEN r.VaccinationStatus = 'Completed' THEN r.LDSBusinessId END) AS Completed,
       COUNT(DISTINCT CASE WHEN r.VaccinationStatus = 'Completed' THEN r.LDSBusinessId END) / COUNT(DISTINCT r.LDSBusinessId) AS Coverage
FROM r JOIN y ON y.LDSBusinessId = r.LDSBusinessId GROUP BY y.BirthYear, r.VaccineName
