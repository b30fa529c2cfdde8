-- Course eligibility grid: as the dose-row grid, but a wrong product locks
-- every dose row of its course.
WITH cohort AS ({{patient_cohort}}),
ev AS ({{course_events}}),
locks AS (
    SELECT LDSBusinessId, VaccineName, MAX(EligibleAgainDate) AS EligibleAgainDate
    FROM ev WHERE IncorrectVaccine = 'Yes' GROUP BY LDSBusinessId, VaccineName
)
SELECT c.LDSBusinessId, s.VaccineID, s.VaccineName, s.DoseNumber,
       CAST(c.DateOfBirth + s.EligibleAgeFromDays AS DATE) AS EligibleFromDate,
       CAST(c.DateOfBirth + s.EligibleAgeToDays AS DATE) AS EligibleToDate,
       s.MaximumAgeDays,
       CASE WHEN l.EligibleAgainDate IS NOT NULL AND DATE '2025-01-01' < l.EligibleAgainDate THEN 'No'
            WHEN c.AgeInDays <= s.MaximumAgeDays THEN 'Yes'
            ELSE 'No' END AS CurrentlyEligible,
       l.EligibleAgainDate
FROM cohort c
JOIN immunisation_schedule s ON c.AgeInDays >= s.EligibleAgeFromDays
LEFT JOIN locks l ON l.LDSBusinessId = c.LDSBusinessId AND l.VaccineName = s.VaccineName
