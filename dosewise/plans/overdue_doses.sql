-- Dose windows closed with nothing recorded.
WITH c AS ({{patient_cohort}}), ev AS ({{vaccine_events}}),
acted AS (SELECT DISTINCT LDSBusinessId, VaccineID FROM ev
          WHERE (EventType = 'Administration' AND IncorrectVaccine = 'No')
             OR EventType IN ('Declined', 'Contraindicated') OR IncorrectVaccine = 'Yes')
SELECT c.LDSBusinessId, s.VaccineID, s.VaccineName, MAX(CAST(c.DateOfBirth + s.MaximumAgeDays AS DATE)) AS WindowClosed
FROM c JOIN immunisation_schedule s ON c.AgeInDays >= s.EligibleAgeFromDays AND c.AgeInDays > s.MaximumAgeDays
WHERE NOT EXISTS (SELECT 1 FROM acted a WHERE a.LDSBusinessId = c.LDSBusinessId AND a.VaccineID = s.VaccineID)
GROUP BY c.LDSBusinessId, s.VaccineID, s.VaccineName
