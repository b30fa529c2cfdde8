-- Doses a patient can have now with nothing recorded against them.
WITH c AS ({{patient_cohort}}), ev AS ({{vaccine_events}}),
acted AS (SELECT DISTINCT LDSBusinessId, VaccineID FROM ev
          WHERE (EventType = 'Administration' AND IncorrectVaccine = 'No')
             OR EventType IN ('Declined', 'Contraindicated') OR IncorrectVaccine = 'Yes'),
locks AS (SELECT LDSBusinessId, VaccineID, MAX(EligibleAgainDate) AS Until FROM ev WHERE IncorrectVaccine = 'Yes'
          GROUP BY LDSBusinessId, VaccineID),
rows AS (
    SELECT c.LDSBusinessId, s.VaccineID, s.VaccineName, s.DoseNumber,
           CAST(c.DateOfBirth + s.EligibleAgeFromDays AS DATE) AS EligibleFromDate,
           CAST(s.MaximumAgeDays - c.AgeInDays AS INTEGER) AS DaysLeft
    FROM c JOIN immunisation_schedule s ON c.AgeInDays >= s.EligibleAgeFromDays AND c.AgeInDays <= s.MaximumAgeDays
    LEFT JOIN locks l ON l.LDSBusinessId = c.LDSBusinessId AND l.VaccineID = s.VaccineID
    WHERE NOT (l.Until IS NOT NULL AND DATE '2025-01-01' < l.Until)
      AND NOT EXISTS (SELECT 1 FROM acted a WHERE a.LDSBusinessId = c.LDSBusinessId AND a.VaccineID = s.VaccineID)
)
SELECT LDSBusinessId, VaccineID, VaccineName, DoseNumber, EligibleFromDate, DaysLeft
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY LDSBusinessId, VaccineID ORDER BY EligibleFromDate, DaysLeft) AS rn FROM rows)
WHERE rn = 1
