-- Lockouts that end before the dose's window closes, for doses not given, declined or contraindicated since.
WITH ev AS ({{vaccine_events}})
SELECT g.LDSBusinessId, g.VaccineID, g.VaccineName, g.DoseNumber, g.EligibleAgainDate, g.Closes AS WindowCloses,
       CAST(g.Closes - GREATEST(DATE '2025-01-01', g.EligibleAgainDate) AS INTEGER) AS DaysLeft
FROM (
    SELECT e.LDSBusinessId, e.VaccineID, e.VaccineName, e.DoseNumber, e.EligibleAgainDate,
           MAX(c.DateOfBirth + s.MaximumAgeDays) AS Closes
    FROM ({{eligible_vaccinations}}) e
    JOIN immunisation_schedule s ON s.VaccineID = e.VaccineID
    JOIN ({{patient_cohort}}) c ON c.LDSBusinessId = e.LDSBusinessId AND c.AgeInDays >= s.EligibleAgeFromDays
    GROUP BY ALL
) g
WHERE g.EligibleAgainDate <= g.Closes AND g.Closes >= DATE '2025-01-01'
  AND NOT EXISTS (
      SELECT 1 FROM ev WHERE ev.LDSBusinessId = g.LDSBusinessId AND ev.VaccineID = g.VaccineID
      AND (ev.EventType <> 'Administration' OR (ev.IncorrectVaccine = 'No' AND ev.EventDate >= g.EligibleAgainDate)))
