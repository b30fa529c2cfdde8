-- Administrations sooner after the previous one than their dose's minimum interval.
WITH e AS ({{_course_events_with_birth}}),
a AS (SELECT LDSBusinessId, VaccineName, DoseNumber, EventDate,
             LAG(EventDate) OVER (PARTITION BY LDSBusinessId, VaccineName
                                  ORDER BY EventDate, CodeUsed, DateOfBirth, DoseNumber) AS PreviousDate
      FROM e WHERE EventType = 'Administration' AND IncorrectVaccine = 'No' AND EventDate IS NOT NULL),
d AS (SELECT VaccineName, DoseNumber, arg_min(MinimumIntervalDays, VaccineID) AS MinimumIntervalDays
      FROM immunisation_schedule GROUP BY VaccineName, DoseNumber)
SELECT a.LDSBusinessId, a.VaccineName, a.DoseNumber, a.EventDate,
       CAST(a.EventDate - a.PreviousDate AS INTEGER) AS IntervalDays, d.MinimumIntervalDays
FROM a JOIN d ON d.VaccineName = a.VaccineName AND d.DoseNumber = a.DoseNumber
WHERE a.PreviousDate IS NOT NULL AND a.EventDate - a.PreviousDate < d.MinimumIntervalDays
