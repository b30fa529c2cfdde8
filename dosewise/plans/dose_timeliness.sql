-- Correct course administrations early, on time, late or undated for their dose.
WITH e AS ({{_course_events_with_birth}}),
d AS (SELECT VaccineName, DoseNumber, arg_min(EligibleAgeFromDays, VaccineID) AS Lo, arg_min(MaximumAgeDays, VaccineID) AS Hi
      FROM immunisation_schedule GROUP BY VaccineName, DoseNumber),
x AS (SELECT e.VaccineName, e.DoseNumber, e.EventDate - e.DateOfBirth AS Age, d.Lo, d.Hi, e.EventDate
      FROM e JOIN d ON d.VaccineName = e.VaccineName AND d.DoseNumber = e.DoseNumber
      WHERE e.EventType = 'Administration' AND e.IncorrectVaccine = 'No')
SELECT VaccineName, DoseNumber,
       COUNT(*) FILTER (WHERE EventDate IS NOT NULL AND Age < Lo) AS Early,
       COUNT(*) FILTER (WHERE EventDate IS NOT NULL AND Age >= Lo AND Age <= Hi) AS OnTime,
       COUNT(*) FILTER (WHERE EventDate IS NOT NULL AND Age > Hi) AS Late,
       COUNT(*) FILTER (WHERE EventDate IS NULL) AS Undated
FROM x GROUP BY VaccineName, DoseNumber
