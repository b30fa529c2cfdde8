-- Course-level event log.
SELECT LDSBusinessId, VaccineID, VaccineName, DoseNumber, EventType, EventDate, OutOfSchedule,
       IncorrectVaccine, EligibleAgainDate, IncompleteReason, CodeUsed
FROM ({{_course_events_with_birth}}) e
