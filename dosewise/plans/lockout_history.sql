-- Last wrong-product date and latest lockout end per patient and dose row.
WITH ev AS ({{vaccine_events}})
SELECT LDSBusinessId, VaccineID, MAX(EventDate) AS LastIncorrectVaccineDate, MAX(EligibleAgainDate) AS EligibleAgainDate
FROM ev WHERE IncorrectVaccine = 'Yes' GROUP BY LDSBusinessId, VaccineID
