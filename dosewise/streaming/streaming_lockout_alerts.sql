-- Latest lockout end per patient and dose row among wrong-product events.
WITH e AS ({{vaccine_events}})
SELECT LDSBusinessId, VaccineID, MAX(EligibleAgainDate) AS EligibleAgainDate
FROM e WHERE IncorrectVaccine = 'Yes' AND EligibleAgainDate IS NOT NULL GROUP BY LDSBusinessId, VaccineID
