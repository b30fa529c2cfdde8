-- Independent maxima over wrong-product events per patient and dose row.
WITH ev AS ({{vaccine_events}})
SELECT LDSBusinessId, VaccineID, MAX(EventDate) AS LastIncorrectDate, MAX(EligibleAgainDate) AS EligibleAgainDate,
       MAX(IncompleteReason) AS IncompleteReason, MAX(CodeUsed) AS CodeUsed
FROM ev WHERE IncorrectVaccine = 'Yes' GROUP BY LDSBusinessId, VaccineID
