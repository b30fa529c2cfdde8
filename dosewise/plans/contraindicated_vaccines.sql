-- Greatest contraindication code per patient and dose row.
WITH ev AS ({{vaccine_events}})
SELECT LDSBusinessId, VaccineID, MAX(CodeUsed) AS CodeUsed FROM ev WHERE EventType = 'Contraindicated'
GROUP BY LDSBusinessId, VaccineID
