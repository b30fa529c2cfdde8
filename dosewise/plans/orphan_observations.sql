-- Observation patient ids with no patients row.
SELECT LDSBusinessId, COUNT(*) AS Rows, MIN(RecordedAt) AS FirstRecorded, MAX(RecordedAt) AS LastRecorded
FROM observations o WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.LDSBusinessId = o.LDSBusinessId)
GROUP BY LDSBusinessId
