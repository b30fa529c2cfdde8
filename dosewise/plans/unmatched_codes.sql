-- Active observation codes absent from the lookup.
SELECT CoreConceptId, COUNT(*) AS Rows, COUNT(DISTINCT LDSBusinessId) AS Patients
FROM observations o
WHERE IsDeleted = 0 AND CoreConceptId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM codes_lut l WHERE l.ClusterID = o.CoreConceptId)
GROUP BY CoreConceptId
