-- Full observation rows delivered more than once.
SELECT ObservationId, LDSBusinessId, CoreConceptId, ClinicalEffectiveDate, IsDeleted, RecordedAt, COUNT(*) AS Copies
FROM observations GROUP BY ALL HAVING COUNT(*) >= 2
