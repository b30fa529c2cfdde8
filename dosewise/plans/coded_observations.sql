-- Active observations joined to each lookup row with their exact code.
SELECT o.ObservationId, o.LDSBusinessId, o.CoreConceptId, o.ClinicalEffectiveDate
FROM observations o JOIN codes_lut l ON o.CoreConceptId = l.ClusterID
WHERE o.IsDeleted = 0
