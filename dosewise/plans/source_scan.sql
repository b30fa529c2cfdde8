-- The observation columns later jobs read, as stored.
SELECT LDSBusinessId, CoreConceptId, ClinicalEffectiveDate, IsDeleted FROM observations
