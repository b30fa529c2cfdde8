-- The observation log without exact repeats.
SELECT DISTINCT ObservationId, LDSBusinessId, CoreConceptId, ClinicalEffectiveDate, IsDeleted, RecordedAt FROM observations
