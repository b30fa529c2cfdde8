-- One row of source defect counts.
SELECT
  (SELECT COUNT(*) FROM patients) AS PatientRows,
  (SELECT COUNT(*) FROM patients WHERE IsDeleted = 1) AS DeletedPatients,
  (SELECT COUNT(*) FROM patients WHERE IsDeleted IS NULL) AS NullFlagPatients,
  (SELECT COUNT(*) FROM patients WHERE DateOfBirth IS NULL) AS NullBirthDates,
  (SELECT COUNT(*) FROM patients WHERE DateOfBirth > DATE '2025-01-01') AS FutureBirths,
  (SELECT COUNT(*) FROM (SELECT LDSBusinessId FROM patients GROUP BY 1 HAVING COUNT(*) > 1)) AS RepeatedPatientIds,
  (SELECT COUNT(*) FROM observations) AS ObservationRows,
  (SELECT COUNT(*) FROM observations WHERE IsDeleted = 1) AS DeletedObservations,
  (SELECT COUNT(*) FROM observations WHERE IsDeleted IS NULL) AS NullFlagObservations,
  (SELECT COUNT(*) FROM observations WHERE ClinicalEffectiveDate IS NULL) AS UndatedObservations,
  (SELECT COUNT(*) FROM observations) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM observations)) AS RepeatedObservationRows,
  (SELECT COUNT(*) FROM observations o WHERE IsDeleted = 0 AND CoreConceptId IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM codes_lut l WHERE l.ClusterID = o.CoreConceptId)) AS UnmatchedCodeRows
