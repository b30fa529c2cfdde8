-- Active records that match no cohort id and listed role code exactly, but do so in another spelling.
WITH roles AS (
    SELECT DISTINCT VaccineID, Code FROM (
        SELECT VaccineID, unnest([AdministeredClusterID, DrugClusterID, DeclinedClusterID, ContraindicatedClusterID]) AS Code
        FROM immunisation_schedule)
    WHERE Code IN (SELECT ClusterID FROM codes_lut)
),
cohort AS (SELECT DISTINCT LDSBusinessId AS Id FROM ({{patient_cohort}}) c)
SELECT DISTINCT o.ObservationId, c.Id AS LDSBusinessId, r.VaccineID, r.Code AS MatchedCode, o.LDSBusinessId AS RecordedId,
       o.CoreConceptId AS RecordedCode, o.ClinicalEffectiveDate AS EventDate
FROM observations o
JOIN cohort c ON lower(trim(c.Id, E' \t\r\n')) = lower(trim(o.LDSBusinessId, E' \t\r\n'))
JOIN roles r ON lower(trim(r.Code, E' \t\r\n')) = lower(trim(o.CoreConceptId, E' \t\r\n'))
WHERE o.IsDeleted = 0
  AND NOT (o.LDSBusinessId IN (SELECT Id FROM cohort) AND o.CoreConceptId IN (SELECT Code FROM roles))
