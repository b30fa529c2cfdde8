-- Classified vaccine event log with the producing cohort row's birth date,
-- written in the plain shape: an OR join over the
-- four role codes and a correlated test against the wrong-product tokens.
-- DuckDB dialect; tables are registered as views under their names.
WITH cohort AS ({{patient_cohort}}),
tokens AS (
    SELECT VaccineID, unnest(string_split(IncompatibleClusterIDs, ',')) AS Token
    FROM immunisation_schedule
    WHERE IncompatibleClusterIDs IS NOT NULL AND IncompatibleClusterIDs <> ''
),
matched AS (
    SELECT c.LDSBusinessId, c.DateOfBirth, s.*, l.ClusterID AS Code,
           o.ClinicalEffectiveDate AS EventDate,
           EXISTS (SELECT 1 FROM tokens t WHERE t.VaccineID = s.VaccineID AND t.Token = l.ClusterID) AS Wrong
    FROM observations o
    JOIN codes_lut l ON o.CoreConceptId = l.ClusterID
    JOIN immunisation_schedule s
      ON s.AdministeredClusterID = l.ClusterID OR s.DrugClusterID = l.ClusterID
      OR s.DeclinedClusterID = l.ClusterID OR s.ContraindicatedClusterID = l.ClusterID
    JOIN cohort c ON c.LDSBusinessId = o.LDSBusinessId
    WHERE o.IsDeleted = 0
)
SELECT LDSBusinessId, VaccineID, VaccineName, DoseNumber,
       CASE WHEN Code = AdministeredClusterID OR Code = DrugClusterID THEN 'Administration'
            WHEN Code = ContraindicatedClusterID THEN 'Contraindicated'
            ELSE 'Declined' END AS EventType,
       EventDate,
       CASE WHEN Code = AdministeredClusterID AND (EventDate - DateOfBirth) > MaximumAgeDays
            THEN 'Yes' ELSE 'No' END AS OutOfSchedule,
       CASE WHEN Wrong THEN 'Yes' ELSE 'No' END AS IncorrectVaccine,
       CASE WHEN Wrong THEN CAST(EventDate + to_months(COALESCE(IneligibilityPeriodMonths, 0)) AS DATE) END
           AS EligibleAgainDate,
       CASE WHEN Wrong THEN IncompatibleExplanation END AS IncompleteReason,
       Code AS CodeUsed,
       DateOfBirth
FROM matched
