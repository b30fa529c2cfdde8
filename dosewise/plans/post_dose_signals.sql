-- Every dose paired with every later record of its patient.
WITH vaccine_codes AS (
    SELECT DISTINCT lower(trim(Code, E' \t\r\n')) AS Code FROM (
        SELECT unnest([AdministeredClusterID, DrugClusterID, DeclinedClusterID, ContraindicatedClusterID]
                      || COALESCE(string_split(IncompatibleClusterIDs, ','), [])) AS Code FROM immunisation_schedule)
    WHERE Code IS NOT NULL
),
doses AS (
    SELECT DISTINCT LDSBusinessId, VaccineName, EventDate FROM ({{course_events}}) e
    WHERE EventType = 'Administration' AND IncorrectVaccine = 'No' AND EventDate <= DATE '2025-01-01' - 84
),
gaps AS (
    SELECT d.VaccineName, o.CoreConceptId, o.LDSBusinessId, o.ClinicalEffectiveDate - d.EventDate AS Gap
    FROM observations o JOIN doses d ON d.LDSBusinessId = o.LDSBusinessId
    WHERE o.IsDeleted = 0 AND o.ClinicalEffectiveDate - d.EventDate BETWEEN 1 AND 84
      AND lower(trim(o.CoreConceptId, E' \t\r\n')) NOT IN (SELECT Code FROM vaccine_codes)
)
SELECT VaccineName, CoreConceptId, COUNT(DISTINCT LDSBusinessId) FILTER (Gap <= 42) AS After,
       COUNT(DISTINCT LDSBusinessId) FILTER (Gap > 42) AS Later, CASE WHEN Later > 0 THEN After / Later END AS Ratio
FROM gaps GROUP BY VaccineName, CoreConceptId
