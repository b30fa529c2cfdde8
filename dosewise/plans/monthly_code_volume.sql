-- Monthly active vaccine-code observations per code.
WITH r AS (SELECT AdministeredClusterID AS Code FROM immunisation_schedule UNION SELECT DrugClusterID FROM immunisation_schedule
           UNION SELECT DeclinedClusterID FROM immunisation_schedule UNION SELECT ContraindicatedClusterID FROM immunisation_schedule)
SELECT CAST(date_trunc('month', ClinicalEffectiveDate) AS DATE) AS Month, CoreConceptId, COUNT(*) AS Rows
FROM observations o
WHERE IsDeleted = 0 AND ClinicalEffectiveDate IS NOT NULL AND CoreConceptId IN (SELECT Code FROM r WHERE Code IS NOT NULL)
GROUP BY 1, 2
