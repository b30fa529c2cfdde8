-- The 20 most frequent unmatched codes.
WITH u AS ({{unmatched_codes}})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Rows DESC, CoreConceptId) AS INTEGER) AS Rank, CoreConceptId, Rows, Patients
FROM u ORDER BY Rows DESC, CoreConceptId LIMIT 20
