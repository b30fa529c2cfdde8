-- Patient ids held by several rows.
SELECT LDSBusinessId, COUNT(*) AS Rows, COUNT(DISTINCT DateOfBirth) AS BirthDates,
       COUNT(*) FILTER (WHERE IsDeleted = 0) AS ActiveRows,
       COUNT(DISTINCT DateOfBirth) > 1 OR COUNT(DISTINCT COALESCE(CAST(IsDeleted AS VARCHAR), 'null')) > 1 AS Conflict
FROM patients GROUP BY LDSBusinessId HAVING COUNT(*) >= 2
