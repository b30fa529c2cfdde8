-- Lookup codes listed more than once.
SELECT ClusterID, COUNT(*) AS Copies FROM codes_lut GROUP BY ClusterID HAVING COUNT(*) >= 2
