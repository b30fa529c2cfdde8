-- All columns of the schedule, with the wrong-product tokens of each dose row.
SELECT *, CASE WHEN IncompatibleClusterIDs IS NULL OR IncompatibleClusterIDs = '' THEN []::VARCHAR[]
               ELSE string_split(IncompatibleClusterIDs, ',') END AS IncompatibleCodes
FROM immunisation_schedule
