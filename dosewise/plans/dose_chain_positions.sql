-- Chain start and position of each dose row along its next-dose links.
WITH RECURSIVE
links AS (SELECT s.VaccineID AS Parent, s.NextDoseVaccineID AS Child FROM immunisation_schedule s
          WHERE s.NextDoseVaccineID IN (SELECT VaccineID FROM immunisation_schedule)),
indeg AS (SELECT Child, COUNT(*) AS n FROM links GROUP BY Child),
starts AS (SELECT VaccineID FROM immunisation_schedule WHERE VaccineID NOT IN (SELECT Child FROM links)),
walk(VaccineID, ChainStart, Position) AS (
    SELECT VaccineID, VaccineID, 1 FROM starts
    UNION ALL
    SELECT l.Child, w.ChainStart, w.Position + 1 FROM walk w JOIN links l ON l.Parent = w.VaccineID
    JOIN indeg i ON i.Child = l.Child AND i.n = 1
    WHERE w.Position < 1000
)
SELECT s.VaccineID, w.ChainStart, w.Position
FROM immunisation_schedule s LEFT JOIN walk w ON w.VaccineID = s.VaccineID
