-- Doses each dose row requires: its label as an integer, else one.
SELECT VaccineID, MAX(COALESCE(TRY_CAST(DoseNumber AS INTEGER), 1)) AS TotalDoses
FROM immunisation_schedule GROUP BY VaccineID
