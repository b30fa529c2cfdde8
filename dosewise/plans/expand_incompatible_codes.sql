-- One row per dose row and token of its wrong-product list.
SELECT s.VaccineID, s.VaccineName, s.DoseNumber, t.Token AS IncompatibleClusterID
FROM immunisation_schedule s, unnest(string_split(s.IncompatibleClusterIDs, ',')) AS t(Token)
WHERE s.IncompatibleClusterIDs IS NOT NULL AND s.IncompatibleClusterIDs <> ''
