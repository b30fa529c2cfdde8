-- Rule problems per dose row.
WITH t AS (
    SELECT s.VaccineID, tok.Token FROM immunisation_schedule s, unnest(string_split(s.IncompatibleClusterIDs, ',')) AS tok(Token)
    WHERE s.IncompatibleClusterIDs IS NOT NULL AND s.IncompatibleClusterIDs <> ''
)
SELECT VaccineID, 'missing_role_code' AS Problem FROM immunisation_schedule
WHERE AdministeredClusterID IS NULL OR AdministeredClusterID = '' OR DrugClusterID IS NULL OR DrugClusterID = ''
   OR DeclinedClusterID IS NULL OR DeclinedClusterID = '' OR ContraindicatedClusterID IS NULL OR ContraindicatedClusterID = ''
UNION
SELECT VaccineID, 'bad_window' FROM immunisation_schedule
WHERE COALESCE(EligibleAgeFromDays > MaximumAgeDays OR EligibleAgeFromDays > EligibleAgeToDays, TRUE)
UNION
SELECT DISTINCT VaccineID, 'untrimmed_token' FROM t WHERE Token <> trim(Token)
UNION
SELECT VaccineID, 'dangling_next_dose' FROM immunisation_schedule s
WHERE NextDoseVaccineID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM immunisation_schedule x WHERE x.VaccineID = s.NextDoseVaccineID)
UNION
SELECT VaccineID, 'non_numeric_dose' FROM immunisation_schedule WHERE TRY_CAST(DoseNumber AS INTEGER) IS NULL
