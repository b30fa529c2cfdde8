-- Course-level event log: every observation tried against every course, kept
-- when it is a wrong product of the course within the course's age range or a
-- role code of the course; correct administrations numbered with ROW_NUMBER.
WITH cohort AS ({{patient_cohort}}),
crs AS (
    SELECT VaccineName, MIN(VaccineID) AS CourseID, COUNT(*) AS K, MAX(MaximumAgeDays) AS MaxAge
    FROM immunisation_schedule GROUP BY VaccineName
),
doses AS (
    SELECT VaccineName, DoseNumber, EligibleAgeFromDays, MaximumAgeDays,
           ROW_NUMBER() OVER (PARTITION BY VaccineName ORDER BY EligibleAgeFromDays, VaccineID) AS Pos
    FROM immunisation_schedule
),
tokens AS (
    SELECT s.VaccineName, t.Token, s.VaccineID,
           COALESCE(s.IneligibilityPeriodMonths, 0) AS Months, s.IncompatibleExplanation AS Explanation
    FROM immunisation_schedule s, unnest(string_split(s.IncompatibleClusterIDs, ',')) AS t(Token)
    WHERE s.IncompatibleClusterIDs IS NOT NULL AND s.IncompatibleClusterIDs <> ''
),
first_listing AS (
    SELECT DISTINCT t.VaccineName, t.Token, t.Months, t.Explanation
    FROM tokens t
    JOIN (SELECT VaccineName, Token, MIN(VaccineID) AS Id FROM tokens GROUP BY VaccineName, Token) m
      ON m.VaccineName = t.VaccineName AND m.Token = t.Token AND m.Id = t.VaccineID
),
roles AS (
    SELECT VaccineName, Code, MIN(RoleRank) AS RoleRank FROM (
        SELECT VaccineName, AdministeredClusterID AS Code, 1 AS RoleRank FROM immunisation_schedule
        UNION ALL SELECT VaccineName, DrugClusterID, 1 FROM immunisation_schedule
        UNION ALL SELECT VaccineName, ContraindicatedClusterID, 2 FROM immunisation_schedule
        UNION ALL SELECT VaccineName, DeclinedClusterID, 3 FROM immunisation_schedule
    ) r WHERE Code IS NOT NULL GROUP BY VaccineName, Code
),
base AS (
    SELECT c.LDSBusinessId, c.DateOfBirth, o.ClinicalEffectiveDate AS EventDate, l.ClusterID AS Code,
           crs.VaccineName, crs.CourseID, crs.K, crs.MaxAge
    FROM observations o
    JOIN codes_lut l ON o.CoreConceptId = l.ClusterID
    JOIN cohort c ON c.LDSBusinessId = o.LDSBusinessId
    CROSS JOIN crs
    WHERE o.IsDeleted = 0
),
matched AS (
    SELECT b.*, fl.Months, fl.Explanation, r.RoleRank,
           COALESCE(fl.Token IS NOT NULL AND b.EventDate IS NOT NULL
                    AND (b.EventDate - b.DateOfBirth) <= b.MaxAge, FALSE) AS Wrong
    FROM base b
    LEFT JOIN first_listing fl ON fl.VaccineName = b.VaccineName AND fl.Token = b.Code
    LEFT JOIN roles r ON r.VaccineName = b.VaccineName AND r.Code = b.Code
),
kept AS (
    SELECT *,
           CASE WHEN Wrong OR RoleRank = 1 THEN 'Administration'
                WHEN RoleRank = 2 THEN 'Contraindicated'
                ELSE 'Declined' END AS EventType,
           (NOT Wrong AND RoleRank = 1) AS Correct
    FROM matched WHERE Wrong OR RoleRank IS NOT NULL
),
ranked AS (
    SELECT *,
           CASE WHEN Correct THEN ROW_NUMBER() OVER (
               PARTITION BY LDSBusinessId, VaccineName, Correct
               ORDER BY EventDate NULLS LAST, Code, DateOfBirth) END AS Rn
    FROM kept
)
SELECT r.LDSBusinessId, r.CourseID AS VaccineID, r.VaccineName, d.DoseNumber, r.EventType, r.EventDate,
       CASE WHEN r.Correct AND r.EventDate IS NOT NULL
                 AND ((r.EventDate - r.DateOfBirth) < d.EligibleAgeFromDays
                      OR (r.EventDate - r.DateOfBirth) > d.MaximumAgeDays)
            THEN 'Yes' ELSE 'No' END AS OutOfSchedule,
       CASE WHEN r.Wrong THEN 'Yes' ELSE 'No' END AS IncorrectVaccine,
       CASE WHEN r.Wrong THEN CAST(r.EventDate + to_months(r.Months) AS DATE) END AS EligibleAgainDate,
       CASE WHEN r.Wrong THEN r.Explanation END AS IncompleteReason,
       r.Code AS CodeUsed,
       r.DateOfBirth
FROM ranked r
JOIN doses d ON d.VaccineName = r.VaccineName
 AND d.Pos = CASE WHEN r.Rn IS NULL THEN 1 ELSE LEAST(r.Rn, r.K) END
