-- The practice of each patient on every day when it could change, merged into unbroken stays.
WITH valid AS (
    SELECT DISTINCT * FROM registrations
    WHERE RegisteredFrom IS NOT NULL AND (RegisteredTo IS NULL OR RegisteredFrom <= RegisteredTo)
),
days AS (
    SELECT LDSBusinessId, RegisteredFrom AS Day FROM valid
    UNION SELECT LDSBusinessId, RegisteredTo + 1 FROM valid WHERE RegisteredTo IS NOT NULL
),
states AS (
    SELECT d.LDSBusinessId, d.Day, MAX(ROW(v.RegisteredFrom, v.RegistrationId, v.PracticeCode))[3] AS PracticeCode
    FROM days d
    LEFT JOIN valid v ON v.LDSBusinessId = d.LDSBusinessId AND v.RegisteredFrom <= d.Day
     AND (v.RegisteredTo IS NULL OR v.RegisteredTo >= d.Day)
    GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    QUALIFY LAG(PracticeCode) OVER (PARTITION BY LDSBusinessId ORDER BY Day) IS DISTINCT FROM PracticeCode
),
stays AS (
    SELECT LDSBusinessId, Day AS FromDate, LEAD(Day) OVER (PARTITION BY LDSBusinessId ORDER BY Day) - 1 AS ToDate, PracticeCode
    FROM changes
)
SELECT LDSBusinessId, FromDate, CAST(ToDate AS DATE) AS ToDate, PracticeCode FROM stays WHERE PracticeCode IS NOT NULL
