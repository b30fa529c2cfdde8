-- Patients barred from a dose on 2025-01-01 by a lockout.
WITH g AS ({{eligible_vaccinations}})
SELECT DISTINCT LDSBusinessId, VaccineID, VaccineName, EligibleAgainDate,
       CAST(EligibleAgainDate - DATE '2025-01-01' AS INTEGER) AS DaysRemaining
FROM g WHERE EligibleAgainDate IS NOT NULL AND EligibleAgainDate > DATE '2025-01-01'
