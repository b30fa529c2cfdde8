-- Active patients with a birth date, younger than 9125 days on 2025-01-01.
SELECT LDSBusinessId, DateOfBirth, CAST(DATE '2025-01-01' - DateOfBirth AS INTEGER) AS AgeInDays
FROM patients
WHERE IsDeleted = 0
  AND DateOfBirth IS NOT NULL
  AND (DATE '2025-01-01' - DateOfBirth) < 9125
