-- Events dated before birth or after 2025-01-01.
WITH x AS ({{_events_with_birth}})
SELECT LDSBusinessId, VaccineID, CodeUsed, EventDate, 'before_birth' AS Problem FROM x
WHERE EventDate IS NOT NULL AND EventDate < DateOfBirth
UNION ALL
SELECT LDSBusinessId, VaccineID, CodeUsed, EventDate, 'after_as_of' FROM x
WHERE EventDate IS NOT NULL AND EventDate > DATE '2025-01-01'
