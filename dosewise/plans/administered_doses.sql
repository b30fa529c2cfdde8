-- Correct administrations per patient and dose row: count, last date, code on that date.
WITH ev AS ({{vaccine_events}}),
c AS (SELECT * FROM ev WHERE EventType = 'Administration' AND IncorrectVaccine = 'No'),
a AS (SELECT LDSBusinessId, VaccineID, COUNT(*) AS AdministeredCount, MAX(EventDate) AS LastAdministeredDate
      FROM c GROUP BY LDSBusinessId, VaccineID)
SELECT a.LDSBusinessId, a.VaccineID, a.AdministeredCount, a.LastAdministeredDate,
       (SELECT MAX(c.CodeUsed) FROM c WHERE c.LDSBusinessId = a.LDSBusinessId AND c.VaccineID = a.VaccineID
          AND c.EventDate = a.LastAdministeredDate) AS CodeUsed
FROM a
