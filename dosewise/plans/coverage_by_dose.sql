-- Reached and vaccinated patients per dose row.
WITH g AS ({{eligible_vaccinations}}), ev AS ({{vaccine_events}}),
v AS (SELECT DISTINCT LDSBusinessId, VaccineID FROM ev WHERE EventType = 'Administration' AND IncorrectVaccine = 'No')
SELECT g.VaccineID, g.VaccineName, g.DoseNumber, COUNT(DISTINCT g.LDSBusinessId) AS Reached,
       COUNT(DISTINCT v.LDSBusinessId) AS Vaccinated,
       COUNT(DISTINCT v.LDSBusinessId) / COUNT(DISTINCT g.LDSBusinessId) AS Coverage
FROM g LEFT JOIN v ON v.LDSBusinessId = g.LDSBusinessId AND v.VaccineID = g.VaccineID
GROUP BY g.VaccineID, g.VaccineName, g.DoseNumber
