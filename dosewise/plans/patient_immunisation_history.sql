-- Each patient's administrations across courses, in date order.
WITH e AS ({{course_events}})
SELECT LDSBusinessId,
       list({'EventDate': EventDate, 'VaccineName': VaccineName, 'DoseNumber': DoseNumber,
             'CodeUsed': CodeUsed, 'IncorrectVaccine': IncorrectVaccine}
            ORDER BY EventDate NULLS LAST, VaccineName, DoseNumber, CodeUsed, IncorrectVaccine) AS History
FROM e WHERE EventType = 'Administration' GROUP BY LDSBusinessId
