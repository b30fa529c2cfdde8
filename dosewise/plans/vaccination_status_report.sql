-- Status of every reached dose row, repeated for each of its administrations.
WITH marked AS (
    SELECT *, IncorrectVaccine = 'Yes' AS Wrong,
           EventType = 'Administration' AND IncorrectVaccine = 'No' AS Good
    FROM ({{vaccine_events}}) e
),
facts AS (
    SELECT LDSBusinessId AS Patient, VaccineID AS Dose, COUNT(*) FILTER (Good) AS Given,
           LIST(OutOfSchedule) FILTER (EventType = 'Administration') AS Flags,
           MAX(EventDate) FILTER (Good) AS GoodDate, MAX(EventDate) FILTER (Wrong) AS WrongDate,
           MAX(ROW(EventDate, CodeUsed)) FILTER (Good AND EventDate IS NOT NULL) AS GoodLast,
           MAX(CodeUsed) FILTER (Wrong) AS WrongCode,
           MAX(CodeUsed) FILTER (EventType = 'Declined') AS DeclinedCode,
           MAX(CodeUsed) FILTER (EventType = 'Contraindicated') AS ContraCode,
           MAX(EligibleAgainDate) FILTER (Wrong) AS NextDate, MAX(IncompleteReason) FILTER (Wrong) AS Reason,
           BOOL_OR(EventType = 'Contraindicated') AS Contra, BOOL_OR(EventType = 'Declined') AS Declined,
           BOOL_OR(Wrong) AS AnyWrong
    FROM marked GROUP BY ALL
)
SELECT g.LDSBusinessId, g.VaccineName,
       CASE WHEN Contra THEN 'Contraindicated' WHEN Declined THEN 'Declined' WHEN AnyWrong THEN 'Incomplete Course'
            WHEN COALESCE(Given, 0) = 0 THEN 'Eligible and Due'
            WHEN Given < COALESCE(TRY_CAST(s.DoseNumber AS INT), 1) THEN 'Missed' ELSE 'Completed' END AS VaccinationStatus,
       COALESCE(GoodDate, WrongDate) AS DateVaccinated, UNNEST(COALESCE(Flags, ['No'])) AS OutOfSchedule,
       NextDate AS NextEligibleDate, Reason AS IncompleteReason,
       COALESCE(WrongCode, GoodLast[2], DeclinedCode, ContraCode) AS CodeUsed
FROM ({{eligible_vaccinations}}) g
JOIN immunisation_schedule s USING (VaccineID)
LEFT JOIN facts f ON f.Patient = g.LDSBusinessId AND f.Dose = g.VaccineID
