-- Recording lag bands by month of recording (UTC).
WITH x AS (SELECT CAST(RecordedAt AS DATE) AS Rec, ClinicalEffectiveDate AS D FROM observations WHERE ClinicalEffectiveDate IS NOT NULL)
SELECT CAST(date_trunc('month', Rec) AS DATE) AS RecordMonth,
       CASE WHEN Rec - D < 0 THEN 'negative' WHEN Rec - D <= 6 THEN 'same_week' WHEN Rec - D <= 30 THEN 'month'
            WHEN Rec - D <= 365 THEN 'year' ELSE 'late' END AS LagBand,
       COUNT(*) AS Rows
FROM x GROUP BY 1, 2
