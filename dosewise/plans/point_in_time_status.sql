-- The status report on 2025-01-01 over observations dated by then and recorded
-- by the end of that day (UTC).
WITH observations AS (
    SELECT * FROM main.observations
    WHERE ClinicalEffectiveDate IS NOT NULL AND ClinicalEffectiveDate <= DATE '2025-01-01'
      AND RecordedAt < TIMESTAMPTZ '2025-01-02 00:00:00+00'
)
SELECT * FROM ({{vaccination_status_report}}) r
