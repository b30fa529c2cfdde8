-- Events and undated events per dose row and event type.
WITH ev AS ({{vaccine_events}})
SELECT VaccineID, EventType, COUNT(*) AS Events, COUNT(*) FILTER (WHERE EventDate IS NULL) AS Undated
FROM ev GROUP BY VaccineID, EventType
