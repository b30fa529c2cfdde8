-- Doses due now per patient and the vaccine names they belong to.
WITH d AS ({{due_now_list}})
SELECT LDSBusinessId, COUNT(*) AS DueDoses, list_sort(list_distinct(list(VaccineName))) AS DueVaccines
FROM d GROUP BY LDSBusinessId
