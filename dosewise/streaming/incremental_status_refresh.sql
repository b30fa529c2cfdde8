-- Once every batch has arrived, the stored report equals the course status report.
SELECT * FROM ({{course_status_report}}) r
